"""A keyed permutation of mixed-radix numbers, using only built-in Spark expressions."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network over the digits at even and odd positions.

    Each round adds an offset to every digit of one half, modulo that digit's radix. The offset is
    derived with SHA-256 from the key and the other half. The cipher is therefore format-preserving
    and needs no cycle walking. Set ``backwards`` to invert the permutation.
    """

    key: str = field(repr=False)
    backwards: bool = False

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Permute an array of digits. Different tweaks give unrelated permutations."""
        rounds = range(ROUNDS)[:: -1 if self.backwards else 1]
        key_hash = F.sha2(F.lit(self.key), 256)

        def apply_round(state: Column, round_index: Column, radices: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_index) % 2 == 0

            def shift_digit(digit: Column, position: Column, seed: Column) -> Column:
                digest = F.sha2(F.concat_ws(":", seed, position.cast("string")), 256)
                offset = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
                shifted = F.pmod(
                    digit - offset if self.backwards else digit + offset,
                    radices[position],
                )
                return F.when(is_active(position), shifted.cast("int")).otherwise(digit)

            inactive_half = F.filter(state, lambda _, position: ~is_active(position))
            context = [
                column.cast("string")
                for column in (round_index, radices, inactive_half)
            ]
            seed = F.sha2(F.concat_ws(":", key_hash, F.lit(tweak), *context), 256)
            return let(
                seed,
                lambda seed: F.transform(state, lambda x, i: shift_digit(x, i, seed)),
            )

        return let(
            radices,
            lambda radices: F.aggregate(
                F.lit(list(rounds)),
                digits.cast("array<int>"),
                lambda state, round_index: apply_round(state, round_index, radices),
            ),
        )
