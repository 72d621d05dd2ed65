"""A grouping genetic algorithm for bin packing (Falkenauer), operating on item counts per length.

Items of equal length are interchangeable, so a packing only stores the number of bins for each
pattern of lengths. Its size depends on the bin capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from random import Random

import numpy as np

Pattern = tuple[int, ...]
Packing = Counter[Pattern]

INJECTED_PATTERNS = 12
DISSOLVED_PATTERNS = 6


class _Bins:
    """Bins indexed by free space, with a bitmask of the free-space values currently present."""

    def __init__(self, capacity: int, packing: Packing):
        self._capacity, self._spaces = capacity, 0
        self._by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
        for pattern, count in packing.items():
            self._add(pattern, count)

    def _add(self, pattern: Pattern, count: int) -> None:
        if pattern and count:
            space = self._capacity - sum(pattern)
            self._by_space[space].append((pattern, count))
            self._spaces |= 1 << space

    def best_fit(self, length: int, n_items: int) -> None:
        """Place each item in the fullest bin that fits it, opening a new bin if none does."""
        while n_items:
            space = self._capacity
            pattern = ()
            count = n_items
            if fit_mask := self._spaces >> length:
                space = length + (fit_mask & -fit_mask).bit_length() - 1
                pattern, count = self._by_space[space].pop()
                if not self._by_space[space]:
                    self._spaces ^= 1 << space
            per_bin = min(space // length, n_items)
            n_filled = min(count, n_items // per_bin)
            self._add(pattern, count - n_filled)
            self._add(
                tuple(sorted(pattern + (length,) * per_bin, reverse=True)), n_filled
            )
            n_items -= per_bin * n_filled

    def packing(self) -> Packing:
        packing = Counter()
        for bins in self._by_space.values():
            for pattern, count in bins:
                packing[pattern] += count
        return packing


class Island:
    """One island of the genetic algorithm. Deterministic for a given seed and population."""

    def __init__(self, demand: Mapping[int, int], capacity: int, seed: str):
        self._demand = dict(demand)
        self._capacity = capacity
        self._random = Random(seed)

    def founders(self, count: int) -> list[Packing]:
        """Build the initial population.

        The first packing is best-fit decreasing. The rest start from randomly chosen full bins.
        """
        baseline = self._completed(Counter(), self._demand)
        return [
            baseline,
            *(self._refilled(Counter(), self._demand) for _ in range(count - 1)),
        ]

    def evolve(self, population: Sequence[Packing], n_offspring: int) -> list[Packing]:
        """Generate up to ``n_offspring`` children and return the population, best first.

        The best packing always survives (elitism).
        """
        ranked = sorted(
            ((cost(plan), plan) for plan in population), key=lambda entry: entry[0]
        )
        lower_bound = bin_count_lower_bound(self._demand, self._capacity)
        for _ in range(n_offspring):
            if ranked[0][0][0] == lower_bound:
                break
            tournament_winner = min(self._random.choices(range(len(ranked)), k=2))
            child = self.crossover(
                ranked[tournament_winner][1], self._random.choice(ranked)[1]
            )
            if (child_cost := cost(child)) not in (
                existing_cost for existing_cost, _ in ranked
            ):
                ranked = sorted(
                    [*ranked, (child_cost, child)], key=lambda entry: entry[0]
                )[:-1]
        return [packing for _, packing in ranked]

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject well-filled bins from the donor and drop receiver bins that duplicate their items.

        As a mutation, a few underfilled bins are also removed. Items left unplaced by either step
        are repacked.
        """
        fullest = sorted(donor, key=sum, reverse=True)[: (len(donor) + 1) // 2]
        injected = self._some(fullest, INJECTED_PATTERNS)
        inherited = sorted(receiver, key=sum, reverse=True)
        underfilled = [
            pattern for pattern in inherited if sum(pattern) < self._capacity
        ]
        removed = {*underfilled[-1:], *self._some(underfilled, DISSOLVED_PATTERNS)}
        candidates = [(p, donor[p]) for p in injected]
        candidates += [(p, receiver[p]) for p in inherited if p not in removed]
        child, unplaced = Counter(), dict(self._demand)
        for pattern, count in candidates:
            max_counts = (
                unplaced[length] // pattern.count(length) for length in set(pattern)
            )
            if count := min(count, *max_counts):
                child[pattern] += count
                for length in pattern:
                    unplaced[length] -= count
        repair = self._random.choice([self._completed, self._refilled])
        return repair(child, unplaced)

    def _some(self, patterns: Sequence[Pattern], max_count: int) -> list[Pattern]:
        return self._random.sample(
            patterns, min(len(patterns), self._random.randint(1, max_count))
        )

    def _completed(self, packing: Packing, unplaced: Mapping[int, int]) -> Packing:
        bins = _Bins(self._capacity, packing)
        for length in sorted(unplaced, reverse=True):
            bins.best_fit(length, unplaced[length])
        return bins.packing()

    def _refilled(self, packing: Packing, unplaced: Mapping[int, int]) -> Packing:
        """Build full bins of two or three items, longest first, then best-fit the remainder."""
        remaining = np.zeros(self._capacity + 1, np.int64)
        remaining[list(unplaced)] = list(unplaced.values())
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (pattern := self._full_bin(remaining, length)):
                count = min(
                    int(remaining[size]) // pattern.count(size) for size in pattern
                )
                np.subtract.at(remaining, list(pattern), count)
                packing[pattern] += count
        return self._completed(packing, dict(enumerate(remaining.tolist())))

    def _full_bin(self, remaining: np.ndarray, length: int) -> Pattern | None:
        space = self._capacity - length
        available = remaining[: space + 1] - (np.arange(space + 1) == length)
        if available[space]:
            return max(length, space), min(length, space)
        pair_counts = np.minimum(available, available[::-1])[: space // 2 + 1]
        if space % 2 == 0:
            pair_counts[-1] //= 2
        if not pair_counts.any():
            return None
        # Prefer pairs of similar length to save short items for gaps that nothing else fits.
        shorter = self._random.choice(np.flatnonzero(pair_counts)[-8:].tolist())
        return tuple(sorted((length, space - shorter, shorter), reverse=True))


def cost(packing: Packing) -> tuple[int, int]:
    """Rank by bin count. Ties favour unevenly filled bins, which are closer to freeing a bin."""
    return packing.total(), -sum(
        sum(pattern) ** 2 * count for pattern, count in packing.items()
    )


def bin_count_lower_bound(demand: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the number of bins (Martello and Toth).

    For each length threshold, shorter items are ignored, and items too long to share a bin with an
    item of that length count as a full bin.
    """
    volume = sum(length * count for length, count in demand.items())
    bound = max(
        volume,
        capacity * sum(n for length, n in demand.items() if 2 * length > capacity),
    )
    for cutoff in range(1, capacity // 2):
        volume += cutoff * (demand.get(capacity - cutoff, 0) - demand.get(cutoff, 0))
        bound = max(bound, volume)
    return -(-bound // capacity)
