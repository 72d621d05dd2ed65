"""Apply vectorised functions to whole texts in slices of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.llm.ragged import lengths_to_offsets

SLICE_BYTES = 8 << 20

# Per-row overhead added to the text size, so slices of very short texts are also bounded.
ROW_BYTES = 512


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so each ``distinct`` word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def as_words(word_lists: pa.ListArray) -> Words:
    """Convert lists of strings to ``Words``, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_code = encoded.dictionary.index("").as_py()
    if empty_code >= 0:
        offsets -= np.searchsorted(np.flatnonzero(codes == empty_code), offsets)
        codes = codes[codes != empty_code]
    return Words(encoded.dictionary, codes, offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return as_words(pc.ascii_split_whitespace(texts))


def sanitise_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def map_slices(
    rows: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    output_schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the outputs of ``func``, one row per input row.

    ``func`` receives one Arrow array per string or binary input. Each call gets at most
    ``SLICE_BYTES`` of input plus one extra row, and values are never split.
    """
    schema = StructType(
        [*rows.select(*passthrough_cols).schema, *StructType.fromDDL(output_schema)]
    )
    names = schema.names
    n_passthrough = len(passthrough_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = (
                pc.binary_length(column).fill_null(0)
                for column in batch.columns[n_passthrough:]
            )
            sizes = (
                sum(length.to_numpy().astype(np.int64) for length in lengths)
                + ROW_BYTES
            )
            _, starts = np.unique(
                lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, return_index=True
            )
            for start, end in pairwise([*starts, len(batch)]):
                columns = batch.slice(start, end - start).columns
                yield pa.record_batch(
                    [*columns[:n_passthrough], *func(*columns[n_passthrough:])], names
                )

    aliased_inputs = (column.alias(f"_input_{i}") for i, column in enumerate(inputs))
    return rows.select(*passthrough_cols, *aliased_inputs).mapInArrow(
        process_batches, schema
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``map_slices`` to the sanitised ``text`` column."""
    return map_slices(docs, [sanitise_text()], func, output_schema, passthrough_cols)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return rows whose text satisfies ``predicate``, with all columns and without a shuffle."""
    safe_names = [
        f"_column_{i}" if name != "text" else name
        for i, name in enumerate(docs.columns)
    ]
    flagged_df = map_texts(
        docs.toDF(*safe_names),
        lambda texts: [predicate(texts)],
        "accepted boolean",
        safe_names,
    )
    return flagged_df.filter("accepted").select(safe_names).toDF(*docs.columns)
