"""Helpers for building small test corpora. All texts are synthetic."""

import os
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.storage.scratch import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "één twee\r\n\r\ndrie",
    "語" * 300,
    "word " * 60_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    accepted anchor block bucket cell component_id depth digest fingerprint id ids json kept label
    length new node old original part place row score shard size slot spans statistics _input_0
""".split()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return create_local_df(spark, records, struct_type).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("taken")))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS``, a duplicated row and a null-ID row, with conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(90, "the same row twice")] * 2,
        (None, "a row without id"),
    ]
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def words(rng: Random, count: int) -> list[str]:
    stop_words = "the of and to in a is it".split()
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(
                rng.choices(["ka", "lo", "mi", "ne", "ru", "sa", "tu", "ve"], k=3)
            )
        )
        for _ in range(count)
    ]


def generate_prose(rng: Random, num_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sample_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
