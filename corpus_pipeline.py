"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
Both classifiers are trained on the ``documents`` and ``labels`` tables in that directory.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.pii import pseudonymise
from ordermill.llm.quality import (
    compute_document_statistics,
    fit_quality,
    filter_by_quality,
    filter_labelled,
)
from ordermill.llm.queries import (
    packing_plan,
    get_pseudonym_key,
    read_labels,
    read_table,
)
from ordermill.llm.toxicity import drop_toxic
from ordermill.llm.toxicity_training import fit_toxicity
from ordermill.storage.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity classifier and drop toxic documents. Null and empty texts are kept."""
    with scratch_scope(spark):
        labels = read_labels(spark, folder, "toxic")
        model = fit_toxicity(read_table(spark, folder, "documents"), labels)
    return drop_toxic(docs, model)


def remove_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a predicted quality probability above 0.5. Drop texts with no words."""
    with scratch_scope(spark):
        labels = read_labels(spark, folder, "quality")
        labelled_docs = filter_labelled(read_table(spark, folder, "documents"), labels)
        model = fit_quality(compute_document_statistics(labelled_docs), labels)
    return filter_by_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Pseudonymise PII in all documents. Text length is preserved, so ``n_chars`` stays valid."""
    return pseudonymise(docs, get_pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document chunk a position in a sequence of at most 2048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
