"""Jobs that run the operators on a folder of tables, using production settings.

The tables are ``documents``, ``embeddings``, ``conversations`` and ``labels``, each stored as
``<name>.parquet``. ``labels`` has 0/1 ``quality`` and ``toxic`` columns for a subset of documents.
"""

import json
import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import bpe, packing, pii, quality, sharding, toxicity
from ordermill.llm.chat import format_chats
from ordermill.llm.embedding_duplicates import find_embedding_duplicates
from ordermill.llm.fingerprints import fingerprint
from ordermill.llm.near_duplicates import SimilarityConfig, near_duplicates
from ordermill.llm.toxicity_training import fit_toxicity
from ordermill.storage.files import escape_glob
from ordermill.storage.scratch import materialize

log = logging.getLogger(__name__)

SHARDS = 16

KEY_ENV_VAR = "ORDERMILL_PSEUDONYM_KEY"
DEMO_KEY = "trial run"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def get_pseudonym_key() -> str:
    """Return ``$ORDERMILL_PSEUDONYM_KEY``, falling back to the demo key.

    Anyone can reverse pseudonyms generated with the demo key.
    """
    if not (key := os.environ.get(KEY_ENV_VAR)):
        log.warning("%s is not set: these pseudonyms protect nobody", KEY_ENV_VAR)
    return key or DEMO_KEY


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _with_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprint(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, excluding the ``held_out`` third from training."""
    held_out = _in_fold(1, 3)
    statistics = materialize(
        quality.compute_document_statistics(read_table(spark, folder, "documents"))
    )
    model = quality.fit_quality(
        statistics, read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _with_predictions(
        quality.score_quality(statistics, model), held_out, quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, excluding the ``held_out`` quarter from training."""
    held_out = _in_fold(2, 4)
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_labels(spark, folder, "toxic").filter(~held_out))
    return _with_predictions(
        toxicity.score_toxicity(docs, model), held_out, toxicity.THRESHOLD
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's matches at 0.95 cosine similarity and its group's representative."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    config = SimilarityConfig(words=3, percent=85)
    return near_duplicates(read_table(spark, folder, "documents"), config).drop(
        "n_rows"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, along with the replaced spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymised_df = pii.pseudonymise(docs, get_pseudonym_key(), spans="spans")
    return pseudonymised_df.withColumn("n_pseudonyms", F.size("spans"))


def formatted_chats(
    spark: SparkSession, folder: str, tools: str | None = None
) -> DataFrame:
    """Format each conversation as canonical JSON, linking and validating its tool calls.

    ``tools`` is the path to a file that maps each tool name to the JSON Schema of its arguments.
    """
    schemas = json.loads(Path(tools).read_text(encoding="utf-8")) if tools else {}
    return format_chats(read_table(spark, folder, "conversations"), schemas)


def packing_plan(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise documents and return each piece's sequence and offset, without the token ids."""
    pieces = packing.split_into_pieces(bpe.encode(docs, bpe.Codec.load(vocabulary)))
    return packing.pack_sequences(pieces.drop("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for all documents, using 2048-token sequences."""
    return packing_plan(read_table(spark, folder, "documents"), vocabulary)


def training_sequences(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 token ids, ready for a data loader."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"), bpe.Codec.load(vocabulary)
    )
    return packing.assemble_sequences(
        packing.pack_sequences(packing.split_into_pieces(encoded))
    )


def token_digests(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokens = bpe.round_trip(
        read_table(spark, folder, "documents"), bpe.Codec.load(vocabulary)
    )
    return tokens.selectExpr(
        "doc_id",
        f"length(ids) div {bpe.ID_BYTES} as n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot. ``law`` records that shards are balanced by bytes.

    ``grown_shard`` is null: adding a shard recomputes the Hilbert ranges instead of rebalancing
    them incrementally.
    """
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), SHARDS
    ).selectExpr(
        "row.doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "curve_index",
    )
