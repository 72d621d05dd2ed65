"""CLI entry point: run one corpus job over a folder of tables and write the result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermill.cli import SPARK_DEFAULTS, setting
from ordermill.llm import queries

JOBS = (
    queries.document_fingerprints,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.embedding_groups,
    queries.pseudonymised_documents,
    queries.formatted_chats,
    queries.token_digests,
    queries.packed_pieces,
    queries.training_sequences,
    queries.shard_assignment,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ordermill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="the folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--conf", type=setting, action="append", help="a setting, key=value"
        )
        for name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{name}", help=f"the JSON file of the {name}")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, source, output, conf = (
        options.pop(name) for name in ("job", "source", "output", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"ordermill {job.__name__}")
    spark = builder.config(map=SPARK_DEFAULTS | dict(conf or ())).getOrCreate()
    job(spark, source, **options).write.parquet(output)


if __name__ == "__main__":
    main()
