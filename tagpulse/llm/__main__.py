"""Run one corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagpulse.llm import queries
from tagpulse.scratch import scratch_scope
from tagpulse.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.document_token_counts,
    queries.shard_assignment,
    queries.nearest_embeddings,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagpulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the rows"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(spark or build_session("tagpulse-llm"), args.data).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
