"""Pipeline that transforms raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. All stages except the last preserve the columns of ``docs``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagpulse.llm.decontamination import drop_contaminated
from tagpulse.llm.jaccard_join import JaccardJoin
from tagpulse.llm.language_id import LanguageIdentifier
from tagpulse.llm.mixing import mix_documents
from tagpulse.llm.queries import MIXTURE, SHARDS, read_table
from tagpulse.llm.sharding import assign_shards, write_shards
from tagpulse.scratch import materialize_and_clean_up, scratch_scope
from tagpulse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their text in a single language from the ``lang`` column.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are classified by
    their text like any other row. If no row is labelled, the result is empty.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs, min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity (0.8 on five-word shingles), keeping the smallest id per connected group.

    Duplicate rows collapse into one, null ids sort last, and a text without words forms its own group.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. If the benchmark is empty, no rows are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its exact word share; drop texts without words."""
    return mix_documents(docs, MIXTURE)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``shard``, ``slot`` and ``row_number`` for every row, including duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Extra columns pass through every stage. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into shuffled training shards."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    with scratch_scope():
        write_shards(run(build_session("corpus-pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
