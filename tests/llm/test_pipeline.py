"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tagpulse.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, collect_sorted_rows

LEAKED_TEXT = generate_text(random.Random(1), 25)


def data_dir(spark, folder, rows):
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(
        spark, "item_id BIGINT, text STRING", [(1, LEAKED_TEXT), (None, None)]
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_removes_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(2)
    clean = [
        (n, generate_text(rng, 120, lang), lang, f"s{n % 3}", 0)
        for n, lang in enumerate(["aa", "bb", "cc"] * 12)
    ]
    clean += [
        (None, generate_text(rng, 90), None, None, None),
        (40, generate_text(rng, 60_000), "aa", "s0", 0),
    ]
    languageless = [
        (50, None, "aa", "s0", None),
        (51, "", "aa", "s0", 0),
        (52, "1 2 3 ?", "aa", "s1", 7),
    ]
    copies = [
        clean[0],
        (60, *clean[1][1:]),
        (61, apply_random_edits(rng, clean[3][1], 1), "aa", "s2", 0),
    ]
    leaking = [(70, f"{generate_text(rng, 80)} {LEAKED_TEXT.upper()}.", "aa", "s1", 0)]
    folder = data_dir(spark, tmp_path, [*clean, *languageless, *copies, *leaking])

    outputs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    assert all(output.schema == outputs[0].schema for output in outputs[:-1])
    _, identified, unique, safe, mixed, sharded = (
        collect_sorted_rows(output, *output.columns[:5]) for output in outputs
    )
    assert identified == collect_sorted_rows(
        create_df(spark, DOCUMENTS_SCHEMA, [*clean, *copies, *leaking])
    )
    assert unique == collect_sorted_rows(
        create_df(spark, DOCUMENTS_SCHEMA, [*clean, *leaking])
    )
    assert safe == collect_sorted_rows(create_df(spark, DOCUMENTS_SCHEMA, clean))
    words_before, words_after = (
        sum(len(words_of(row[1])) for row in rows) for rows in (safe, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert sharded == mixed
    assert collect_sorted_rows(outputs[-1], "slot", "shard") == [
        divmod(place, 40) for place in range(len(mixed))
    ]
    assert set(CONFLICTING_COLUMNS) < set(outputs[-1].columns)
    placed = "doc_id", "text", "shard", "slot"
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), *placed
    ) == collect_sorted_rows(outputs[-1], *placed)


def test_no_documents(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir(spark, tmp_path, [])), "doc_id", "shard"
        )
        == []
    )
