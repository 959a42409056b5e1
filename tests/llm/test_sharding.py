"""Tests for the Feistel permutation and shard assignment."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagpulse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import (
    make_edge_case_texts,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=9)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == indices.tolist()
    assert permutation.backward(positions).tolist() == indices.tolist()
    with pytest.raises(ValueError):
        permutation.forward(np.array([size]))


def test_permutation_varies_by_seed_and_supports_sizes_beyond_32_bits():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(10_000, seed).forward(indices) for seed in (0, 1)
    )
    assert np.abs(np.triu(np.corrcoef([indices, first, second]), 1)).max() < 0.05
    permutation = FeistelPermutation(10**15)
    assert (
        permutation.backward(permutation.forward(indices * 10**11)).tolist()
        == (indices * 10**11).tolist()
    )


def test_shards_follow_permuted_row_numbers_and_are_written_in_slot_order(
    spark, as_if_large, tmp_path
):
    docs = make_texts_df(spark, [(3 * i, "same") for i in range(103)]).repartition(5)
    sharded_df = assign_shards(docs, shards=4, seed=2)
    positions = FeistelPermutation(103, 2).forward(np.arange(103)).tolist()
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == [
        (3 * i, pos % 4, pos // 4) for i, pos in enumerate(positions)
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in enumerate([26, 26, 26, 25]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_edge_case_rows_get_unique_positions_independent_of_partitioning(spark):
    rows = make_edge_case_texts()
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    assignments = collect_sorted_rows(
        assign_shards(docs, 3), "slot", "shard", "doc_id", "text"
    )
    assert [row[:2] for row in assignments] == [
        divmod(position, 3) for position in range(len(rows))
    ]
    assert_same_rows([row[2:] for row in assignments], rows)
    assert (
        collect_sorted_rows(
            assign_shards(docs.repartition(7), 3), "slot", "shard", "doc_id", "text"
        )
        == assignments
    )
    assert collect_sorted_rows(assign_shards(make_texts_df(spark, []), 3)) == []
