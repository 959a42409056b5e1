"""Exact top-k inner product search, over query and data blocks sized to fit in a task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagpulse.llm.arrays import expand_groups, find_runs
from tagpulse.llm.cover_tree import DualTreeSearch
from tagpulse.llm.steps import group_count
from tagpulse.llm.workers import arrow_schema, prepare_workers
from tagpulse.operators.ranking import top_per_group

# Number of vector components per block: 16 MiB as doubles.
BLOCK_VALUES = 1 << 21

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def is_finite_vector(column_name: str) -> str:
    """Return a SQL predicate checking that an array is not null and contains only finite numbers."""
    return f"forall({column_name}, x -> x IS NOT NULL AND abs(x) < double('infinity'))"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    return typed.filter(f"vec_id IS NOT NULL AND {is_finite_vector('embedding')}")


def _count_padded_values(vectors: DataFrame) -> int:
    return vectors.selectExpr("count(*) * greatest(max(size(embedding)), 1)").first()[0]


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector into one block on its own side and replicate it to every block on the other side."""
    return vectors.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
        f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
    )


def _to_padded_matrix(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest zero-padded vector for each."""
    ids = block["vec_id"].to_numpy()
    matrix = np.zeros((len(block), dim))
    matrix[expand_groups(pc.list_value_length(block["embedding"]).to_numpy())] = (
        pc.list_flatten(block["embedding"]).to_numpy()
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort((*matrix.T[::-1], ids))
    )
    unique_idx = order[find_runs(ids[order])[0]]
    return ids[unique_idx], matrix[unique_idx]


def _search_blocks(
    queries: pa.Table, data: pa.Table, k: int, skip_own_id: bool
) -> dict:
    dim = max(
        pc.max(pc.list_value_length(block["embedding"])).as_py()
        for block in (queries, data)
    )
    (query_ids, query_points), (ids, points) = _to_padded_matrix(
        queries, dim
    ), _to_padded_matrix(data, dim)
    self_match_idx = np.where(
        np.isin(query_ids, ids) & skip_own_id, np.searchsorted(ids, query_ids), -1
    )
    search = DualTreeSearch(query_points, points, min(k, len(ids)), self_match_idx)
    query_idx, match_idx = np.nonzero(search.scores > -np.inf)
    return {
        "query_id": query_ids[query_idx],
        "vec_id": ids[search.found[query_idx, match_idx]],
        "score": search.scores[query_idx, match_idx],
    }


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products, smaller id first on ties.

    Both inputs have ``(vec_id, embedding)`` and are hashed into blocks by id, so duplicate vectors cause
    no skew. Each pair of blocks is searched with two cover trees, and the per-block results are merged.
    Scores are doubles, exact for integer vectors as long as they stay below 2 ** 53.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded and extra columns
    are ignored. A query with fewer than ``k`` candidates gets all of them, and an empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = data.sparkSession
    prepare_workers(spark)
    queries, data, schema = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(data),
        arrow_schema(_MATCH_SCHEMA),
    )
    num_query_blocks = max(math.ceil(_count_padded_values(queries) / block_values), 1)
    num_data_blocks = group_count(spark, _count_padded_values(data), block_values)

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(data_block):
            return schema.empty_table()
        return pa.table(_search_blocks(query_block, data_block, k, skip_own_id), schema)

    num_partitions = num_query_blocks * num_data_blocks
    partition_id = expr(f"query_block * {num_data_blocks} + data_block AS cell")
    grouped_queries, grouped_data = (
        df.select("vec_id", "embedding", partition_id)
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
        for df in (
            _replicate_across_blocks(
                queries, "query_block", num_query_blocks, "data_block", num_data_blocks
            ),
            _replicate_across_blocks(
                data, "data_block", num_data_blocks, "query_block", num_query_blocks
            ),
        )
    )
    ranked = top_per_group(
        grouped_queries.cogroup(grouped_data).applyInArrow(
            search_block_pair, _MATCH_SCHEMA
        ),
        ["query_id"],
        k,
        ["-score", "vec_id"],
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
