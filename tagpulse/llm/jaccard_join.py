"""Near-duplicate clustering with an exact, vertically partitioned Jaccard similarity join on word shingles.

Based on Rong et al., "Fast and scalable distributed set similarity joins for big data analytics" (2017):
every set is split at the same boundaries in the global shingle order, partial overlaps are computed
independently for each fragment, and the results are summed per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tagpulse.llm.blocks import BLOCK_BYTES, BlockTable
from tagpulse.llm.components import connected_components
from tagpulse.llm.shingle_sets import BITMAP_WORDS, profile_sets
from tagpulse.llm.steps import (
    IterationWriter,
    all_columns,
    find_hot_keys,
    row_hash,
    unpack_row,
)
from tagpulse.operators.ranking import top_per_group
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize, materialize_and_clean_up

# Factor by which the number of pivots per posting list grows on each iteration.
PIVOT_GROWTH = 30

# Prefer small components, since they keep a posting list unfinished, then sets with the fewest unshared shingles.
_PIVOT_ORDER = ("members", "size - shared", "node")
_LINKABLE = "(digest IS NOT NULL)"
_ROW_KEY = "struct(doc_id IS NULL AS anonymous, doc_id, content)"


class SimilarityLinks(NamedTuple):
    """Similar set ids in ``pairs (a, b, similarity)``, plus ``members (doc_id, set_id)``. Set ids vary between runs."""

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated
    as a single shingle. Null and empty texts have no shingles and never match; long texts are not
    truncated. Only the text is compared, so duplicate rows and null ids get no special handling.
    ``fragments`` and ``block_bytes`` control partitioning and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingle length and fragments must be positive, and the threshold above 0 and at most 1."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its minimum id.

        ``component_id`` is null only if all its ids are null. Extra columns are ignored; empty input returns no rows.
        """
        return self._leaders(docs).selectExpr(
            "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep each component's row with the smallest id (nulls last), unchanged. Identical rows are deduplicated."""
        leaders = self._leaders(docs).filter(f"leader = {_ROW_KEY}").select("leader")
        rows = docs.select(
            struct(*all_columns(docs)).alias("row"), *_identity_columns(docs)
        )
        leader_rows = rows.selectExpr("row", f"{_ROW_KEY} AS leader").join(
            leaders, "leader", "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy("leader").orderBy("leader"))
        return unpack_row(
            leader_rows.withColumn("repeat", row_number).filter("repeat = 1"), "row"
        )

    def links(self, docs: DataFrame) -> SimilarityLinks:
        """Return all similar pairs of distinct sets, and the set id of each row. Extra columns are ignored.

        Exact duplicates share a set, but n near duplicates yield about n * n / 2 pairs; ``components`` needs about n.
        """
        profiles = self._profiles(docs)
        distinct_sets = _group_identical_sets(profiles)
        entries = materialize(_entries(profiles, distinct_sets))
        candidates = materialize(
            self._candidates(entries, entries, find_hot_keys(entries, "shingle"))
        )
        hot_digests = HotKeys.among(distinct_sets, "digest", "copies")
        members = hot_digests.join(
            profiles.filter(_LINKABLE),
            distinct_sets.selectExpr("digest", "node AS set_id"),
            "digest",
            "node",
        )
        singletons = profiles.filter(f"NOT {_LINKABLE}").select("doc_id", "node")
        return SimilarityLinks(
            self._linked(candidates, profiles),
            members.select("doc_id", "set_id").union(singletons),
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _reaches_threshold(self, overlap: str, sizes: str) -> str:
        """Build a SQL predicate for ``overlap / (sizes - overlap) >= threshold`` using integer arithmetic."""
        return f"({overlap}) * {self._ratio.numerator + self._ratio.denominator} >= ({sizes}) * {self._ratio.numerator}"

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Materialize the output of ``profile_sets`` with a unique ``node`` id for each row."""

        def build_profiles() -> DataFrame:
            blocks = BlockTable.of(
                docs.select(*_identity_columns(docs), "text"), self.block_bytes
            )
            profiles = profile_sets(
                blocks,
                self.shingle_words,
                self._ratio,
                self.fragments,
                self.block_bytes,
            )
            return profiles.withColumn("node", monotonically_increasing_id())

        return materialize_and_clean_up(docs.sparkSession, build_profiles)

    def _leaders(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, content, size, leader)``, where ``leader`` is the component's minimum row key."""

        def assign_leaders() -> DataFrame:
            profiles = self._profiles(docs)
            distinct_sets = _group_identical_sets(profiles)
            assignments = distinct_sets.join(
                self._connect(profiles, distinct_sets), "node", "left"
            )
            assignments = materialize(
                assignments.selectExpr(
                    "digest", "first", "coalesce(component, node) AS component"
                )
            )
            leaders = assignments.groupBy("component").agg(
                F.min("first").alias("leader")
            )
            set_leaders = find_hot_keys(assignments, "component").join(
                assignments, leaders, "component", salt="digest"
            )
            clustered = HotKeys.among(distinct_sets, "digest", "copies").join(
                profiles.filter(_LINKABLE), set_leaders, "digest", "node"
            )
            singletons = profiles.filter(f"NOT {_LINKABLE}").selectExpr(
                "doc_id", "content", "size", _ROW_KEY
            )
            return clustered.select("doc_id", "content", "size", "leader").union(
                singletons
            )

        return materialize_and_clean_up(docs.sparkSession, assign_leaders)

    def _connect(self, profiles: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for the ``distinct_sets`` that are similar to at least one other set.

        Similar sets share the posting list of at least one prefix shingle. Each iteration removes a few pivots
        from every posting list and compares them with its entries from other components. A list is finished
        once its remaining entries are all in one component. A large cluster of near duplicates therefore costs
        one comparison per member instead of one per pair, without missing any pair that could merge components.
        """
        entries = _entries(profiles, distinct_sets)
        edge_dfs = []
        components = entries.select("node", "component").limit(0)
        writer = IterationWriter.for_rows(
            profiles.sparkSession, profiles.select(explode("prefix")).count()
        )
        for iteration in count():
            active_shingles = writer.write_unless_empty(
                entries.groupBy("shingle")
                .agg(
                    F.count("*").alias("length"),
                    expr("min(component) < max(component) AS unfinished"),
                )
                .filter("unfinished")
            )
            if active_shingles is None:
                return components
            hot_shingles = HotKeys.among(active_shingles, "shingle", "length")
            entries = writer.write(
                hot_shingles.join(
                    entries, active_shingles, "shingle", "node", "left_semi"
                )
            )
            pivots = writer.write(
                top_per_group(
                    entries, ["shingle"], PIVOT_GROWTH**iteration, _PIVOT_ORDER
                )
            )
            pairs = writer.write_unless_empty(
                self._candidates(entries, pivots, hot_shingles)
            )
            entries = entries.join(pivots, ["shingle", "node"], "left_anti")
            if (
                pairs is not None
                and (edges := writer.write_unless_empty(self._linked(pairs, profiles)))
                is not None
            ):
                edge_dfs.append(edges)
                components = connected_components(reduce(DataFrame.union, edge_dfs))
                entries = _with_components(entries, components)

    def _candidates(
        self, entries: DataFrame, pivots: DataFrame, hot_shingles: HotKeys
    ) -> DataFrame:
        """Return ``(a, b, sizes)`` for the entry-pivot pairs that pass the positional and bitmap filters."""
        joined = hot_shingles.join(
            entries,
            pivots.selectExpr("shingle", "struct(*) AS p"),
            "shingle",
            salt="node",
        )
        positional_bound = "least(shared - place, p.shared - p.place)"
        hamming_distance = " + ".join(
            f"bit_count(bits{word} ^ p.bits{word})" for word in range(BITMAP_WORDS)
        )
        max_overlap = f"least({positional_bound}, (shared + p.shared - ({hamming_distance})) div 2)"
        return (
            joined.filter(
                f"component != p.component AND {self._reaches_threshold(max_overlap, 'size + p.size')}"
            )
            .selectExpr(
                "least(node, p.node) AS a",
                "greatest(node, p.node) AS b",
                "size + p.size AS sizes",
            )
            .distinct()
        )

    def _linked(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Verify candidate ``pairs`` by summing per-fragment overlaps, and return those that reach the threshold."""
        endpoints = pairs.selectExpr("explode(array(a, b)) AS node")
        hot_nodes = find_hot_keys(endpoints, "node")
        segments = (
            profiles.join(endpoints.distinct(), "node", "left_semi")
            .selectExpr("node", "posexplode(segments) AS (fragment, segment)")
            .filter("size(segment) > 0")
        )
        exploded = pairs.selectExpr(
            "*", f"explode(sequence(0, {self.fragments - 1})) AS fragment"
        )
        for side, other_side in ("ab", "ba"):
            side_segments = hot_nodes.replicate(
                segments.toDF(side, "fragment", f"of_{side}"), side
            )
            exploded = (
                hot_nodes.scatter(exploded, side, other_side)
                .join(side_segments, [*hot_nodes.join_columns(side), "fragment"])
                .drop("lane")
            )
        overlaps = exploded.groupBy("a", "b", "sizes").agg(
            expr("sum(size(array_intersect(of_a, of_b))) AS overlap")
        )
        similar_pairs = overlaps.filter(self._reaches_threshold("overlap", "sizes"))
        return similar_pairs.selectExpr(
            "a", "b", "overlap / (sizes - overlap) AS similarity"
        )


def _identity_columns(docs: DataFrame) -> list[Column]:
    return [col("doc_id").cast("bigint"), row_hash(docs).alias("content")]


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate identical sets into one node each, returning ``(digest, node, first, copies)``."""
    by_digest = profiles.filter(_LINKABLE).groupBy("digest")
    return materialize(
        by_digest.agg(
            *map(
                expr,
                (
                    "min(node) AS node",
                    f"min({_ROW_KEY}) AS first",
                    "count(*) AS copies",
                ),
            )
        )
    )


def _entries(profiles: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Build an inverted index with one row per node and prefix ``shingle``. Each node starts in its own component."""
    bitmap_columns = [f"bitmap[{word}] AS bits{word}" for word in range(BITMAP_WORDS)]
    return (
        profiles.join(distinct_sets, "node", "left_semi")
        .selectExpr(
            "node",
            "size",
            "shared",
            *bitmap_columns,
            "posexplode(prefix) AS (place, shingle)",
        )
        .selectExpr("*", "node AS component", "1L AS members")
    )


def _with_components(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Update each entry's ``component`` and ``members`` count, so the next pivots come from small components."""
    sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    with_sizes = HotKeys.among(sizes, "component", "members").join(
        components, sizes, "component", salt="node"
    )
    joined = entries.drop("component", "members").join(with_sizes, "node", "left")
    return joined.withColumns(
        {
            "component": coalesce("component", "node"),
            "members": coalesce("members", lit(1)),
        }
    )
