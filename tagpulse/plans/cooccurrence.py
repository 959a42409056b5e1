"""Tag co-occurrence queries: pairs, frequent itemsets and graph analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.graph.communities import detect_communities
from tagpulse.graph.components import connected_components
from tagpulse.graph.core import k_core
from tagpulse.graph.distance import distances
from tagpulse.graph.pagerank import pagerank
from tagpulse.graph.tag_graph import TagGraph
from tagpulse.operators import itemsets, pairs
from tagpulse.operators.mentions import tagged_posts
from tagpulse.operators.watchlist import WATCHED_TAGS
from tagpulse.plans.sql_fragments import WITH_POSTS
from tagpulse.sources.dataset import POSTS

# Minimum co-occurrence count for a strong edge; a single co-occurrence may be noise.
_MIN_CORE_EDGE_WEIGHT = 2


def _build_tag_graph(
    spark: SparkSession, data_dir: str, min_count: int = 1
) -> TagGraph:
    return TagGraph.of_pairs(pairs.pair_counts(POSTS.read(spark, data_dir)), min_count)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten tag pairs that appear in the most archived posts."""
    return pairs.top_pairs(pairs.pair_counts(POSTS.read(spark, data_dir)))


TOP_PAIRS_SQL = f"""{WITH_POSTS}
SELECT row_number() OVER (ORDER BY count DESC, tag_a, tag_b)::INT AS rank, tag_a, tag_b, count
FROM pairs QUALIFY rank <= 10
"""


def pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift of each tag pair."""
    return pairs.pair_association(POSTS.read(spark, data_dir))


PAIR_ASSOCIATION_SQL = f"""{WITH_POSTS},
held AS (SELECT word, count(*) AS n FROM holdings GROUP BY word)
SELECT tag_a, tag_b, count, a.n AS posts_a, b.n AS posts_b, count / (a.n + b.n - count) AS jaccard,
       count * (SELECT count(DISTINCT row_no) FROM holdings) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.word = tag_a JOIN held b ON b.word = tag_b
"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five tags that co-occur most often with each tag."""
    return pairs.related_tags(POSTS.read(spark, data_dir))


RELATED_TAGS_SQL = f"""{WITH_POSTS}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY count DESC, partner)::INT AS rank, partner AS related,
       count, count / n AS confidence
FROM edges JOIN (SELECT word, count(*) AS n FROM holdings GROUP BY word) USING (word) QUALIFY rank <= 5
"""


def rising_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clock hour, find the ten pairs with the largest hour-over-hour increase in count."""
    return pairs.rising_pairs(POSTS.read(spark, data_dir))


RISING_PAIRS_SQL = f"""{WITH_POSTS},
counts AS (SELECT date_trunc('hour', event_time) AS hour_start, tag_a, tag_b, count(*) AS n
           FROM meetings WHERE event_time IS NOT NULL GROUP BY 1, 2, 3),
gains AS (
    SELECT hour_start, tag_a, tag_b, now.n AS current_count, coalesce(past.n, 0) AS previous_count,
           current_count - previous_count AS gain
    FROM counts now LEFT JOIN (SELECT * REPLACE (hour_start + INTERVAL 1 HOUR AS hour_start) FROM counts) past
    USING (hour_start, tag_a, tag_b))
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, current_count DESC, tag_a, tag_b)::INT AS rank,
       * EXCLUDE (hour_start)
FROM gains WHERE gain > 0 QUALIFY rank <= 10
"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags, with a support of at least five posts and 0.01% of all posts."""
    posts = POSTS.read(spark, data_dir)
    return itemsets.frequent_tag_sets(
        tagged_posts(posts), min_support=max(5, -(-posts.count() // 10_000))
    )


FREQUENT_TAG_SETS_SQL = f"""{WITH_POSTS},
threshold AS (SELECT greatest(5, ceil(count(*) / 10000)) AS posts FROM posts),
common AS (SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT posts FROM threshold)),
subsets AS (
    SELECT row_no, word AS tags, word AS largest, 1 AS size FROM common
    UNION ALL
    SELECT row_no, tags || ' ' || word, word, size + 1 FROM subsets JOIN common USING (row_no)
    WHERE word > largest AND size < 4)
SELECT tags, size, count(*) AS support FROM subsets WHERE size > 1 GROUP BY 1, 2
HAVING count(*) >= (SELECT posts FROM threshold)
"""


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the tag graph to find isolated groups of tags."""
    return connected_components(tagged_posts(POSTS.read(spark, data_dir)))


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags by PageRank centrality in the co-occurrence graph."""
    return pagerank(_build_tag_graph(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of tags that co-occur more often than expected by chance."""
    return detect_communities(_build_tag_graph(spark, data_dir, _MIN_CORE_EDGE_WEIGHT))


def watchlist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's hop distance from the watched tags in the co-occurrence graph."""
    return distances(tagged_posts(POSTS.read(spark, data_dir)), WATCHED_TAGS)


def tag_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k = 3) of the tag graph after dropping low-weight edges."""
    return k_core(_build_tag_graph(spark, data_dir, _MIN_CORE_EDGE_WEIGHT))
