"""Test tag pairs and frequent itemsets against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tagpulse.operators.digests import pair_digest, pair_summary
from tagpulse.operators.itemsets import frequent_tag_sets
from tagpulse.operators.mentions import tagged_posts
from tagpulse.operators.pairs import (
    LEADING_TAGS_PER_CHUNK,
    pair_association,
    pair_counts,
)
from tagpulse.operators.skew import HotKeys
from tests.support import (
    assert_same_rows,
    create_df,
    count_tag_pairs,
    create_posts_df,
    collect_sorted_rows,
    tags_in,
)


def wide_post(tags: int) -> str:
    return " ".join(f"#t{i}" for i in range(tags))


def generate_random_posts(seed: int, count: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [
        " ".join(f"#T{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 6)))
        for _ in range(count)
    ]
    return [*texts, None, "#alone #ALONE"]


def test_counts_each_pair_once_per_post_across_chunks(spark):
    sizes = [
        1,
        2,
        LEADING_TAGS_PER_CHUNK,
        LEADING_TAGS_PER_CHUNK + 1,
        LEADING_TAGS_PER_CHUNK + 2,
        2 * LEADING_TAGS_PER_CHUNK + 1,
        300,
        300,
    ]
    texts = [*map(wide_post, sizes), "#t1 #T1 #t0"]

    counts_df = pair_counts(create_posts_df(spark, *texts))

    assert {(a, b): count for a, b, count, _ in counts_df.collect()} == count_tag_pairs(
        texts
    )


def test_association_is_unchanged_by_salting(spark, as_if_large):
    texts = generate_random_posts(6, 400)
    posts_per_tag = Counter(tag for text in texts for tag in set(tags_in(text)))
    num_tagged_posts = sum(bool(tags_in(text)) for text in texts)

    assert_same_rows(
        pair_association(create_posts_df(spark, *texts)).collect(),
        [
            (
                a,
                b,
                n,
                posts_per_tag[a],
                posts_per_tag[b],
                n / (posts_per_tag[a] + posts_per_tag[b] - n),
                n * num_tagged_posts / (posts_per_tag[a] * posts_per_tag[b]),
            )
            for (a, b), n in count_tag_pairs(texts).items()
        ],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(3000).selectExpr(
        "if(id < 2900, 'hot', string(id)) AS key", "id"
    )
    key_counts_df = facts_df.groupBy("key").count()
    hot_keys = HotKeys.among(key_counts_df, "key", "count")

    joined_rows = (
        hot_keys.join(facts_df, key_counts_df, "key", salt="id")
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert hot_keys.values == ("hot",)
    assert sorted(row.id for row in joined_rows) == list(range(3000))
    assert len({row.task for row in joined_rows if row.key == "hot"}) > 1


@pytest.mark.parametrize("k", [1, 3, 50])
def test_pair_summary_finds_global_top_pair_not_ranked_first_in_any_batch(spark, k):
    existing_rows = [
        ("#steady", "#z", 14),
        *((f"#p{n}", "#z", 20 - n) for n in range(12)),
    ]
    new_rows = [(f"#q{n}", "#z", 20 - n, 1) for n in range(12)]
    schema = "tag_a STRING, tag_b STRING, count BIGINT"
    changes_df = create_df(
        spark,
        f"{schema}, sign INT",
        [("#steady", "#z", 14, -1), ("#steady", "#z", 21, 1), *new_rows],
    )
    totals = {row[0]: row[2] for row in (*existing_rows, *new_rows)} | {"#steady": 21}

    summary_df = pair_summary(
        pair_digest(create_df(spark, schema, existing_rows)), changes_df, k
    )

    expected = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:k]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            summary_df.filter("certain"), "rank", "tag_a", "count"
        )
    ] == expected


def test_frequent_itemsets_match_brute_force_with_duplicated_long_post(
    spark, as_if_large
):
    texts = [*generate_random_posts(7, 500), *[wide_post(26)] * 5, wide_post(45)]
    support_counts = Counter(
        subset
        for text in texts
        for size in (2, 3, 4)
        for subset in combinations(sorted(set(tags_in(text))), size)
    )

    itemsets_df = frequent_tag_sets(
        tagged_posts(create_posts_df(spark, *texts)), min_support=5
    )

    assert collect_sorted_rows(itemsets_df) == sorted(
        (" ".join(tags), len(tags), n) for tags, n in support_counts.items() if n >= 5
    )
