"""Verify that sketch estimates stay within their error bounds, compared with exact counts."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tagpulse.operators.sketches import (
    FrequentTags,
    PairSketch,
    hourly_tag_sketches,
    unique_tags_by_period,
)
from tagpulse.plans import estimates, streams
from tagpulse.scratch import materialize
from tagpulse.sources.dataset import POSTS, STORED_PAIRS, TOPIC_MESSAGES
from tagpulse.sources.messages import posts_in
from tests.support import (
    create_df,
    count_tag_pairs,
    create_posts_df,
    read_column,
    tags_in,
)


@pytest.fixture(scope="module")
def sample_mentions(sample_dir) -> list[tuple]:
    posts = zip(
        *(
            read_column(POSTS, sample_dir, column)
            for column in ("text", "author", "event_time")
        )
    )
    return [
        (tag, author, time) for text, author, time in posts for tag in tags_in(text)
    ]


def test_approx_unique_tags_is_within_error_bound(spark, sample_dir, sample_mentions):
    tags_by_period = defaultdict(list)
    for tag, _, time in sample_mentions:
        for period in (
            (f"{time:%Y-%m-%d %H}", f"{time:%Y-%m-%d}", "all") if time else ()
        ):
            tags_by_period[period].append(tag)

    actual = {
        period: (n, estimate)
        for period, n, estimate in estimates.approx_unique_tags(
            spark, sample_dir
        ).collect()
    }

    assert actual == {
        p: (len(tags), pytest.approx(len(set(tags)), rel=0.05, abs=2))
        for p, tags in tags_by_period.items()
    }


def test_hourly_sketch_stays_small_at_high_cardinality(spark):
    sketches = hourly_tag_sketches(
        spark.range(300_000).selectExpr("'#t' || id AS text", "now() AS event_time")
    )

    assert sketches.select(length("tags")).first()[0] < 17_000
    assert unique_tags_by_period(sketches).first().unique_estimate == pytest.approx(
        300_000, rel=0.05
    )


def test_approx_tag_reach_is_within_error_bound(spark, sample_dir, sample_mentions):
    authors_by_tag = defaultdict(list)
    for tag, author, _ in sample_mentions:
        authors_by_tag[tag].append(author)
    reach = {
        tag: len(set(authors) - {None, ""}) for tag, authors in authors_by_tag.items()
    }

    actual = {
        tag: (n, estimate)
        for tag, n, estimate in estimates.approx_tag_reach(spark, sample_dir).collect()
    }

    assert 0 in reach.values()
    assert actual == {
        tag: (len(authors_by_tag[tag]), n and pytest.approx(n, rel=0.05, abs=2))
        for tag, n in reach.items()
    }


def test_approx_count_quantiles_is_within_rank_error_bound(
    spark, sample_dir, sample_mentions
):
    window_keys = (
        (tag, time.timestamp() // 30 - lag)
        for tag, _, time in sample_mentions
        if time
        for lag in (0, 1)
    )
    counts = {
        "tag_count": sorted(Counter(tag for tag, _, _ in sample_mentions).values()),
        "window_count": sorted(Counter(window_keys).values()),
    }

    rows = estimates.approx_count_quantiles(spark, sample_dir).collect()

    assert sorted(row[:2] for row in rows) == [
        (measure, p) for measure in counts for p in (25, 50, 75, 90, 99)
    ]
    for measure, percentile, n, estimate in rows:
        sorted_counts = counts[measure]
        tolerance = 0.001 * n + 1
        assert n == len(sorted_counts) and estimate in sorted_counts
        min_rank = bisect_left(sorted_counts, estimate) + 1
        max_rank = bisect_right(sorted_counts, estimate)
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_approx_pair_lookup_is_within_error_bound(spark, sample_dir):
    exact = count_tag_pairs(read_column(POSTS, sample_dir, "text"))

    rows = estimates.approx_pair_lookup(spark, sample_dir).collect()

    errors = [row.estimate - exact[row.tag_a, row.tag_b] for row in rows]
    assert len(rows) == len(read_column(STORED_PAIRS, sample_dir, "tag_a"))
    assert {row.total_pairs for row in rows} == {exact.total()}
    assert min(errors) >= 0
    assert sum(error <= 0.0001 * rows[0].total_pairs for error in errors) >= 0.99 * len(
        rows
    )


def test_pair_sketch_with_collisions_has_fixed_size_and_never_undercounts(spark):
    texts = [f"#a{i % 40} #b{i % 23} #hub" for i in range(600)] + [None, "#alone"]
    exact = count_tag_pairs(texts)
    sketch = PairSketch(width=16, depth=3)
    cells = materialize(sketch.build(create_posts_df(spark, *texts)))

    rows = sketch.look_up(
        cells, create_df(spark, "tag_a STRING, tag_b STRING", exact)
    ).collect()

    assert cells.count() == 16 * 3
    assert all(
        exact[a, b] <= estimate <= total == exact.total()
        for a, b, estimate, total in rows
    )


def test_frequent_tags_error_bound_holds_with_few_counters(spark):
    rng = random.Random(9)
    sketch = FrequentTags(counters=20)
    batches = [
        [f"#t{int(rng.paretovariate(0.5))} #only{batch} #steady" for _ in range(300)]
        for batch in range(4)
    ]
    batches.insert(1, [None, "no tags"])
    batches.insert(0, [f"#flat{i}" for i in range(50)])
    summary = create_df(
        spark, "word STRING, estimate BIGINT, total_mentions BIGINT", []
    )
    for texts in batches:
        summary = sketch.merge(summary, create_posts_df(spark, *texts))

    exact = Counter(tag for texts in batches for text in texts for tag in tags_in(text))
    rows = summary.collect()
    estimated = Counter({row.word: row.estimate for row in rows})
    assert len(rows) <= 20
    assert {row.total_mentions for row in rows} == {exact.total()}
    assert all(0 <= exact[tag] - estimated[tag] <= exact.total() / 20 for tag in exact)


def test_stream_heavy_hitters_is_within_error_bound(spark, sample_dir):
    posts = posts_in(TOPIC_MESSAGES.read(spark, sample_dir)).collect()
    exact = Counter(tag for post in posts for tag in tags_in(post.text))
    total = exact.total()

    rows = streams.stream_heavy_hitters(spark, sample_dir).collect()

    assert {tag for tag, count in exact.items() if count >= 0.005 * total} <= {
        row.word for row in rows
    }
    for word, estimate, total_mentions in rows:
        assert total_mentions == total
        assert exact[word] >= 0.003 * total
        assert abs(estimate - exact[word]) <= 0.001 * total
