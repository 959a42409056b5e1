"""Test graph algorithms against pure-Python references, on sample data and a graph with a hub, a chain and isolated components."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tagpulse.graph import distance
from tagpulse.graph.communities import detect_communities
from tagpulse.graph.components import connected_components
from tagpulse.graph.tag_graph import TagGraph
from tagpulse.operators.mentions import tagged_posts
from tagpulse.operators.pairs import pair_counts
from tagpulse.operators.watchlist import WATCHED_TAGS
from tagpulse.plans import cooccurrence
from tagpulse.sources.dataset import POSTS
from tests.support import (
    assert_same_rows,
    count_tag_pairs,
    make_post_rows,
    create_posts_df,
    read_column,
    collect_sorted_rows,
    tags_in,
    write_data_dir,
)

Neighbours = dict[str, dict[str, int]]

GRAPH_SHAPE_POSTS = [
    *(f"#bigdata #leaf{i}" for i in range(30)),
    *(
        f"{a} {b}"
        for a, b in pairwise(["#leaf0", *(f"#link{i}" for i in range(9)), "#AI"])
    ),
    *(f"#{a}_clique #{b}_clique" for a, b in combinations("abcd", 2)),
    # Cascading k-core pruning: each #peel tag drops below degree 3 once the next one is removed.
    *(
        "#peel1 #a_clique #b_clique",
        "#peel2 #peel1 #a_clique",
        "#peel3 #peel2 #a_clique",
    ),
    *("#island1 #island2", "#alone #ALONE", "#spark", "no tags", None),
] * 2 + ["#once #leaf1"]


@pytest.fixture(params=["sample", "shapes"])
def data_dir(request, spark, sample_dir, tmp_path, monkeypatch) -> str:
    if request.param == "sample":
        return sample_dir
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(distance, "_LEVELS_PER_WRITE", 4)
    return write_data_dir(tmp_path, {POSTS: make_post_rows(*GRAPH_SHAPE_POSTS)})


@pytest.fixture
def texts(data_dir) -> list[str | None]:
    return read_column(POSTS, data_dir, "text")


def build_adjacency_map(texts, min_count: int = 1) -> Neighbours:
    graph = defaultdict(dict)
    for (a, b), count in count_tag_pairs(texts).items():
        if count >= min_count:
            graph[a][b] = graph[b][a] = count
    return dict(graph)


def extract_distinct_tags(texts) -> set[str]:
    return {tag for text in texts for tag in tags_in(text)}


def compute_hop_distances(
    source: str, graph: Neighbours, allowed_tags: set[str]
) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for tag in queue:
        for neighbour in graph.get(tag, ()):
            if neighbour in allowed_tags and neighbour not in hops:
                hops[neighbour] = hops[tag] + 1
                queue.append(neighbour)
    return hops


def validate_and_compute_modularity(rows, graph: Neighbours) -> float:
    """Validate node strengths, community labels and connectivity, then return the modularity."""
    assert sorted((row.word, row.strength) for row in rows) == sorted(
        (t, sum(graph[t].values())) for t in graph
    )
    communities = defaultdict(set)
    for row in rows:
        communities[row.community].add(row.word)
    total_strength = sum(row.strength for row in rows)
    modularity = 0
    for label, members in communities.items():
        assert label == min(members)
        assert set(compute_hop_distances(label, graph, members)) == members
        weights = [
            (neighbour in members, count)
            for tag in members
            for neighbour, count in graph[tag].items()
        ]
        modularity += (
            sum(n for is_internal, n in weights if is_internal) / total_strength
            - (sum(n for _, n in weights) / total_strength) ** 2
        )
    return modularity


def test_connected_components_match_reference(spark, data_dir, texts):
    graph = build_adjacency_map(texts)
    unvisited = extract_distinct_tags(texts)
    expected = []
    while unvisited:
        members = set(compute_hop_distances(label := min(unvisited), graph, unvisited))
        expected += [(tag, label, len(members)) for tag in members]
        unvisited -= members

    assert collect_sorted_rows(cooccurrence.tag_components(spark, data_dir)) == sorted(
        expected
    )


def test_long_chain_forms_single_component(spark):
    chain_df = create_posts_df(spark, *(f"#n{i:03} #n{i + 1:03}" for i in range(300)))

    assert set(
        collect_sorted_rows(
            connected_components(tagged_posts(chain_df)), "component", "size"
        )
    ) == {("#n000", 301)}


def test_pagerank_matches_reference(spark, data_dir, texts):
    graph = build_adjacency_map(texts)
    strength = {tag: sum(edges.values()) for tag, edges in graph.items()}
    score = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        score = {
            tag: 0.15 / len(graph)
            + 0.85
            * sum(
                score[neighbour] * n / strength[neighbour]
                for neighbour, n in edges.items()
            )
            for tag, edges in graph.items()
        }

    assert_same_rows(
        cooccurrence.tag_pagerank(spark, data_dir).collect(),
        [(t, strength[t], score[t]) for t in graph],
    )


def test_watchlist_distances_match_reference(spark, data_dir, texts):
    graph = build_adjacency_map(texts)
    tags = extract_distinct_tags(texts)
    hops_by_source = {
        source: compute_hop_distances(source, graph, tags)
        for source in tags.intersection(WATCHED_TAGS)
    }
    expected = [
        (
            tag,
            *min(
                (
                    (hops[tag], source)
                    for source, hops in hops_by_source.items()
                    if tag in hops
                ),
                default=(None, None),
            ),
        )
        for tag in tags
    ]

    assert_same_rows(
        cooccurrence.watchlist_distance(spark, data_dir).collect(), expected
    )


def test_k_core_matches_reference(spark, data_dir, texts):
    graph = build_adjacency_map(texts, min_count=2)
    core = set(graph)
    while low_degree_tags := {
        tag for tag in core if len(core.intersection(graph[tag])) < 3
    }:
        core -= low_degree_tags

    assert core
    assert collect_sorted_rows(cooccurrence.tag_core(spark, data_dir)) == sorted(
        (tag, len(graph[tag]), len(core.intersection(graph[tag]))) for tag in core
    )


def test_communities_meet_modularity_threshold(spark, data_dir, texts):
    rows = cooccurrence.tag_communities(spark, data_dir).collect()

    assert (
        validate_and_compute_modularity(rows, build_adjacency_map(texts, min_count=2))
        >= 0.5
    )


def test_recovers_planted_communities_with_uninformative_edge_weights(spark):
    rng = random.Random(8)
    num_tags = 600
    num_communities = 6

    def sample_neighbour(tag: int) -> int:
        return (
            rng.randrange(num_tags)
            if rng.random() < 0.38
            else rng.randrange(tag % num_communities, num_tags, num_communities)
        )

    texts = [
        f"#t{tag} #t{sample_neighbour(tag)}"
        for tag in range(num_tags)
        for _ in range(8)
    ]

    rows = detect_communities(
        TagGraph.of_pairs(pair_counts(create_posts_df(spark, *texts)))
    ).collect()

    assert validate_and_compute_modularity(rows, build_adjacency_map(texts)) >= 0.45
    largest_overlaps = Counter(
        (row.community, int(row.word[2:]) % num_communities) for row in rows
    ).most_common(num_communities)
    assert sum(count for _, count in largest_overlaps) >= 0.85 * num_tags


def test_community_detection_is_robust_to_hub_tag(spark):
    cliques = [
        [f"#c{clique_id}_{member}" for member in range(25)] for clique_id in range(40)
    ]
    texts = [" ".join(clique) for clique in cliques] + [
        f"{tag} #hub" for clique in cliques for tag in clique
    ] * 10

    rows = detect_communities(
        TagGraph.of_pairs(pair_counts(create_posts_df(spark, *texts)))
    ).collect()

    assert validate_and_compute_modularity(rows, build_adjacency_map(texts)) >= 0.47
