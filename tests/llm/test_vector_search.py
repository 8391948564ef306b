import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import (
    sort_rows,
    brute_force_components,
    track_tile_pair_counts,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import embedding_dedup, nearest_neighbours, queries, shard_search, sql
from wardline.llm.cluster_shards import assign_overlapping_shards
from wardline.llm.embedding_dedup import GraphSearchConfig, similar_vector_components
from wardline.llm.learned_partitions import fit_router, partition_graph
from wardline.llm.nearest_neighbours import SearchConfig
from wardline.llm.proximity_graph import build_graph, find_medoids, range_search
from wardline.llm.scratch import ScratchDir
from wardline.llm.vectors import nearest, normalize_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
]


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>, label int"
    ).coalesce(3)


def create_embeddings_df(spark, points, labels=1):
    return embeddings(
        spark, [(n, point.tolist(), n % labels) for n, point in enumerate(points)]
    )


def generate_clustered_points(num_points, num_clusters, noise_std, dimensions=24):
    rng = np.random.default_rng(num_points)
    centres = rng.normal(size=(num_clusters, dimensions))
    return centres[rng.integers(num_clusters, size=num_points)] + rng.normal(
        0, noise_std, (num_points, dimensions)
    )


def compute_recall(results, points):
    recalls = []
    for query_id in {row.query_id for row in results}:
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in neighbours] == sorted(
            (distances[row.vec_id], row.vec_id) for row in neighbours
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        recalls.append(np.isin([row.vec_id for row in neighbours], expected_ids).mean())
    return np.mean(recalls)


def test_partitions_are_balanced_and_router_finds_neighbours():
    points = generate_clustered_points(1_600, 40, 0.4)
    ids = np.arange(1_600)
    edges = np.array(nearest(points, ids, points, ids, 10)[:2])
    labels = partition_graph(points, edges, 8)
    assert (
        np.bincount(labels).max() <= 210
        and (labels[edges[0]] != labels[edges[1]]).mean() < 0.1
    )
    ranked_partitions = np.argsort(
        -fit_router(points, edges, 8).log_odds(points), axis=1
    )
    assert (ranked_partitions[edges[0], :2] == ranked_partitions[edges[1], :1]).any(
        axis=1
    ).mean() > 0.97


def test_neighbour_recall_with_small_tiles_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_neighbours, "VALUES_PER_BLOCK", 24 * 200)
    points = generate_clustered_points(3_000, 30, 0.8)
    points[::3] = points[0]
    vectors_df = create_embeddings_df(spark, points)
    config = SearchConfig(sample_rows=800, audit_queries=60)
    results = nearest_neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
    ).collect()
    assert len(results) == 1_500 and compute_recall(results, points) >= 0.9


def test_query_cost_scales_as_sqrt_of_row_count_beyond_single_router_capacity(
    spark, monkeypatch
):
    tile_pair_counts = track_tile_pair_counts(nearest_neighbours, monkeypatch)
    comparisons_per_query = []
    for num_points in (4_000, 16_000):
        points = generate_clustered_points(num_points, num_points // 80, 0.15)
        vectors_df = create_embeddings_df(spark, points).cache()
        config = SearchConfig(sample_rows=1_600, audit_queries=100)
        tile_pair_counts.clear()
        results = nearest_neighbours.nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 200"), config
        ).collect()
        assert (
            compute_recall(results, points) >= 0.9 and results[0].audited_recall >= 0.9
        )
        # Skip the first count, which comes from building the sample's k-NN graph.
        comparisons_per_query.append(sum(tile_pair_counts[1:]) / 200)
    assert comparisons_per_query[1] < 2.5 * comparisons_per_query[0] < 1_000


def test_neighbour_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (2, [4.0, 4.0]),
        (2, [5.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [(*row, None) for row in rows]), "score"
    )
    result_df = nearest_neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 4")
    )
    assert collect_sorted_rows(result_df.drop("audited_recall")) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 2, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_no_neighbours_for_empty_or_single_row_table(spark, rows):
    assert (
        nearest_neighbours.nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )


def test_neighbour_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors_df = queries.load_table(spark, data_dir, "embeddings").sort("vec_id")
    points = np.array([row.embedding for row in vectors_df.collect()])
    results = queries.embedding_neighbours(spark, data_dir).collect()
    assert len(results) == len(points) // 10 and compute_recall(results, points) >= 0.9


def test_pruning_drops_occluded_edges_and_range_search_from_medoids_has_high_recall():
    arc_points = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0, 0.1, 0.2, 0.3, -0.15, 1.5)]
    )
    assert np.flatnonzero(build_graph(arc_points, degree=4, alpha=1.2)[0]).tolist() == [
        1,
        4,
        5,
    ]
    nodes = normalize_rows(generate_clustered_points(900, 25, 0.25))
    edges = build_graph(nodes, 16, 1.2)
    entry_points = np.zeros((900, 900), dtype=bool)
    entry_points[:, find_medoids(nodes)] = True
    actual = range_search(nodes, nodes, edges | edges.T, entry_points, 0.93, beam=12)
    expected = nodes @ nodes.T >= 0.93
    assert (
        edges.sum(axis=1).max() <= 17
        and not (actual & ~expected).any()
        and actual.sum() > 0.9 * expected.sum()
    )


def test_parallel_vectors_are_each_assigned_to_two_bounded_shards(spark):
    rows = [(0, n, 1, [n + 1.0, 2 * (n + 1.0)]) for n in range(150)]
    nodes_df = spark.createDataFrame(
        rows, "group long, node long, copies long, vector array<double>"
    )
    with ScratchDir(spark, "shards") as scratch:
        members_df = assign_overlapping_shards(nodes_df, 16, scratch)
        assert (
            members_df.groupBy("group").count().agg({"count": "max"}).first()[0] <= 16
        )
        assert collect_sorted_rows(
            members_df.distinct().groupBy("node").count()
        ) == sort_rows((n, 2) for n in range(150))


def test_components_match_brute_force_when_dense_cluster_spans_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(shard_search, "QUERIES_PER_TILE", 150)
    points = np.vstack(
        [
            generate_clustered_points(500, 1, 0.1),
            generate_clustered_points(900, 200, 0.25),
            np.ones((100, 24)),
        ]
    )
    ids = np.arange(len(points))
    expected_links = (
        (normalize_rows(points) @ normalize_rows(points).T >= 0.93)
        & (ids[:, None] % 2 == ids % 2)
        & (ids[:, None] != ids)
    )
    component_ids = brute_force_components(
        ids.tolist(), lambda left, right: expected_links[left, right]
    )
    config = GraphSearchConfig(shard_rows=128, recall=1.0, audit_rows=2_000)
    result_df = similar_vector_components(
        create_embeddings_df(spark, points, labels=2), config, "label"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, int(expected_links[n].sum()), component_ids[n], component_ids[n] == n, 1.0)
        for n in component_ids
    )


def test_components_handle_edge_case_rows(spark):
    rows = [
        (7, [1.0, 0.0], 1),
        (7, [1.0, 0.0], 1),
        (None, [1e200, 1e199], 1),
        (3, [1.0, 0.45], 1),
        (4, [1.0, 0.0], 2),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (8, [1.0, 0.0, 0.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    rows += [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, start=10)]
    result_df = similar_vector_components(
        with_conflicting_columns(embeddings(spark, rows), "kept"), within="label"
    )
    expected_linked_rows = [
        (7, 2, 3, False),
        (7, 2, 3, False),
        (None, 3, 3, False),
        (3, 1, 3, True),
    ]
    assert collect_sorted_rows(result_df.drop("audited_recall")) == sort_rows(
        expected_linked_rows + [(n, 0, n, True) for n, *_ in rows[4:]]
    )


def generate_near_threshold_pairs(num_pairs):
    """Generate unclustered unit vectors where rows i and i + num_pairs have a cosine similarity of 0.935."""
    rng = np.random.default_rng(num_pairs)
    base_vectors = normalize_rows(rng.normal(size=(num_pairs, 32)))
    orthogonal = rng.normal(size=(num_pairs, 32))
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return np.vstack(
        [base_vectors, 0.935 * base_vectors + math.sqrt(1 - 0.935**2) * orthogonal]
    )


def test_graph_search_finds_cross_shard_links_and_only_audit_uses_exact_search(
    spark, monkeypatch
):
    exact_query_counts = []

    def spy_exact_findings(nodes_df, queries_df, *args):
        exact_query_counts.append(queries_df.count())
        return shard_search.exact_findings(nodes_df, queries_df, *args)

    monkeypatch.setattr(embedding_dedup, "exact_findings", spy_exact_findings)
    config = GraphSearchConfig(shard_rows=64, audit_rows=300)
    results = similar_vector_components(
        create_embeddings_df(spark, generate_near_threshold_pairs(1_000)), config
    ).collect()
    assert exact_query_counts == [600] and results[0].audited_recall >= 0.99
    assert (
        np.mean(
            [
                row.n_links == 1 and row.component_id == row.vec_id % 1_000
                for row in results
            ]
        )
        >= 0.98
    )


def test_falls_back_to_exact_search_when_recall_target_is_not_met(spark):
    config = GraphSearchConfig(shard_rows=16, widenings=0)
    result_df = similar_vector_components(
        create_embeddings_df(spark, generate_near_threshold_pairs(300)), config
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, 1, n % 300, n < 300, 1.0) for n in range(600)
    )


def test_probes_measure_recall_on_unlinked_vectors_without_merging_components(spark):
    arc_points = [[math.cos(0.45 * step), math.sin(0.45 * step)] for step in range(8)]
    result_df = similar_vector_components(
        create_embeddings_df(spark, np.array(arc_points))
    )
    assert collect_sorted_rows(result_df) == [(n, 0, n, True, 1.0) for n in range(8)]


def test_empty_table_produces_no_components(spark):
    assert similar_vector_components(embeddings(spark, [])).collect() == []


def test_near_duplicate_query_matches_reference_sql(spark, tmp_path):
    vectors_df = create_embeddings_df(
        spark, generate_clustered_points(400, 60, 0.25), labels=3
    ).union(embeddings(spark, [(-1, [0.0] * 24, 0)]))
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
        "embeddings"
    )
    expected = sort_rows(connection.sql(sql.NEAR_DUPLICATE_EMBEDDINGS).fetchall())
    assert (
        collect_sorted_rows(
            queries.near_duplicate_embeddings(spark, str(tmp_path)).drop(
                "audited_recall"
            )
        )
        == expected
    )
