import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    sort_rows,
    preserves_conflicting_columns,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import hilbert_blocks, queries
from wardline.llm.hilbert_blocks import (
    hilbert_keys,
    iter_blocks_with_candidates,
    to_blocks,
)
from wardline.llm.vector_codes import Quantizer, compress_vectors


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def brute_force(vectors, parts, entries, rounds=2):
    """Compute product quantization codes, errors and codebooks by exhaustive search. Vectors must be in ID order."""
    subvectors = np.split(
        np.floor(np.array(vectors) * 256).astype(np.int64), parts, axis=1
    )
    codes, errors, codebooks = [], 0, []
    for points in subvectors:
        codebook = points[:entries].copy()
        for iteration in range(rounds + 1):
            distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            for centroid_id in set(assignments) if iteration < rounds else ():
                codebook[centroid_id] = (
                    points[assignments == centroid_id].sum(axis=0)
                    // (assignments == centroid_id).sum()
                )
        codes.append(assignments)
        codebooks.append(codebook)
        errors += distances.min(axis=1)
    return (
        [bytes(code) for code in np.array(codes).T.tolist()],
        errors.tolist(),
        np.array(codebooks),
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (6, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_candidate_lists_are_small_and_include_nearest_centroids():
    points = np.random.default_rng(0).integers(-40, 40, (60_000, 4))
    codebooks = points[None, :64]
    blocks = list(
        iter_blocks_with_candidates(
            to_blocks(0, np.arange(len(points)), points), codebooks
        )
    )
    assert np.mean([len(block.shortlist) for block in blocks]) < 24
    assert sorted(np.concatenate([block.rows for block in blocks])) == list(
        range(len(points))
    )
    for block in blocks:
        distances = ((points[block.rows, None] - codebooks[0]) ** 2).sum(axis=2)
        assert np.array_equal(
            block.nearest(codebooks), [distances.argmin(axis=1), distances.min(axis=1)]
        )
        assert np.array_equal(block.total, points[block.rows].sum(axis=0))


def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(hilbert_blocks, "POINTS_PER_BLOCK", 8)
    points = np.random.default_rng(1).integers(-9, 6, (1_500, 6)) / 300
    points[20::3] = points[5]
    points[1] = points[0]
    codes, errors, codebooks = brute_force(points, parts=3, entries=12, rounds=3)
    rows = reversed(list(enumerate(points.tolist())))
    compressed = compress_vectors(
        embeddings(spark, rows), Quantizer(parts=3, entries=12, rounds=3)
    )
    assert collect_sorted_rows(compressed.rows) == sort_rows(
        zip(range(len(points)), codes, errors)
    )
    assert np.array_equal(compressed.codebooks, codebooks)
    decoded = np.array(
        [
            row[1]
            for row in sorted(
                compressed.rows.select("vec_id", compressed.decoded()).collect()
            )
        ]
    )
    assert ((decoded * 256 - np.floor(points * 256)) ** 2).sum(
        axis=1
    ).tolist() == errors


def test_handles_edge_case_rows(spark):
    rows = [
        (None, [0.0, 0.0, 0.0]),
        (1, [2.0, 2.0, -0.5]),
        (1, [1.0, 1.0, 1.0]),
        (1, [1.0, 1.0, 1.0]),
    ]
    rows += [(2, [1e300, -1e300, 0.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [1.0] * 5,
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, start=-9)]),
        "code",
        "row",
        "given",
    )
    compressed = compress_vectors(vectors_df, Quantizer(scale=1, parts=2))
    expected = [
        (1, b"\0\0", 0),
        (1, b"\0\0", 0),
        (1, b"\2\2", 0),
        (2, b"\3\3", 0),
        (None, b"\4\3", 0),
    ]
    assert collect_sorted_rows(compressed.rows, "vec_id", "code", "error") == sort_rows(
        expected
    )
    assert compressed.codebooks[1].tolist() == [[1, 0], [1, 0], [-1, 0], [0, 0], [0, 0]]
    assert (
        preserves_conflicting_columns(compressed.rows)
        and "embedding" not in compressed.rows.columns
    )


def test_max_quantization_error_fits_in_int64(spark):
    vectors_df = embeddings(spark, [(1, [1e300] * 64), (2, [-1e300] * 64)])
    (_, min_error), (_, max_error) = collect_sorted_rows(
        compress_vectors(vectors_df, Quantizer(entries=1, rounds=0)).rows,
        "vec_id",
        "error",
    )
    assert min_error == 0 and 2**62 < max_error < 2**63


def test_empty_table_produces_empty_codebooks(spark):
    compressed = compress_vectors(embeddings(spark, []))
    assert compressed.rows.collect() == [] and compressed.codebooks.size == 0


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    vectors_df = queries.load_table(spark, sample_dir, "embeddings")
    vectors_df = vectors_df.selectExpr(
        "vec_id", "embedding", "IF(label < 2, NULL, label) AS label"
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, points, labels = zip(*vectors_df.sort("vec_id").collect())
    codes, errors, codebooks = brute_force(points, parts=16, entries=64)
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.ravel().tolist()).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    expected = zip(
        ids,
        map(bytes.hex, codes),
        errors,
        map(error_by_label.get, labels),
        [digest] * len(ids),
    )
    assert collect_sorted_rows(
        queries.embedding_codes(spark, str(tmp_path))
    ) == sort_rows(expected)
