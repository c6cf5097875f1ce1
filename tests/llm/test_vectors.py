"""Tests for near-duplicate embeddings and nearest neighbours against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    LARGE_SCALE_CONF,
    reference_components,
    configured,
    read_parquet_rows,
    table,
)
from tillwatch.llm import queries
from tillwatch.llm.vectors.near_duplicates import group_similar_embeddings
from tillwatch.llm.vectors.neighbours import find_nearest_neighbours
from tillwatch.llm.vectors.one_bit_codes import OneBitQuantiser
from tillwatch.llm.vectors.product_quantiser import (
    InvertedIndex,
    ProductQuantiser,
    as_points,
)
from tillwatch.llm.vectors.usable import l2_normalise_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
    [3.0, 4.0, 0.0],
]


def make_vectors_df(spark, matrix):
    return table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)


def rotate_vectors(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def exact_neighbours(matrix, query_ids, k):
    scores = matrix[query_ids].astype(np.float64) @ matrix.astype(np.float64).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, int(vec_id)): row[vec_id]
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row)[:k]
    }


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF])
def test_groups_match_brute_force_with_one_large_cluster(spark, plan):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalise_rows(rng.normal(size=(500, 30)))
    cluster = rotate_vectors(rng, np.repeat(unit_vectors[:1], 300, axis=0), 0.972)
    matrix = np.vstack(
        [
            unit_vectors,
            cluster,
            cluster[:20],
            7 * rotate_vectors(rng, unit_vectors[:80], 0.99),
        ]
    ).astype(np.float32)
    cosines = l2_normalise_rows(matrix) @ l2_normalise_rows(matrix).T
    adjacency = {
        vec_id: set(np.flatnonzero(cosines[vec_id] >= 0.95).tolist()) - {vec_id}
        for vec_id in range(len(matrix))
    }
    components = reference_components(adjacency)

    with configured(spark, plan):
        actual = sorted(
            map(
                tuple,
                group_similar_embeddings(
                    make_vectors_df(spark, matrix), recall=1.0
                ).collect(),
            )
        )
    assert actual == [
        (
            vec_id,
            len(adjacency[vec_id]),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in adjacency
    ]


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalise_rows(rng.normal(size=(12_000, 64)))
    matrix = np.vstack(
        [
            unit_vectors,
            rotate_vectors(rng, unit_vectors[:2000], 0.9501),
            rotate_vectors(rng, unit_vectors[2000:4000], 0.9499),
        ]
    )
    duplicates = (
        group_similar_embeddings(make_vectors_df(spark, matrix))
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.vec_id == row.component_id + 12_000 < 14_000 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.99 * 2000


def test_invalid_vectors_form_singleton_groups(spark):
    valid_vectors = [[3.0, 4.0], [3.0, 4.0], [3e30, 4e30], [-3.0, -4.0]]
    rows = [
        (vec_id, vector, 9)
        for vec_id, vector in enumerate(valid_vectors + INVALID_VECTORS)
    ]
    embeddings_df = table(
        spark, [*rows, rows[0], (None, [3.0, 4.0], 9)], f"{VECTORS_SCHEMA}, id long"
    )
    actual = sorted(map(tuple, group_similar_embeddings(embeddings_df).collect()))
    assert actual == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        *[(n, 0, n, True) for n in range(3, 12)],
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        group_similar_embeddings(empty_df).collect()
        == find_nearest_neighbours(empty_df, empty_df).collect()
        == []
    )


def test_asymmetric_distances_match_distances_to_decoded_vectors():
    points = np.random.default_rng(3).normal(size=(400, 16)).astype(np.float32)
    quantiser = ProductQuantiser.fit(points, 2, 16)
    codes = quantiser.encode(points)
    expected = np.square(quantiser.decode(codes)[:, None] - points[:5]).sum(axis=2)
    assert quantiser.asymmetric_distances(codes, points[:5]) == pytest.approx(
        expected, abs=1e-3
    )


def test_asymmetric_distances_match_decoded_distances_across_inverted_lists():
    points = as_points(np.random.default_rng(3).normal(size=(400, 13)))
    index = InvertedIndex.fit(points, 10_000, 0.95, 0.9)
    list_ids = index.nearest_lists(points)[:, 0]
    residuals = index.residuals(points, list_ids)
    codes = index.fine.encode(residuals)
    expected = np.square(
        (points - residuals + index.fine.decode(codes))[:, None] - points[:5]
    ).sum(axis=2)
    assert len(set(list_ids)) > 10
    assert index.asymmetric_distances(list_ids, codes, points[:5]) == pytest.approx(
        expected, abs=1e-5
    )


def test_larger_index_has_more_lists_and_probes_a_smaller_fraction():
    sample = np.random.default_rng(4).normal(size=(4000, 32))
    small_index, large_index = (
        InvertedIndex.fit(sample, num_vectors, 0.95, 0.99)
        for num_vectors in (10_000, 10_000_000)
    )
    assert large_index.lists > 500 * small_index.lists
    assert (
        large_index.probes / large_index.lists
        < small_index.probes / small_index.lists / 50
    )


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF])
def test_search_has_high_recall_and_exact_scores_for_uncentred_unnormalised_vectors(
    spark, plan
):
    rng = np.random.default_rng(5)
    matrix = (
        (rng.normal(size=(3000, 24)) + 0.5) * rng.lognormal(0, 0.3, (3000, 1))
    ).astype(np.float32)
    expected = exact_neighbours(matrix, list(range(0, 3000, 20)), 20)
    with configured(spark, plan):
        vectors_df = make_vectors_df(spark, matrix)
        actual = (
            find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
            .orderBy("query_id", "rank")
            .collect()
        )

    assert [row.rank for row in actual] == list(range(1, 21)) * 150
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(hits) >= 0.99 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], rel=1e-12
    )


def test_breaks_ties_by_smallest_id_among_many_identical_vectors(spark):
    matrix = np.random.default_rng(6).normal(size=(900, 16))
    matrix[::3] = 10.0
    with configured(spark, LARGE_SCALE_CONF):
        vectors_df = make_vectors_df(spark, matrix)
        actual = (
            find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 6"), k=4)
            .orderBy("rank")
            .collect()
        )
    assert [(row.vec_id, row.score) for row in actual] == [
        (0, 1600.0),
        (3, 1600.0),
        (9, 1600.0),
        (12, 1600.0),
    ]


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    valid_vectors = [[1.0, 0.0], [2.0, 5.0], [-1.0, 0.0]]
    rows = [
        (vec_id, vector, 0.5)
        for vec_id, vector in enumerate(valid_vectors + INVALID_VECTORS)
    ]
    vectors_df = table(
        spark,
        [*rows, rows[1], (None, [9.0, 9.0], 0.5)],
        f"{VECTORS_SCHEMA}, score double",
    )
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    ).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]


def test_one_bit_estimates_are_unbiased_and_consistent_with_reported_error():
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(5000, 100)) + 2
    quantiser = OneBitQuantiser.around(vectors.mean(axis=0), seed=0)
    estimates, errors = quantiser.estimate(vectors[0], quantiser.encode(vectors))
    z_scores = (estimates - vectors @ vectors[0]) / errors
    assert abs(z_scores.mean()) < 0.1
    assert 0.6 < z_scores.std() < 1.05


def test_search_query_has_high_recall_on_sample_table(spark, sample_book):
    rows = sorted(
        read_parquet_rows(sample_book, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = exact_neighbours(
        np.array([row["embedding"] for row in rows]), list(range(0, len(rows), 20)), 20
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, sample_book).collect()
    }
    assert len(actual & expected.keys()) >= 0.99 * len(expected)
