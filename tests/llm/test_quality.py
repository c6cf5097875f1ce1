"""Tests for the quality classifier: numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import prose, read_parquet_rows, table
from tillwatch.llm import queries
from tillwatch.llm.quality.classifier import fit_quality_model, score_quality
from tillwatch.llm.quality.discriminant import QuadraticDiscriminant, compute_moments
from tillwatch.llm.quality.statistics import FEATURE_NAMES, compute_text_statistics

TEXTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    """Generate deliberately low-quality text for the tests."""
    words = prose(seed).split()
    return [" ".join([words[0]] * 100), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


def test_log_odds_match_gaussian_log_density_difference_with_shrinkage():
    rng = np.random.default_rng(0)
    class_specs = [(40_000, 0), (80_000, 1)]
    class_samples = [
        rng.normal(size=(size, 3)) @ rng.normal(size=(3, 3)) + shift
        for size, shift in class_specs
    ]
    points = rng.normal(size=(20, 3))
    shrinkage_target = np.diag(np.vstack(class_samples).var(axis=0))

    def log_density(samples):
        covariance = 0.7 * np.cov(samples.T) + 0.3 * shrinkage_target
        offsets = points - samples.mean(axis=0)
        distances = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        return (
            np.log(len(samples)) - (np.log(np.linalg.det(covariance)) + distances) / 2
        )

    model = QuadraticDiscriminant.from_moments(
        np.stack([compute_moments(samples) for samples in class_samples]), 0.3
    )
    assert model.log_odds(points) == pytest.approx(
        log_density(class_samples[1]) - log_density(class_samples[0]), abs=0.01
    )


def test_computes_statistics_over_full_text():
    (row,) = compute_text_statistics(pa.array(["Go go go!\n42\n42"]))
    actual = dict(zip(FEATURE_NAMES, [*np.expm1(row[:3]), *np.square(np.sin(row[3:]))]))
    expected = {
        "words": 5,
        "letters": 6 / 11,
        "digits": 4 / 11,
        "distinct words": 4 / 5,
        "repeated lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_separates_low_quality_text_from_prose_despite_dirty_input(spark):
    training_rows = [
        (doc_id, prose(doc_id) if doc_id % 4 else junk(doc_id)) for doc_id in range(200)
    ]
    labels = [
        *[(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)],
        (1, None),
        (None, 0),
        (999, 0),
        (2, 7),
        (3, 1),
    ]
    model = fit_quality_model(
        table(spark, [*training_rows, (None, None)], TEXTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
    )

    texts = [
        prose(500),
        prose(500),
        prose(501, 60),
        junk(502),
        junk(503),
        prose(504) + " spam" * 200_000,
        None,
        "",
    ]
    docs_df = table(
        spark, [(None, text, "old") for text in texts], f"{TEXTS_SCHEMA}, score string"
    )
    actual = score_quality(docs_df, model).collect()
    assert [row.predicted for row in actual[:6]] == [1, 1, 1, 0, 0, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert actual[6].log_odds == actual[7].log_odds


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    docs_df = table(spark, [(1, prose(1)), (2, prose(2)), (3, junk(3))], TEXTS_SCHEMA)
    model = fit_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([expected] * 3)
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_per_class_recall_is_high_on_held_out_sample_documents(spark, sample_book):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(sample_book, "labels")
    }
    held_out = queries.quality_scores(spark, sample_book).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.93
        )
