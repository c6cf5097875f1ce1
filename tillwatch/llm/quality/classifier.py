"""Train a quality model on labelled documents and score a corpus with it, without shuffling any text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillwatch.llm.common.kernels import (
    map_small_batches,
    sanitise_text,
    with_kernel_columns,
)
from tillwatch.llm.common.rows import bounded_sample
from tillwatch.llm.quality.discriminant import QuadraticDiscriminant, compute_moments
from tillwatch.llm.quality.statistics import FEATURE_NAMES, compute_text_statistics

_MOMENTS_SHAPE = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)
_SCORE_SCHEMA = pa.schema(
    {"score": pa.float64(), "predicted": pa.int32(), "log_odds": pa.float64()}
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, shrinkage: float = 0.2, max_labels: int = 50_000
) -> QuadraticDiscriminant:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from the full document ``text``, joined on ``doc_id``.

    At most ``max_labels`` labels are sampled by id hash, and only that sample is broadcast. Invalid, null and unmatched
    labels are ignored, and rows are not deduplicated. If only one class is present, the model always predicts it. With
    no usable labels, it scores every document 0.5.
    """
    labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    label_sample = bounded_sample(labels, max_labels, labels.count(), "doc_id")
    training = (
        docs.select("doc_id", "text")
        .join(broadcast(label_sample), "doc_id")
        .select("quality", sanitise_text())
    )
    partial_moments = map_small_batches(
        training, _compute_class_moments, "cell long, value double"
    )
    class_moments = np.zeros(_MOMENTS_SHAPE)
    for flat_index, value in partial_moments.groupBy("cell").sum("value").collect():
        class_moments.flat[flat_index] = value
    return QuadraticDiscriminant.from_moments(class_moments, shrinkage)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Add ``score``, the probability that each row's full ``text`` is high quality, and its ``log_odds``.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. Null text is scored as an empty string. Only ``text``
    affects the result. Existing ``score``, ``predicted`` and ``log_odds`` columns are overwritten.
    """
    return with_kernel_columns(
        docs, partial(_score_batches, model), _SCORE_SCHEMA, sanitise_text()
    )


def _compute_class_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    class_moments = np.zeros(_MOMENTS_SHAPE)
    for batch in batches:
        features, labels = (
            compute_text_statistics(batch["text"]),
            batch["quality"].to_numpy(),
        )
        class_moments += [
            compute_moments(features[labels == label]) for label in (0, 1)
        ]
    yield pa.record_batch(
        {"cell": np.arange(class_moments.size), "value": class_moments.ravel()}
    )


def _score_batches(
    model: QuadraticDiscriminant, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        log_odds = model.log_odds(compute_text_statistics(batch["text"]))
        scores = np.exp(-np.logaddexp(0, -log_odds))
        yield pa.record_batch(
            [scores, (scores >= 0.5).astype(np.int32), log_odds], _SCORE_SCHEMA
        )
