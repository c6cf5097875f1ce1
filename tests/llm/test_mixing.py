"""Tests for source mixing by Poisson resampling: copy count distribution, source shares and shuffle order."""

import math
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, length

from tests.llm.support import LARGE_SCALE_CONF, configured, table
from tillwatch.llm.mixing import (
    mix_sources,
    weights_by_source,
    poisson_quantile,
    temperature_weights,
)

INPUT_SCHEMA = "doc_id long, text string, source string"


def corpus(spark, **source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return table(
        spark,
        [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)],
        INPUT_SCHEMA,
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(10_000)
        )
        return next(
            count for count, cdf in enumerate(accumulate(pmf)) if cdf > probability
        )

    cases = [
        (mean, probability)
        for mean in (1e-6, 0.3, 1.0, 7.5, 2000.0)
        for probability in (1e-9, 0.2, 0.5, 0.93, 0.9999999)
    ]
    df = table(spark, [*cases, (0.0, 0.99)], "mean double, share double")
    actual = df.select(poisson_quantile(col("mean"), col("share"))).collect()
    assert [count for count, in actual] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_source_shares_match_weights_with_poisson_copy_counts(spark):
    docs = corpus(spark, web=9000, books=2500, code=400, spam=100)
    mixed = mix_sources(
        docs, weights_by_source({"web": 2, "books": 5, "code": 3, "absent": 4})
    ).collect()

    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 2400, "books": 6000, "code": 3600}, rel=0.06
    )
    assert {row.source: row.target_share for row in mixed} == pytest.approx(
        {"web": 0.2, "books": 0.5, "code": 0.3}
    )
    copy_counts = Counter(row.doc_id for row in mixed if row.source == "books")
    for count in (1, 2, 3, 4):
        expected = 2500 * math.exp(-2.4) * 2.4**count / math.factorial(count)
        assert list(copy_counts.values()).count(count) == pytest.approx(
            expected, rel=0.15
        )
    assert len({(row.doc_id, row.copy_number) for row in mixed}) == len(mixed)


def test_global_shuffle_order_depends_only_on_seed(spark):
    docs = corpus(spark, a=600, b=600)
    mixed = mix_sources(docs, temperature_weights(2), total=3600).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(a.source != b.source for a, b in pairwise(mixed)) == pytest.approx(
        len(mixed) / 2, rel=0.1
    )
    assert sum(a.doc_id == b.doc_id for a, b in pairwise(mixed)) < 15

    with configured(spark, LARGE_SCALE_CONF):
        assert (
            mix_sources(
                docs.repartition(5), temperature_weights(2), total=3600
            ).collect()
            == mixed
        )
    assert (
        mix_sources(docs, temperature_weights(2), total=3600, seed=1).collect() != mixed
    )


def test_shares_support_custom_size_expression(spark):
    rows = [
        (doc_id, "x" * (90 if doc_id % 2 else 10), "long" if doc_id % 2 else "short")
        for doc_id in range(100)
    ]
    mixed = mix_sources(
        table(spark, rows, INPUT_SCHEMA), temperature_weights(2), size=length("text")
    ).collect()
    assert {row.source: row.repetition_rate for row in mixed} == pytest.approx(
        {"long": 0.75 / 0.9, "short": 2.5}
    )


def test_small_source_with_large_weight_is_fully_upsampled(spark):
    mixed = mix_sources(
        corpus(spark, rare=1, common=5999), weights_by_source({}, default=1)
    ).collect()
    copy_numbers = sorted(row.copy_number for row in mixed if row.source == "rare")
    assert copy_numbers == list(range(1, len(copy_numbers) + 1))
    assert (len(copy_numbers), len(mixed)) == pytest.approx((3000, 6000), rel=0.06)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, None, "mine", 0),
        (1, "a", "s", "mine", 0),
        (1, "a", "s", "mine", 0),
    ]
    docs = table(spark, rows, f"{INPUT_SCHEMA}, seed string, copy_number int")
    mixed_df = mix_sources(docs, weights_by_source({"s": 1}, default=1), total=200)
    assert mixed_df.columns == [
        *docs.columns[:4],
        "target_share",
        "repetition_rate",
        "copy_number",
        "shuffle_key",
    ]
    counts = Counter((row.source, row.seed) for row in mixed_df.collect())
    assert counts == pytest.approx({(None, "mine"): 100, ("s", "mine"): 100}, rel=0.4)
    assert counts["s", "mine"] % 2 == 0


def test_empty_input_or_zero_weight_returns_no_rows(spark):
    assert mix_sources(corpus(spark), temperature_weights(2)).collect() == []
    assert mix_sources(corpus(spark, a=5), weights_by_source({"b": 1})).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        weights_by_source({"a": -1})
