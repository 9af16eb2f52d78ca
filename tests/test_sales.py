"""Sales generation, ranking operators and invoice checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.ranking import exact_median, with_hash_ordinals, with_sorted_positions


def test_sorted_positions_match_a_plain_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = {r.k: r.position for r in with_sorted_positions(df, ["k"], buckets=7).collect()}
    assert got == {k: k for k in range(5000)}


def test_exact_median_even_odd_null_and_hot_value(spark):
    def median(values):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        return exact_median(df, "x", buckets=3).first()["median"]
    assert median([3.0, 1.0, 2.0]) == 2.0
    assert median([4.0, 1.0, 2.0, 3.0, None]) == 2.5
    assert median([None]) is None
    assert median([5.0] * 1000 + [1.0, 9.0, 9.0]) == 5.0


def test_hash_ordinals_are_a_bijection_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)], "key string")
    a = {r.key: r.ordinal for r in with_hash_ordinals(df, "key", buckets=5).collect()}
    b = {r.key: r.ordinal for r in with_hash_ordinals(df.repartition(13), "key", buckets=5).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def test_databases_are_listed(spark):
    from sluice.plans import catalog
    assert "default" in {r.database for r in catalog.list_databases(spark).collect()}


def test_exact_median_matches_python_on_random_values(spark):
    import random
    import statistics
    rng = random.Random(11)
    for n in (1, 2, 57, 400):
        values = [rng.choice([0.05, 0.1, 0.12, round(rng.random(), 3)]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
        assert exact_median(df, "x", buckets=4).first()["median"] == pytest.approx(statistics.median(values))
