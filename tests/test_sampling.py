"""Sampled histogram: exact sample size and a distribution close to the whole selection."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.operators import charts as C
from roadflow.plans import dashboard as D


def test_sample_size_and_distribution(spark, sf_mid):
    sel = D.selection(spark, sf_mid)
    total = sel.count()
    sample = C.sample_rows(sel, 100_000, seed=11)
    assert sample.count() == min(100_000, total)
    hist = C.travel_time_histogram(sample)
    assert hist.agg(F.sum("rows")).first()[0] == min(100_000, total)
    # The share of rows at or below a value stays within the stated error.
    points = [50.0, 100.0, 150.0, 200.0, 300.0, 450.0]
    whole = sel.agg(*[F.avg((F.col("avg_travel_time") <= t).cast("double")).alias(f"p{i}")
                      for i, t in enumerate(points)]).first()
    part = sample.agg(*[F.avg((F.col("avg_travel_time") <= t).cast("double")).alias(f"p{i}")
                        for i, t in enumerate(points)]).first()
    for i in range(len(points)):
        assert abs(whole[i] - part[i]) <= 0.0062


def test_small_selection_is_taken_whole(spark):
    df = spark.range(0, 40)
    assert sorted(r.id for r in C.sample_rows(df, 100).collect()) == list(range(40))
