"""Sales forecast: the fit against a brute-force fit, and accuracy on held-out months."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from comanda.operators import forecast
from comanda.plans import jobs


def _fact(spark, d):
    return jobs._fact(spark, d, "date")


def test_trend_lines_match_least_squares(spark, sf001):
    hist = forecast.monthly_history(_fact(spark, sf001))
    lines, season = forecast.fit(hist)
    got = {r.restaurante_id: (r._slope, r._intercept) for r in lines.collect()}
    rows = hist.toPandas()
    for rid, g in rows.groupby("restaurante_id"):
        if len(g) < 2:
            continue
        slope, intercept = np.polyfit(g["t"].astype(float), g["ventas"], 1)
        assert np.isclose(got[rid][0], slope, rtol=1e-6, atol=1e-6)
        assert np.isclose(got[rid][1], intercept, rtol=1e-6, atol=1e-3 * max(1.0, abs(intercept)))
    assert season.count() == 12
    # Dense history: every restaurant has one row per month from its first to the last.
    spans = hist.groupBy("restaurante_id").agg(F.count("*").alias("n"), F.min("t").alias("a"),
                                               F.max("t").alias("b"))
    assert spans.where(F.col("n") != F.col("b") - F.col("a") + 1).count() == 0


def test_held_out_months_beat_naive(spark):
    import os

    from tests.conftest import data_root
    d = os.path.join(data_root(), "sf0.1")
    fact = _fact(spark, d)
    hist = forecast.monthly_history(fact)
    last = hist.agg(F.max("t")).first()[0]
    pred = forecast.forecast_monthly_sales(fact, None, horizon=3, last_month=last - 3)
    actual = hist.where(F.col("t") > last - 3).select(
        "restaurante_id", (F.floor(F.col("t") / 12)).cast("int").alias("anio"),
        (F.col("t") % 12 + 1).cast("int").alias("mes"), "ventas")
    naive = hist.where(F.col("t") == last - 3).select("restaurante_id",
                                                      F.col("ventas").alias("naive"))
    joined = pred.join(actual, ["restaurante_id", "anio", "mes"]).join(naive, "restaurante_id")
    err = joined.agg(F.sum(F.abs(F.col("ventas_previstas") - F.col("ventas"))).alias("model"),
                     F.sum(F.abs(F.col("naive") - F.col("ventas"))).alias("naive"),
                     F.sum("ventas").alias("total")).first()
    assert err.model < err.naive
    assert err.model / err.total < 0.35
    inside = joined.where((F.col("ventas") >= F.col("limite_inferior"))
                          & (F.col("ventas") <= F.col("limite_superior"))).count()
    assert inside / joined.count() > 0.6


def test_job_shape(spark, sf0001):
    out = jobs.forecast_monthly_sales(spark, sf0001)
    rows = out.collect()
    assert rows and {r.horizonte for r in rows} == {1, 2, 3}
    assert all(r.ventas_previstas >= 0 and r.limite_inferior <= r.ventas_previstas
               <= r.limite_superior for r in rows)
    assert out.select("restaurante_id").distinct().count() * 3 == len(rows)
