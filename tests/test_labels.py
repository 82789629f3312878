"""Texts of charts, on small hand-made numbers and on the stored tables."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from hemaflow import jobs
from hemaflow.functions.numbers import one_decimal_text


def test_one_decimal_text_rounds_the_exact_quotient(spark):
    cases = [(1, 4), (3, 4), (247, 20), (245, 20), (2, 3), (0, 7), (-5, 4), (-1, 100), (10**12, 3)]
    rows = spark.createDataFrame(cases, "a long, b long").select("a", "b", one_decimal_text("a", "b").alias("t")).collect()
    for r in rows:
        exact = (Decimal(r["a"]) / Decimal(r["b"])).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
        assert r["t"] == str(abs(exact) if exact == 0 else exact)
    assert spark.range(1).select(one_decimal_text(F.lit(1), F.lit(0))).first()[0] is None


def test_chart_texts_agree_with_their_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {(r["chart"], r["item"]): r["text"] for r in jobs.chart_texts(spark, folder).collect()}
    for r in jobs.monthly_daily_average(spark, folder).collect():
        for c in ("daily", "blood_a", "blood_ab"):
            assert abs(float(texts["monthly_daily_average", f"{r['month_end']} {c}"]) - r[c]) <= 0.05 + 1e-9
    for r in jobs.retention_breakdown(spark, folder).collect():
        share = texts["retention_breakdown", r["segment"]]
        assert share.startswith(f"{r['segment']} (") and abs(float(share.split("(")[1][:-2]) - r["segment_pct"]) <= 0.05 + 1e-9
    assert texts["retention_breakdown", "1"] == ""
    assert texts["latest_day_crosstab", "title"].endswith(" Donation Frequency by Age & Donor Group")
    assert len(texts) == 2 + 5 * 15 + 6
