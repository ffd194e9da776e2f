"""Exact means and one-decimal labels agree with decimal arithmetic on many random groups."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from weatherlake.functions.stats import exact_mean, mean_half_even, one_decimal_text, scaled_sum


def brute(values):
    kept = [Decimal(v) for v in values if v is not None]
    if not kept:
        return None, None, None
    mean = sum(kept) / len(kept)
    even = float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
    text = str(mean.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    return float(mean), even, "0.0" if text == "-0.0" else text


def test_means_and_labels_match_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = {}
    for g in range(300):
        n = rng.randint(1, 6)
        # Made-up two-decimal temperatures around zero, with ties and NULLs.
        values = [None if rng.random() < 0.1 else f"{rng.randint(-500, 500) / 100:.2f}" for _ in range(n)]
        if g % 10 == 0:
            values = ["0.05", "-0.10"] if g % 20 == 0 else ["-0.05", "0.00"]
        groups[g] = values
    rows = [(g, None if v is None else float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, x double")
    got = df.groupBy("g").agg(
        exact_mean("x", 2).alias("mean"),
        mean_half_even("x", 2).alias("even"),
        one_decimal_text(scaled_sum("x", 2), F.count("x"), 2).alias("label"),
    )
    for r in got.collect():
        mean, even, text = brute(groups[r["g"]])
        assert r["mean"] == mean and r["even"] == even and r["label"] == text, (groups[r["g"]], r)
