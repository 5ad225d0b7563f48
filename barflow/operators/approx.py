"""Sketch-based estimates: distinct counts and quantiles with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps a rank error below n / accuracy.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct's relative standard deviation.
DISTINCT_RSD = 0.01


def distinct_symbols_daily(valid: DataFrame) -> DataFrame:
    return valid.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("symbol", DISTINCT_RSD).cast("bigint").alias("est_symbols"))



def volume_quantiles(facts: DataFrame) -> DataFrame:
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = facts.where(F.col("volume").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def latency_quantiles(latency: DataFrame) -> DataFrame:
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = latency.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("latency_s").alias("max_s"), q.alias("_q"))
    return agg.select("day", "n", "max_s", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
