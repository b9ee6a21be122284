"""Approximate summaries for very large groups.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``, a
Greenwald-Khanna summary per group, combined across tasks), whose rank error
is at most n / accuracy; with the default accuracy of 10,000 a reported value
is within 0.01% of n of the exact rank. Heavy hitters are counted exactly
with a two-level aggregation, which stays cheap because the number of
(municipality, diagnosis) pairs is bounded by the two vocabularies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.functions import trimmed
from varzea.plans.build import Build


def approx_quantiles(df: DataFrame, groups, value: str, probs, names, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(value, list(probs), accuracy)
    g = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*groups, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_production_quartiles(monitoring: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Production quartiles per season and municipality."""
    return approx_quantiles(
        monitoring, ["ESTACAO_AMAZONICA", "CODUFMUN"], "TOTAL_PRODUCAO_AP", (0.25, 0.5, 0.75),
        ("q1", "median", "q3"), accuracy,
    )


def approx_production_quartiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_production_quartiles(Build(spark, base_dir).monitoring_table)


def approx_stay_percentiles(admissions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """50th, 90th and 99th percentile of length of stay per hospital."""
    q = approx_quantiles(admissions, ["CNES"], "TEMPO_PERMANENCIA", (0.5, 0.9, 0.99), ("p50", "p90", "p99"), accuracy)
    return q.select("CNES", "n", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def approx_stay_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_stay_percentiles(Build(spark, base_dir).admissions_fact)


def heavy_hitter_diagnoses(admissions: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Diagnoses above ``min_share`` of their residence municipality's
    admissions, with counts and shares. The default 4.5% reports every code
    above 5% and none below 4%."""
    a = admissions.filter(F.col("DIAG_PRINC").isNotNull()).select(
        trimmed("MUNIC_RES").alias("MUNIC_RES"), "DIAG_PRINC"
    )
    pairs = a.groupBy("MUNIC_RES", "DIAG_PRINC").agg(F.count(F.lit(1)).alias("est_admissions"))
    totals = pairs.groupBy("MUNIC_RES").agg(F.sum("est_admissions").alias("_n"))
    j = pairs.join(totals, pairs["MUNIC_RES"].eqNullSafe(totals["MUNIC_RES"])).drop(totals["MUNIC_RES"])
    share = F.col("est_admissions") / F.col("_n")
    return j.filter(share > min_share).select("MUNIC_RES", "DIAG_PRINC", "est_admissions", share.alias("share"))


def approx_top_diagnoses_by_municipality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_diagnoses(Build(spark, base_dir).admissions_fact)
