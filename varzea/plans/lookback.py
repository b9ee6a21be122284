"""Look-back rules over each facility's monitored months.

One window, partitioned by facility and ordered by month, gathers the two
previous monitored rows; peaks and drops are array expressions over that
history, so the whole rule set costs a single shuffle by facility. Each
facility contributes one row per month, so the largest window partition is
bounded by the number of months, whatever the volume of raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import trimmed
from varzea.operators.anomalies import (
    abrupt_drop,
    consecutive_runs,
    group_zscore,
    history_mean,
    latest_peak,
    trailing_history,
)
from varzea.plans.build import Build
from varzea.plans.sqlkit import T, with_gold

HISTORY_FIELDS = [
    "COMPETENCIA",
    "ESTACAO_AMAZONICA",
    "TOTAL_INTERNACOES",
    "DIAGNOSTICO_PREDOMINANTE",
    "SINAIS_FRACOS",
    "TOTAL_PRODUCAO_AP",
]


def with_lookback(monitoring: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Monitoring rows with their history and every look-back result:

    ``_hist`` (previous rows, with the predominant procedure for peak labels),
    ``hist_mean_production``, ``hist_mean_admissions``, ``_prod_peak``,
    ``_adm_peak`` (history elements or null) and ``is_drop``.
    """
    t = trailing_history(
        monitoring,
        "CNES",
        "COMPETENCIA",
        HISTORY_FIELDS + ["PROCEDIMENTO_AP_PREDOMINANTE"],
        n=profile.history_rows,
        name="_hist",
    )
    t = t.withColumns(
        {
            "hist_mean_production": history_mean("_hist", "TOTAL_PRODUCAO_AP"),
            "hist_mean_admissions": history_mean("_hist", "TOTAL_INTERNACOES"),
        }
    )
    return t.withColumns(
        {
            "_prod_peak": latest_peak(
                "_hist",
                "TOTAL_PRODUCAO_AP",
                F.col("hist_mean_production"),
                profile.peak_ratio,
                profile.production_peak_floor,
            ),
            "_adm_peak": latest_peak(
                "_hist",
                "TOTAL_INTERNACOES",
                F.col("hist_mean_admissions"),
                profile.peak_ratio,
                profile.admission_peak_floor,
            ),
            "is_drop": abrupt_drop(
                F.col("TOTAL_PRODUCAO_AP"),
                F.col("hist_mean_production"),
                profile.drop_ratio,
                profile.drop_min_baseline,
            ),
        }
    )


def public_history(col: str = "_hist"):
    """The history array without the internal peak-label field."""
    return F.transform(F.col(col), lambda h: F.struct(*[h[f].alias(f) for f in HISTORY_FIELDS]))


def peak_columns():
    return [
        F.col("_prod_peak.COMPETENCIA").alias("prod_peak_month"),
        F.col("_prod_peak.TOTAL_PRODUCAO_AP").alias("prod_peak_value"),
        F.col("_prod_peak.PROCEDIMENTO_AP_PREDOMINANTE").alias("prod_peak_label"),
        F.col("_adm_peak.COMPETENCIA").alias("adm_peak_month"),
        F.col("_adm_peak.TOTAL_INTERNACOES").alias("adm_peak_value"),
        F.col("_adm_peak.DIAGNOSTICO_PREDOMINANTE").alias("adm_peak_label"),
    ]


def alert_state():
    """Prompt alert state: not enough history, some alert, or none."""
    return (
        F.when(F.size("_hist") == 0, F.lit("insufficient_history"))
        .when(F.col("_prod_peak").isNotNull() | F.col("_adm_peak").isNotNull() | F.col("is_drop"), F.lit("alerts"))
        .otherwise(F.lit("none"))
    )


# ---------------------------------------------------------------- jobs


def facility_history(lookback: DataFrame) -> DataFrame:
    return lookback.select(
        "CNES",
        "COMPETENCIA",
        public_history().alias("history"),
        "hist_mean_production",
        "hist_mean_admissions",
    )


def facility_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monitoring row with its facility's two previous monitored months."""
    return facility_history(with_lookback(Build(spark, base_dir).monitoring_table))


HISTORY_SQL = """, hist AS (
  SELECT *,
    coalesce(list(struct_pack(COMPETENCIA := COMPETENCIA, ESTACAO_AMAZONICA := ESTACAO_AMAZONICA,
                  TOTAL_INTERNACOES := TOTAL_INTERNACOES, DIAGNOSTICO_PREDOMINANTE := DIAGNOSTICO_PREDOMINANTE,
                  SINAIS_FRACOS := SINAIS_FRACOS, TOTAL_PRODUCAO_AP := TOTAL_PRODUCAO_AP,
                  PROC := PROCEDIMENTO_AP_PREDOMINANTE))
      OVER (PARTITION BY CNES ORDER BY COMPETENCIA ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), []) AS h,
    avg(TOTAL_PRODUCAO_AP) OVER (PARTITION BY CNES ORDER BY COMPETENCIA ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
      AS hist_mean_production,
    avg(TOTAL_INTERNACOES) OVER (PARTITION BY CNES ORDER BY COMPETENCIA ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
      AS hist_mean_admissions
  FROM gold
), look AS (
  SELECT *,
    CASE WHEN hist_mean_production > 0 THEN
      list_filter(h, lambda x: x.TOTAL_PRODUCAO_AP > hist_mean_production * 1.5 AND x.TOTAL_PRODUCAO_AP > 50)[-1]
    END AS pp,
    CASE WHEN hist_mean_admissions > 0 THEN
      list_filter(h, lambda x: x.TOTAL_INTERNACOES > hist_mean_admissions * 1.5 AND x.TOTAL_INTERNACOES > 5)[-1]
    END AS ap,
    coalesce(hist_mean_production > 50 AND TOTAL_PRODUCAO_AP < hist_mean_production * 0.5, false) AS is_drop
  FROM hist
)"""

FACILITY_HISTORY_SQL = with_gold(
    HISTORY_SQL
    + """ SELECT CNES, COMPETENCIA,
  list_transform(h, lambda x: struct_pack(COMPETENCIA := x.COMPETENCIA, ESTACAO_AMAZONICA := x.ESTACAO_AMAZONICA,
     TOTAL_INTERNACOES := x.TOTAL_INTERNACOES, DIAGNOSTICO_PREDOMINANTE := x.DIAGNOSTICO_PREDOMINANTE,
     SINAIS_FRACOS := x.SINAIS_FRACOS, TOTAL_PRODUCAO_AP := x.TOTAL_PRODUCAO_AP)) AS history,
  hist_mean_production, hist_mean_admissions
FROM look"""
)


def history_peaks(lookback: DataFrame) -> DataFrame:
    return lookback.filter(F.col("_prod_peak").isNotNull() | F.col("_adm_peak").isNotNull()).select(
        "CNES", "COMPETENCIA", *peak_columns()
    )


def history_peaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production and admission peaks within each facility's history window."""
    return history_peaks(with_lookback(Build(spark, base_dir).monitoring_table))


HISTORY_PEAKS_SQL = with_gold(
    HISTORY_SQL
    + """ SELECT CNES, COMPETENCIA, pp.COMPETENCIA AS prod_peak_month, pp.TOTAL_PRODUCAO_AP AS prod_peak_value,
  pp.PROC AS prod_peak_label, ap.COMPETENCIA AS adm_peak_month, ap.TOTAL_INTERNACOES AS adm_peak_value,
  ap.DIAGNOSTICO_PREDOMINANTE AS adm_peak_label
FROM look WHERE pp IS NOT NULL OR ap IS NOT NULL"""
)


def abrupt_drops(lookback: DataFrame) -> DataFrame:
    return lookback.filter("is_drop").select(
        "CNES",
        "COMPETENCIA",
        "ESTACAO_AMAZONICA",
        "IS_UBS_FLUVIAL",
        F.col("TOTAL_PRODUCAO_AP").alias("current_production"),
        "hist_mean_production",
    )


def abrupt_drops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility-months whose production fell below half the recent mean."""
    return abrupt_drops(with_lookback(Build(spark, base_dir).monitoring_table))


ABRUPT_DROPS_SQL = with_gold(
    HISTORY_SQL
    + """ SELECT CNES, COMPETENCIA, ESTACAO_AMAZONICA, IS_UBS_FLUVIAL, TOTAL_PRODUCAO_AP AS current_production,
  hist_mean_production FROM look WHERE is_drop"""
)


def municipality_zscore_outliers(monitoring: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    z = group_zscore(
        monitoring.select("CNES", "COMPETENCIA", "NO_MUNICIPIO", "TOTAL_PRODUCAO_AP"),
        "NO_MUNICIPIO",
        "TOTAL_PRODUCAO_AP",
        profile.zscore_threshold,
    )
    return z.select("CNES", "COMPETENCIA", "NO_MUNICIPIO", "TOTAL_PRODUCAO_AP", "z", "is_outlier")


def municipality_zscore_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production z-score of each facility-month within its municipality."""
    return municipality_zscore_outliers(Build(spark, base_dir).monitoring_table)


MUNICIPALITY_ZSCORE_OUTLIERS_SQL = with_gold(
    """, s AS (
  SELECT NO_MUNICIPIO, avg(TOTAL_PRODUCAO_AP) AS m, stddev_samp(TOTAL_PRODUCAO_AP) AS sd, count(*) AS n
  FROM gold GROUP BY 1
), z AS (
  SELECT g.CNES, g.COMPETENCIA, g.NO_MUNICIPIO, g.TOTAL_PRODUCAO_AP,
         CASE WHEN s.n > 1 AND s.sd > 0 THEN (g.TOTAL_PRODUCAO_AP - s.m) / s.sd ELSE 0.0 END AS z
  FROM gold g JOIN s ON g.NO_MUNICIPIO = s.NO_MUNICIPIO
)
SELECT CNES, COMPETENCIA, NO_MUNICIPIO, TOTAL_PRODUCAO_AP, z, z < -1.5 AS is_outlier FROM z"""
)


def critical_pressure_streaks(monitoring: DataFrame) -> DataFrame:
    crit = monitoring.filter(F.col("STATUS_PRESSAO") == P.CRITICAL)
    return consecutive_runs(crit, "CNES", "COMPETENCIA").select("CNES", "first_month", "last_month", "months")


def critical_pressure_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive calendar months under critical bed pressure."""
    return critical_pressure_streaks(Build(spark, base_dir).monitoring_table)


CRITICAL_PRESSURE_STREAKS_SQL = with_gold(
    """, c AS (
  SELECT CNES, COMPETENCIA,
    (CAST(substr(COMPETENCIA, 1, 4) AS INTEGER) * 12 + CAST(substr(COMPETENCIA, 6, 2) AS INTEGER))
      - row_number() OVER (PARTITION BY CNES ORDER BY COMPETENCIA) AS grp
  FROM gold WHERE STATUS_PRESSAO = 'Critical'
)
SELECT CNES, min(COMPETENCIA) AS first_month, max(COMPETENCIA) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM c GROUP BY CNES, grp"""
)


def rule_codes(lookback: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Short codes of the prompt rules for each monitoring row."""
    disease = F.lower(F.col("DOENCA_HIDRICA_PREDOMINANTE"))
    alarm = F.lit(False)
    for word in ("diarréia", "gastroenterite", "cólera"):
        alarm = alarm | F.coalesce(disease.contains(word), F.lit(False))
    diag = F.lower(trimmed("DIAGNOSTICO_PREDOMINANTE"))
    return lookback.select(
        "CNES",
        "COMPETENCIA",
        F.when((F.col("TOTAL_INTERNACOES") > 0) & F.col("DIAGNOSTICO_PREDOMINANTE").isNotNull(), F.lit("hospital"))
        .otherwise(F.lit("primary_care"))
        .alias("focus"),
        F.when(
            F.col("ESTACAO_AMAZONICA") == P.LOW_WATER,
            F.when((F.col("INTERNACOES_HIDRICAS") > 0) | alarm, F.lit("environmental_alert")).otherwise(
                F.lit("low_water")
            ),
        )
        .otherwise(F.lit("flood"))
        .alias("season_note"),
        F.when(F.col("IS_UBS_FLUVIAL"), F.lit("boat"))
        .when(F.col("STATUS_PRESSAO") == P.INDETERMINED, F.lit("inconclusive"))
        .otherwise(F.lit("status"))
        .alias("capacity_note"),
        F.when(diag.isNull() | diag.isin("nan", "n/a", "none", ""), F.lit("prevention"))
        .otherwise(F.lit("diagnosis"))
        .alias("demand"),
        alert_state().alias("alert_state"),
    )


def prompt_rule_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prompt-rule classification of each monitoring row."""
    return rule_codes(with_lookback(Build(spark, base_dir).monitoring_table))


PROMPT_RULE_CODES_SQL = with_gold(
    HISTORY_SQL
    + """ SELECT CNES, COMPETENCIA,
  CASE WHEN TOTAL_INTERNACOES > 0 AND DIAGNOSTICO_PREDOMINANTE IS NOT NULL THEN 'hospital' ELSE 'primary_care' END
    AS focus,
  CASE WHEN ESTACAO_AMAZONICA = 'Vazante' THEN
    CASE WHEN INTERNACOES_HIDRICAS > 0
           OR coalesce(contains(lower(DOENCA_HIDRICA_PREDOMINANTE), 'diarréia'), false)
           OR coalesce(contains(lower(DOENCA_HIDRICA_PREDOMINANTE), 'gastroenterite'), false)
           OR coalesce(contains(lower(DOENCA_HIDRICA_PREDOMINANTE), 'cólera'), false)
         THEN 'environmental_alert' ELSE 'low_water' END
    ELSE 'flood' END AS season_note,
  CASE WHEN IS_UBS_FLUVIAL THEN 'boat' WHEN STATUS_PRESSAO = 'Indetermined' THEN 'inconclusive' ELSE 'status' END
    AS capacity_note,
  CASE WHEN DIAGNOSTICO_PREDOMINANTE IS NULL
         OR lower(""" + T("DIAGNOSTICO_PREDOMINANTE") + """) IN ('nan', 'n/a', 'none', '') THEN 'prevention'
       ELSE 'diagnosis' END AS demand,
  CASE WHEN len(h) = 0 THEN 'insufficient_history' WHEN pp IS NOT NULL OR ap IS NOT NULL OR is_drop THEN 'alerts'
       ELSE 'none' END AS alert_state
FROM look"""
)
