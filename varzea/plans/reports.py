"""Seasonal and territorial reports over the cleaned facts and the monitoring table.

Every report is a small aggregation; the grouping keys are seasons, statuses,
municipalities or months, so partial aggregation shrinks each input to a few
rows per task before the shuffle. Top-k reports sort only the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea import profile as P
from varzea.functions import (
    blank_to_null,
    is_waterborne,
    month_from_index,
    month_index,
    month_start,
    season_of_key,
    sentinel_prefix,
    sentinel_priority,
    trimmed,
)
from varzea.operators.aggregates import box_plot, frequency_table, null_share, top_values
from varzea.plans.build import Build
from varzea.plans.cleaning import with_admission_month
from varzea.plans.monitoring import MONITORING_COLUMNS
from varzea.plans.sqlkit import SEASON_OF_KEY, T, with_gold, with_silver


def _ranked_top(counts: DataFrame, order, k: int, cols) -> DataFrame:
    """First ``k`` rows of a small count table in ``order``, with rank 1..k."""
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


# ---------------------------------------------------------------- over the monitoring table


def municipality_month_rollup(monitoring: DataFrame) -> DataFrame:
    """Monitoring rows rolled up to municipality and month."""
    return monitoring.groupBy("CODUFMUN", "COMPETENCIA").agg(
        F.min("NO_MUNICIPIO").alias("NO_MUNICIPIO"),
        F.count(F.lit(1)).alias("facilities"),
        F.sum("TOTAL_INTERNACOES").cast("long").alias("admissions"),
        F.sum("INTERNACOES_HIDRICAS").cast("long").alias("waterborne"),
        F.sum("TOTAL_PRODUCAO_AP").alias("production"),
        F.count_if(F.col("STATUS_PRESSAO") == P.CRITICAL).alias("critical"),
        F.count_if("IS_UBS_FLUVIAL").alias("boat_clinics"),
        F.sum("CAPACIDADE_REAL_SUS").alias("capacity"),
    )


def municipality_month_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return municipality_month_rollup(Build(spark, base_dir).monitoring_table)


MUNICIPALITY_MONTH_ROLLUP_SQL = with_gold(
    """ SELECT CODUFMUN, COMPETENCIA, min(NO_MUNICIPIO) AS NO_MUNICIPIO, count(*) AS facilities,
       sum(TOTAL_INTERNACOES) AS admissions, sum(INTERNACOES_HIDRICAS) AS waterborne,
       sum(TOTAL_PRODUCAO_AP) AS production, count(*) FILTER (WHERE STATUS_PRESSAO = 'Critical') AS critical,
       count(*) FILTER (WHERE IS_UBS_FLUVIAL) AS boat_clinics, sum(CAPACIDADE_REAL_SUS) AS capacity
FROM gold GROUP BY 1, 2"""
)


def capacity_shortfall(monitoring: DataFrame) -> DataFrame:
    """Facility-months with admissions but no effective public bed."""
    return monitoring.filter((F.col("TOTAL_INTERNACOES") > 0) & (F.col("CAPACIDADE_REAL_SUS") == 0)).select(
        "CNES", "COMPETENCIA", "NO_ESTABELECIMENTO", "TP_UNID", "TOTAL_INTERNACOES", "STATUS_PRESSAO"
    )


def capacity_shortfall_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_shortfall(Build(spark, base_dir).monitoring_table)


CAPACITY_SHORTFALL_SQL = with_gold(
    " SELECT CNES, COMPETENCIA, NO_ESTABELECIMENTO, TP_UNID, TOTAL_INTERNACOES, STATUS_PRESSAO FROM gold"
    " WHERE TOTAL_INTERNACOES > 0 AND CAPACIDADE_REAL_SUS = 0"
)


def pressure_status_frequency(monitoring: DataFrame) -> DataFrame:
    """Monitoring rows per pressure status and season."""
    return frequency_table(monitoring, ["STATUS_PRESSAO", "ESTACAO_AMAZONICA"], "rows")


def pressure_status_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pressure_status_frequency(Build(spark, base_dir).monitoring_table)


PRESSURE_STATUS_FREQUENCY_SQL = with_gold(
    " SELECT STATUS_PRESSAO, ESTACAO_AMAZONICA, count(*) AS rows FROM gold GROUP BY 1, 2"
)


def weak_signal_frequency(monitoring: DataFrame) -> DataFrame:
    """Monitoring rows per weak-signal value, with its kind."""
    s = F.col("SINAIS_FRACOS")
    kind = (
        F.when(s.startswith(P.SENTINEL_SIGNAL_PREFIX), F.lit("sentinel"))
        .when(s.startswith(P.EMERGING_SIGNAL_PREFIX), F.lit("emerging"))
        .when(s == P.STABLE_SIGNAL, F.lit("stable"))
    )
    counts = frequency_table(monitoring, "SINAIS_FRACOS", "rows")
    return counts.select("SINAIS_FRACOS", kind.alias("kind"), "rows")


def weak_signal_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weak_signal_frequency(Build(spark, base_dir).monitoring_table)


WEAK_SIGNAL_FREQUENCY_SQL = with_gold(
    """ SELECT SINAIS_FRACOS, CASE WHEN starts_with(SINAIS_FRACOS, 'ALERT: ') THEN 'sentinel'
       WHEN starts_with(SINAIS_FRACOS, 'Emergentes: ') THEN 'emerging'
       WHEN SINAIS_FRACOS = 'Estável' THEN 'stable' END AS kind, count(*) AS rows
FROM gold WHERE SINAIS_FRACOS IS NOT NULL GROUP BY 1"""
)


def monitoring_null_share(monitoring: DataFrame) -> DataFrame:
    """Share of nulls per monitoring column, in column order."""
    return null_share(monitoring, MONITORING_COLUMNS)


def monitoring_null_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring_null_share(Build(spark, base_dir).monitoring_table)


MONITORING_NULL_SHARE_SQL = with_gold(
    " SELECT column_name, null_share, total_rows FROM (UNPIVOT (SELECT count(*) AS total_rows, "
    + ", ".join(f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS {c}" for c in MONITORING_COLUMNS)
    + " FROM gold) ON "
    + ", ".join(MONITORING_COLUMNS)
    + " INTO NAME column_name VALUE null_share)"
)


def production_distribution_by_season(monitoring: DataFrame) -> DataFrame:
    """Box-plot figures of facility-month production per season."""
    return box_plot(monitoring, "ESTACAO_AMAZONICA", "TOTAL_PRODUCAO_AP")


def production_distribution_by_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return production_distribution_by_season(Build(spark, base_dir).monitoring_table)


PRODUCTION_DISTRIBUTION_BY_SEASON_SQL = with_gold(
    """, q AS (
  SELECT ESTACAO_AMAZONICA, count(*) AS n, quantile_cont(TOTAL_PRODUCAO_AP, 0.25) AS q1,
         quantile_cont(TOTAL_PRODUCAO_AP, 0.5) AS median, quantile_cont(TOTAL_PRODUCAO_AP, 0.75) AS q3
  FROM gold GROUP BY 1
), b AS (
  SELECT g.ESTACAO_AMAZONICA, g.TOTAL_PRODUCAO_AP AS v, q.q1 - 1.5 * (q.q3 - q.q1) AS lo,
         q.q3 + 1.5 * (q.q3 - q.q1) AS hi
  FROM gold g JOIN q ON g.ESTACAO_AMAZONICA = q.ESTACAO_AMAZONICA
)
SELECT q.ESTACAO_AMAZONICA, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high, w.outliers
FROM q JOIN (SELECT ESTACAO_AMAZONICA, min(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_low,
                    max(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_high,
                    count(*) FILTER (WHERE NOT (v >= lo AND v <= hi)) AS outliers
             FROM b GROUP BY 1) w ON q.ESTACAO_AMAZONICA = w.ESTACAO_AMAZONICA"""
)


def seasonal_production_series(monitoring: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Total production and admissions per month, with its season."""
    g = monitoring.groupBy("COMPETENCIA").agg(
        F.sum("TOTAL_PRODUCAO_AP").alias("production"),
        F.sum("TOTAL_INTERNACOES").cast("long").alias("admissions"),
    )
    return g.select(
        "COMPETENCIA",
        month_start("COMPETENCIA").alias("month_start"),
        season_of_key("COMPETENCIA", profile.low_water_months).alias("ESTACAO_AMAZONICA"),
        "production",
        "admissions",
    )


def seasonal_production_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_production_series(Build(spark, base_dir).monitoring_table)


SEASONAL_PRODUCTION_SERIES_SQL = with_gold(
    f""" SELECT COMPETENCIA, CAST(COMPETENCIA || '-01' AS DATE) AS month_start,
       {SEASON_OF_KEY('COMPETENCIA')} AS ESTACAO_AMAZONICA, sum(TOTAL_PRODUCAO_AP) AS production,
       sum(TOTAL_INTERNACOES) AS admissions
FROM gold GROUP BY 1"""
)


def segment_means(monitoring: DataFrame) -> DataFrame:
    """Mean production of boat clinics and land units per season, with a
    normal-approximation 95% interval."""
    g = monitoring.groupBy("ESTACAO_AMAZONICA", "IS_UBS_FLUVIAL").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("TOTAL_PRODUCAO_AP").alias("mean"),
        F.stddev_samp("TOTAL_PRODUCAO_AP").alias("sd"),
    )
    half = 1.96 * F.col("sd") / F.sqrt(F.col("n"))
    return g.select(
        "ESTACAO_AMAZONICA",
        "IS_UBS_FLUVIAL",
        "n",
        "mean",
        "sd",
        (F.col("mean") - half).alias("ci_low"),
        (F.col("mean") + half).alias("ci_high"),
    )


def segment_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_means(Build(spark, base_dir).monitoring_table)


SEGMENT_MEANS_SQL = with_gold(
    """ SELECT ESTACAO_AMAZONICA, IS_UBS_FLUVIAL, n, mean, sd, mean - 1.96 * sd / sqrt(n) AS ci_low,
       mean + 1.96 * sd / sqrt(n) AS ci_high
FROM (SELECT ESTACAO_AMAZONICA, IS_UBS_FLUVIAL, count(*) AS n, avg(TOTAL_PRODUCAO_AP) AS mean,
             stddev_samp(TOTAL_PRODUCAO_AP) AS sd FROM gold GROUP BY 1, 2)"""
)


def seasonal_drop(monitoring: DataFrame) -> DataFrame:
    """Fall of mean production from flood to low water, per municipality and
    unit kind, plus one state-wide segment per unit kind (municipality null)."""
    v = F.col("TOTAL_PRODUCAO_AP")
    g = monitoring.groupingSets(
        [["CODUFMUN", "IS_UBS_FLUVIAL"], ["IS_UBS_FLUVIAL"]], "CODUFMUN", "IS_UBS_FLUVIAL"
    ).agg(
        F.avg(F.when(F.col("ESTACAO_AMAZONICA") == P.FLOOD, v)).alias("mean_flood"),
        F.avg(F.when(F.col("ESTACAO_AMAZONICA") == P.LOW_WATER, v)).alias("mean_low"),
    )
    drop = F.when(
        (F.col("mean_flood") != 0) & F.col("mean_low").isNotNull(),
        (F.col("mean_flood") - F.col("mean_low")) / F.col("mean_flood") * 100,
    )
    return g.select("CODUFMUN", "IS_UBS_FLUVIAL", "mean_flood", "mean_low", drop.alias("drop_pct"))


def seasonal_drop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_drop(Build(spark, base_dir).monitoring_table)


SEASONAL_DROP_SQL = with_gold(
    """ SELECT CODUFMUN, IS_UBS_FLUVIAL, mean_flood, mean_low,
       CASE WHEN mean_flood <> 0 AND mean_low IS NOT NULL THEN (mean_flood - mean_low) / mean_flood * 100 END
         AS drop_pct
FROM (SELECT CODUFMUN, IS_UBS_FLUVIAL,
             avg(CASE WHEN ESTACAO_AMAZONICA = 'Cheia' THEN TOTAL_PRODUCAO_AP END) AS mean_flood,
             avg(CASE WHEN ESTACAO_AMAZONICA = 'Vazante' THEN TOTAL_PRODUCAO_AP END) AS mean_low
      FROM gold GROUP BY GROUPING SETS ((CODUFMUN, IS_UBS_FLUVIAL), (IS_UBS_FLUVIAL)))"""
)


def top_waterborne_low_water(monitoring: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent predominant water-borne diseases among low-water rows."""
    return top_values(
        monitoring,
        "DOENCA_HIDRICA_PREDOMINANTE",
        k,
        "facility_months",
        where=F.col("ESTACAO_AMAZONICA") == P.LOW_WATER,
    )


def top_waterborne_low_water_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_waterborne_low_water(Build(spark, base_dir).monitoring_table)


TOP_WATERBORNE_LOW_WATER_SQL = with_gold(
    """ SELECT CAST(row_number() OVER (ORDER BY facility_months DESC, DOENCA_HIDRICA_PREDOMINANTE) AS INTEGER)
         AS rank, DOENCA_HIDRICA_PREDOMINANTE, facility_months
FROM (SELECT DOENCA_HIDRICA_PREDOMINANTE, count(*) AS facility_months FROM gold
      WHERE ESTACAO_AMAZONICA = 'Vazante' AND DOENCA_HIDRICA_PREDOMINANTE IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5"""
)


def top_procedures_low_water(monitoring: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent predominant procedures among low-water rows."""
    return top_values(
        monitoring,
        "PROCEDIMENTO_AP_PREDOMINANTE",
        k,
        "facility_months",
        where=F.col("ESTACAO_AMAZONICA") == P.LOW_WATER,
    )


def top_procedures_low_water_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_procedures_low_water(Build(spark, base_dir).monitoring_table)


TOP_PROCEDURES_LOW_WATER_SQL = with_gold(
    """ SELECT CAST(row_number() OVER (ORDER BY facility_months DESC, PROCEDIMENTO_AP_PREDOMINANTE) AS INTEGER)
         AS rank, PROCEDIMENTO_AP_PREDOMINANTE, facility_months
FROM (SELECT PROCEDIMENTO_AP_PREDOMINANTE, count(*) AS facility_months FROM gold
      WHERE ESTACAO_AMAZONICA = 'Vazante' AND PROCEDIMENTO_AP_PREDOMINANTE IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""
)

# ---------------------------------------------------------------- over the cleaned facts


def admissions_by_season(admissions: DataFrame) -> DataFrame:
    """Admissions and mean stay per river season."""
    return admissions.groupBy("ESTACAO_AMAZONICA").agg(
        F.count(F.lit(1)).alias("admissions"), F.avg("TEMPO_PERMANENCIA").alias("mean_stay")
    )


def admissions_by_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return admissions_by_season(Build(spark, base_dir).admissions_fact)


ADMISSIONS_BY_SEASON_SQL = with_silver(
    " SELECT ESTACAO_AMAZONICA, count(*) AS admissions, avg(TEMPO_PERMANENCIA) AS mean_stay FROM adm GROUP BY 1"
)


def waterborne_by_municipality_month(
    admissions: DataFrame, municipalities: DataFrame, profile: P.Profile = P.DEFAULT
) -> DataFrame:
    """Water-borne admissions by residence municipality and admission month,
    with their share of all admissions."""
    a = with_admission_month(admissions).select(
        trimmed("MUNIC_RES").alias("MUNIC_RES"),
        "COMPETENCIA",
        is_waterborne("DIAG_PRINC", profile.waterborne_prefixes).alias("_w"),
    )
    g = a.groupBy("MUNIC_RES", "COMPETENCIA").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if("_w").alias("waterborne")
    )
    names = municipalities.select(F.col("CODUFMUN").alias("MUNIC_RES"), "NO_MUNICIPIO")
    return g.join(names, "MUNIC_RES", "left").select(
        "MUNIC_RES",
        "COMPETENCIA",
        season_of_key("COMPETENCIA", profile.low_water_months).alias("ESTACAO_AMAZONICA"),
        "NO_MUNICIPIO",
        "admissions",
        "waterborne",
        (F.col("waterborne") / F.col("admissions")).alias("share"),
    )


def waterborne_by_municipality_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return waterborne_by_municipality_month(b.admissions_fact, b.municipality_dim)


WATERBORNE_BY_MUNICIPALITY_MONTH_SQL = with_silver(
    f""" SELECT g.MUNIC_RES, g.COMPETENCIA, {SEASON_OF_KEY('g.COMPETENCIA')} AS ESTACAO_AMAZONICA,
       m.NO_MUNICIPIO, g.admissions, g.waterborne, g.waterborne / g.admissions AS share
FROM (SELECT {T('MUNIC_RES')} AS MUNIC_RES, COMPETENCIA, count(*) AS admissions,
             count(*) FILTER (WHERE starts_with(DIAG_PRINC, 'A0')) AS waterborne FROM adm GROUP BY 1, 2) g
LEFT JOIN mun m ON m.CODUFMUN = g.MUNIC_RES"""
)


def sentinel_disease_cases(admissions: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Admissions with a sentinel disease per facility, month and sentinel."""
    a = with_admission_month(admissions).select(
        "CNES",
        "COMPETENCIA",
        sentinel_prefix("DIAG_PRINC", profile.sentinels).alias("sentinel"),
        sentinel_priority("DIAG_PRINC", profile.sentinels).alias("priority"),
    ).filter(F.col("priority") > 0)
    return a.groupBy("CNES", "COMPETENCIA", "sentinel", "priority").agg(F.count(F.lit(1)).alias("cases"))


def sentinel_disease_cases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentinel_disease_cases(Build(spark, base_dir).admissions_fact)


SENTINEL_DISEASE_CASES_SQL = with_silver(
    """ SELECT CNES, COMPETENCIA, substr(DIAG_PRINC, 1, 3) AS sentinel,
       CAST(list_position(['A00', 'B50', 'B51', 'A27', 'A01'], substr(DIAG_PRINC, 1, 3)) AS INTEGER) AS priority,
       count(*) AS cases
FROM adm WHERE substr(DIAG_PRINC, 1, 3) IN ('A00', 'B50', 'B51', 'A27', 'A01') GROUP BY 1, 2, 3, 4"""
)


def top_diagnoses(admissions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent primary diagnoses among cleaned admissions."""
    counts = (
        admissions.filter(F.col("DIAG_PRINC").isNotNull())
        .groupBy("DIAG_PRINC")
        .agg(F.min("DESC_DIAG").alias("DESC_DIAG"), F.count(F.lit(1)).alias("admissions"))
    )
    return _ranked_top(
        counts, [F.desc("admissions"), F.asc("DIAG_PRINC")], k, ["DIAG_PRINC", "DESC_DIAG", "admissions"]
    )


def top_diagnoses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_diagnoses(Build(spark, base_dir).admissions_fact)


TOP_DIAGNOSES_SQL = with_silver(
    """ SELECT CAST(row_number() OVER (ORDER BY admissions DESC, DIAG_PRINC) AS INTEGER) AS rank,
       DIAG_PRINC, DESC_DIAG, admissions
FROM (SELECT DIAG_PRINC, min(DESC_DIAG) AS DESC_DIAG, count(*) AS admissions FROM adm
      WHERE DIAG_PRINC IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5"""
)


def top_procedures(production: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` marker procedures done in most rows, with their quantity."""
    counts = production.groupBy("PROC_ID").agg(
        F.min("NO_PROCEDIMENTO").alias("NO_PROCEDIMENTO"),
        F.count(F.lit(1)).alias("records"),
        F.sum("QT_APROV").alias("quantity"),
    )
    return _ranked_top(
        counts, [F.desc("records"), F.asc("PROC_ID")], k, ["PROC_ID", "NO_PROCEDIMENTO", "records", "quantity"]
    )


def top_procedures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_procedures(Build(spark, base_dir).production_fact)


TOP_PROCEDURES_SQL = with_silver(
    """ SELECT CAST(row_number() OVER (ORDER BY records DESC, PROC_ID) AS INTEGER) AS rank,
       PROC_ID, NO_PROCEDIMENTO, records, quantity
FROM (SELECT PROC_ID, min(NO_PROCEDIMENTO) AS NO_PROCEDIMENTO, count(*) AS records, sum(QT_APROV) AS quantity
      FROM prod GROUP BY 1)
ORDER BY rank LIMIT 5"""
)


def stay_by_diagnosis(admissions: DataFrame) -> DataFrame:
    """Length-of-stay statistics per diagnosis code and season (null codes
    form their own group)."""
    stay = F.col("TEMPO_PERMANENCIA")
    return admissions.groupBy("DIAG_PRINC", "ESTACAO_AMAZONICA").agg(
        F.min("DESC_DIAG").alias("DESC_DIAG"),
        F.count(F.lit(1)).alias("admissions"),
        F.avg(stay).alias("mean_stay"),
        F.max(stay).cast("int").alias("max_stay"),
        F.count_if(stay == 0).alias("zero_stay"),
    )


def stay_by_diagnosis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_by_diagnosis(Build(spark, base_dir).admissions_fact)


STAY_BY_DIAGNOSIS_SQL = with_silver(
    """ SELECT DIAG_PRINC, ESTACAO_AMAZONICA, min(DESC_DIAG) AS DESC_DIAG, count(*) AS admissions,
       avg(TEMPO_PERMANENCIA) AS mean_stay, max(TEMPO_PERMANENCIA) AS max_stay,
       count(*) FILTER (WHERE TEMPO_PERMANENCIA = 0) AS zero_stay
FROM adm GROUP BY 1, 2"""
)


def marker_trend_by_municipality(production: DataFrame) -> DataFrame:
    """Monthly quantity and rows of each marker per facility municipality."""
    return (
        production.withColumn("UFMUN", trimmed("UFMUN"))
        .groupBy("UFMUN", "COMPETENCIA", "PROC_ID")
        .agg(
            F.min("NO_PROCEDIMENTO").alias("NO_PROCEDIMENTO"),
            F.count(F.lit(1)).alias("records"),
            F.sum("QT_APROV").alias("quantity"),
        )
    )


def marker_trend_by_municipality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return marker_trend_by_municipality(Build(spark, base_dir).production_fact)


MARKER_TREND_BY_MUNICIPALITY_SQL = with_silver(
    f""" SELECT {T('UFMUN')} AS UFMUN, COMPETENCIA, PROC_ID, min(NO_PROCEDIMENTO) AS NO_PROCEDIMENTO,
       count(*) AS records, sum(QT_APROV) AS quantity
FROM prod GROUP BY 1, 2, 3"""
)


def malaria_testing_vs_cases(
    production: DataFrame, admissions: DataFrame, profile: P.Profile = P.DEFAULT
) -> DataFrame:
    """Malaria tests beside malaria admissions per municipality and month."""
    tests = (
        production.filter(F.col("PROC_ID") == P.MALARIA_TEST)
        .groupBy(trimmed("UFMUN").alias("CODUFMUN"), "COMPETENCIA")
        .agg(F.sum("QT_APROV").alias("tests"))
    )
    malaria = None
    for p in P.MALARIA_PREFIXES:
        c = F.col("DIAG_PRINC").startswith(p)
        malaria = c if malaria is None else malaria | c
    cases = (
        with_admission_month(admissions)
        .filter(malaria)
        .groupBy(trimmed("MUNIC_RES").alias("CODUFMUN"), "COMPETENCIA")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    cond = tests["CODUFMUN"].eqNullSafe(cases["CODUFMUN"]) & (tests["COMPETENCIA"] == cases["COMPETENCIA"])
    j = tests.join(cases, cond, "full_outer")
    out = j.select(
        F.coalesce(tests["CODUFMUN"], cases["CODUFMUN"]).alias("CODUFMUN"),
        F.coalesce(tests["COMPETENCIA"], cases["COMPETENCIA"]).alias("COMPETENCIA"),
        F.coalesce(F.col("tests"), F.lit(0.0)).alias("tests"),
        F.coalesce(F.col("cases"), F.lit(0).cast("long")).alias("cases"),
    )
    return out.withColumn(
        "tests_per_case", F.when(F.col("cases") > 0, F.col("tests") / F.col("cases"))
    )


def malaria_testing_vs_cases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return malaria_testing_vs_cases(b.production_fact, b.admissions_fact)


MALARIA_TESTING_VS_CASES_SQL = with_silver(
    f""", t AS (
  SELECT {T('UFMUN')} AS m, COMPETENCIA AS k, sum(QT_APROV) AS tests FROM prod
  WHERE PROC_ID = '0202020452' GROUP BY 1, 2
), c AS (
  SELECT {T('MUNIC_RES')} AS m, COMPETENCIA AS k, count(*) AS cases FROM adm
  WHERE starts_with(DIAG_PRINC, 'B50') OR starts_with(DIAG_PRINC, 'B51') GROUP BY 1, 2
)
SELECT coalesce(t.m, c.m) AS CODUFMUN, coalesce(t.k, c.k) AS COMPETENCIA, coalesce(t.tests, 0.0) AS tests,
       coalesce(c.cases, 0) AS cases,
       CASE WHEN coalesce(c.cases, 0) > 0 THEN coalesce(t.tests, 0.0) / c.cases END AS tests_per_case
FROM t FULL OUTER JOIN c ON t.m IS NOT DISTINCT FROM c.m AND t.k = c.k"""
)


def fact_run_summary(build: Build) -> DataFrame:
    """Row counts of the cleaned tables, with mean stay and total production."""
    null_d = F.lit(None).cast("double")

    def one(name, df, mean_stay=null_d, total=null_d):
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            mean_stay.alias("mean_stay"),
            total.alias("total_production"),
        )

    parts = [
        one("municipality_dim", build.municipality_dim),
        one("facility_dim", build.facility_dim),
        one("admissions_fact", build.admissions_fact, mean_stay=F.avg("TEMPO_PERMANENCIA")),
        one("production_fact", build.production_fact, total=F.sum("QT_APROV")),
        one("monitoring_table", build.monitoring_table),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_run_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_run_summary(Build(spark, base_dir))


FACT_RUN_SUMMARY_SQL = with_gold(
    """ SELECT 'municipality_dim' AS table_name, count(*) AS rows, CAST(NULL AS DOUBLE) AS mean_stay,
       CAST(NULL AS DOUBLE) AS total_production FROM mun
UNION ALL SELECT 'facility_dim', count(*), NULL, NULL FROM fdim
UNION ALL SELECT 'admissions_fact', count(*), avg(TEMPO_PERMANENCIA), NULL FROM adm
UNION ALL SELECT 'production_fact', count(*), NULL, sum(QT_APROV) FROM prod
UNION ALL SELECT 'monitoring_table', count(*), NULL, NULL FROM gold"""
)


# ---------------------------------------------------------------- regional planning


def health_region_month_rollup(monitoring: DataFrame, municipalities_raw: DataFrame) -> DataFrame:
    """Monitoring rows rolled up to health region and month: facility-months,
    admissions, effective capacity, critical facility-months and the
    region's admissions per effective bed. Facilities whose municipality has
    no health region form a null region."""
    regions = municipalities_raw.select(
        trimmed("CO_MUNICIP").alias("CODUFMUN"), blank_to_null("CO_REGSAUD").alias("CO_REGSAUD")
    ).dropDuplicates(["CODUFMUN"])
    g = (
        monitoring.join(regions, "CODUFMUN", "left")
        .groupBy("CO_REGSAUD", "COMPETENCIA")
        .agg(
            F.count(F.lit(1)).alias("facility_months"),
            F.sum("TOTAL_INTERNACOES").cast("long").alias("admissions"),
            F.sum("CAPACIDADE_REAL_SUS").alias("capacity"),
            F.count_if(F.col("STATUS_PRESSAO") == P.CRITICAL).alias("critical"),
            F.sum("TOTAL_PRODUCAO_AP").alias("production"),
        )
    )
    return g.withColumn(
        "admissions_per_bed", F.when(F.col("capacity") > 0, F.col("admissions") / F.col("capacity"))
    )


def health_region_month_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return health_region_month_rollup(b.monitoring_table, b.raw.municipalities)


HEALTH_REGION_MONTH_ROLLUP_SQL = with_gold(
    f""", r AS (
  SELECT DISTINCT ON (CODUFMUN) {T('CO_MUNICIP')} AS CODUFMUN, nullif({T('CO_REGSAUD')}, '') AS CO_REGSAUD
  FROM municipalities
)
SELECT r.CO_REGSAUD, g.COMPETENCIA, count(*) AS facility_months, sum(g.TOTAL_INTERNACOES) AS admissions,
       sum(g.CAPACIDADE_REAL_SUS) AS capacity, count(*) FILTER (WHERE g.STATUS_PRESSAO = 'Critical') AS critical,
       sum(g.TOTAL_PRODUCAO_AP) AS production,
       CASE WHEN sum(g.CAPACIDADE_REAL_SUS) > 0 THEN sum(g.TOTAL_INTERNACOES) / sum(g.CAPACIDADE_REAL_SUS) END
         AS admissions_per_bed
FROM gold g LEFT JOIN r ON g.CODUFMUN = r.CODUFMUN GROUP BY 1, 2"""
)


def facility_month_gaps(monitoring: DataFrame) -> DataFrame:
    """Calendar months with no monitored row between a facility's first and
    last monitored month, with the monitored months around each gap. The
    look-back rules compare previous rows whatever the gap, so these are the
    months a reader of the history should know are missing.

    Each facility spans at most the months of the extract period, so the
    month sequence and the window partition per facility are bounded.
    """
    idx = month_index("COMPETENCIA")
    present = monitoring.select("CNES", idx.alias("_i"))
    span = present.groupBy("CNES").agg(F.min("_i").alias("_lo"), F.max("_i").alias("_hi"))
    every = span.select("CNES", F.explode(F.sequence("_lo", "_hi")).alias("_i"))
    marked = every.join(present.withColumn("_here", F.lit(True)), ["CNES", "_i"], "left")
    w = Window.partitionBy("CNES").orderBy("_i")
    here = F.when(F.col("_here"), F.col("_i"))
    around = marked.select(
        "CNES",
        "_i",
        "_here",
        F.last(here, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
        F.first(here, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
    ).filter(F.col("_here").isNull())
    return around.select(
        "CNES",
        month_from_index("_i").alias("COMPETENCIA"),
        month_from_index("_prev").alias("previous_month"),
        month_from_index("_next").alias("next_month"),
    )


def facility_month_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return facility_month_gaps(Build(spark, base_dir).monitoring_table)


FACILITY_MONTH_GAPS_SQL = with_gold(
    """, p AS (
  SELECT CNES, CAST(substr(COMPETENCIA, 1, 4) AS INTEGER) * 12 + CAST(substr(COMPETENCIA, 6, 2) AS INTEGER) - 1 AS i
  FROM gold
), s AS (SELECT CNES, min(i) AS lo, max(i) AS hi FROM p GROUP BY 1),
e AS (SELECT CNES, unnest(range(lo, hi + 1)) AS i FROM s),
m AS (SELECT * FROM e WHERE (CNES, i) NOT IN (SELECT (CNES, i) FROM p)),
a AS (
  SELECT m.CNES, m.i, max(p.i) FILTER (WHERE p.i < m.i) AS prev, min(p.i) FILTER (WHERE p.i > m.i) AS nxt
  FROM m JOIN p ON m.CNES = p.CNES GROUP BY 1, 2
)
SELECT CNES, printf('%04d-%02d', i // 12, i % 12 + 1) AS COMPETENCIA,
       printf('%04d-%02d', prev // 12, prev % 12 + 1) AS previous_month,
       printf('%04d-%02d', nxt // 12, nxt % 12 + 1) AS next_month
FROM a"""
)


def boat_clinic_low_water_coverage(monitoring: DataFrame) -> DataFrame:
    """Boat-clinic production per municipality in low water against flood:
    boat clinics with monitored months, facility-months and production per
    season, the mean per facility-month and its change from flood to low
    water (percent, null without flood production). River communities served
    by boat lose care when the rivers fall; this shows where."""
    boats = monitoring.filter(F.col("IS_UBS_FLUVIAL"))
    v = F.col("TOTAL_PRODUCAO_AP")
    flood = F.col("ESTACAO_AMAZONICA") == P.FLOOD
    low = F.col("ESTACAO_AMAZONICA") == P.LOW_WATER
    g = boats.groupBy("CODUFMUN").agg(
        F.min("NO_MUNICIPIO").alias("NO_MUNICIPIO"),
        F.count_distinct("CNES").alias("boat_clinics"),
        F.count_if(flood).alias("flood_facility_months"),
        F.count_if(low).alias("low_water_facility_months"),
        F.coalesce(F.sum(F.when(flood, v)), F.lit(0.0)).alias("flood_production"),
        F.coalesce(F.sum(F.when(low, v)), F.lit(0.0)).alias("low_water_production"),
        F.avg(F.when(flood, v)).alias("flood_mean"),
        F.avg(F.when(low, v)).alias("low_water_mean"),
    )
    change = F.when(
        (F.col("flood_mean") != 0) & F.col("low_water_mean").isNotNull(),
        (F.col("low_water_mean") - F.col("flood_mean")) / F.col("flood_mean") * 100,
    )
    return g.withColumn("change_pct", change)


def boat_clinic_low_water_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return boat_clinic_low_water_coverage(Build(spark, base_dir).monitoring_table)


BOAT_CLINIC_LOW_WATER_COVERAGE_SQL = with_gold(
    """ SELECT *, CASE WHEN flood_mean <> 0 AND low_water_mean IS NOT NULL
                 THEN (low_water_mean - flood_mean) / flood_mean * 100 END AS change_pct
FROM (SELECT CODUFMUN, min(NO_MUNICIPIO) AS NO_MUNICIPIO, count(DISTINCT CNES) AS boat_clinics,
             count(*) FILTER (WHERE ESTACAO_AMAZONICA = 'Cheia') AS flood_facility_months,
             count(*) FILTER (WHERE ESTACAO_AMAZONICA = 'Vazante') AS low_water_facility_months,
             coalesce(sum(TOTAL_PRODUCAO_AP) FILTER (WHERE ESTACAO_AMAZONICA = 'Cheia'), 0.0) AS flood_production,
             coalesce(sum(TOTAL_PRODUCAO_AP) FILTER (WHERE ESTACAO_AMAZONICA = 'Vazante'), 0.0) AS low_water_production,
             avg(TOTAL_PRODUCAO_AP) FILTER (WHERE ESTACAO_AMAZONICA = 'Cheia') AS flood_mean,
             avg(TOTAL_PRODUCAO_AP) FILTER (WHERE ESTACAO_AMAZONICA = 'Vazante') AS low_water_mean
      FROM gold WHERE IS_UBS_FLUVIAL GROUP BY CODUFMUN)"""
)
