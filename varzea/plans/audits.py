"""Audits of the raw extracts and of the cleaning rules.

Repeated records, activity of unregistered facilities, registered facilities
without activity, admissions excluded by the territory filter, the arrival
delay of late records and their effect on the monitoring table, and the
quality-gate counts of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import (
    compact_date,
    facility_id,
    month_index,
    month_key,
    month_key_from_compact,
    occupancy_rate,
    pressure_status,
    trimmed,
)
from varzea.plans.build import Build
from varzea.plans.cleaning import production_fact, with_admission_month
from varzea.plans.core import quality_gates
from varzea.plans.monitoring import named_facilities
from varzea.plans.sqlkit import (
    DATE8,
    FID,
    MONTH6,
    NUM,
    SILVER_CTES,
    T,
    month_index as sql_month_index,
    with_gold,
    with_silver,
)


def extract_month(year, month) -> F.Column:
    """``YYYY-MM`` extract month from year and month text (month 1-12)."""
    y = trimmed(year)
    m = trimmed(month).try_cast("int")
    ok = y.rlike("^[0-9]{4}$") & m.between(1, 12)
    return F.when(ok, F.concat(y, F.lit("-"), F.lpad(m.cast("string"), 2, "0")))


def duplicate_admission_records(admissions: DataFrame) -> DataFrame:
    """Admission numbers on more than one raw row: exact copies versus
    differing records, and how many extracts carried them.

    Rows are first collapsed to distinct rows (a partial aggregation that
    removes exact copies map-side), then counted per admission number.
    """
    cols = admissions.columns
    distinct = admissions.filter(F.col("N_AIH").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per = distinct.groupBy("N_AIH").agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ANO_CMPT", "MES_CMPT").alias("extracts"),
    )
    return per.filter(F.col("rows") > 1).select(
        "N_AIH",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_copies"),
        "extracts",
    )


def duplicate_admission_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_admission_records(Build(spark, base_dir).raw.admissions)


DUPLICATE_ADMISSION_RECORDS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM admissions WHERE N_AIH IS NOT NULL GROUP BY ALL)
SELECT N_AIH, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS exact_copies,
       count(DISTINCT (ANO_CMPT, MES_CMPT)) AS extracts
FROM d GROUP BY N_AIH HAVING sum(c) > 1"""


def unregistered_facility_activity(admissions: DataFrame, production: DataFrame, facilities: DataFrame) -> DataFrame:
    """Raw activity rows whose facility id is in no registry row of any state."""
    ids = (
        admissions.select(F.lit("admissions").alias("source"), facility_id("CNES").alias("CNES"))
        .unionByName(production.select(F.lit("production").alias("source"), facility_id("CODUNI").alias("CNES")))
        .filter(F.col("CNES").isNotNull())
        .groupBy("source", "CNES")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    registry = facilities.select(facility_id("CNES").alias("CNES")).distinct()
    return ids.join(registry, "CNES", "left_anti").select("source", "CNES", "rows")


def unregistered_facility_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Build(spark, base_dir).raw
    return unregistered_facility_activity(raw.admissions, raw.outpatient_production, raw.facilities)


UNREGISTERED_FACILITY_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT 'admissions' AS source, {FID('CNES')} AS CNES FROM admissions
  UNION ALL SELECT 'production', {FID('CODUNI')} FROM outpatient_production
), r AS (SELECT DISTINCT {FID('CNES')} AS CNES FROM facilities)
SELECT source, CNES, count(*) AS rows FROM a
WHERE CNES IS NOT NULL AND CNES NOT IN (SELECT CNES FROM r) GROUP BY 1, 2"""


def dormant_facilities(facility_dim: DataFrame, admissions: DataFrame, production_fact: DataFrame) -> DataFrame:
    """Registered facilities of the state with no admission (any raw row) and
    no marker production in any month."""
    adm_ids = admissions.select(facility_id("CNES").alias("CNES")).filter(F.col("CNES").isNotNull()).distinct()
    prod_ids = production_fact.select("CNES").distinct()
    return (
        facility_dim.join(adm_ids, "CNES", "left_anti")
        .join(prod_ids, "CNES", "left_anti")
        .select("CNES", "CODUFMUN", "TP_UNID", "NO_ESTABELECIMENTO", "CAPACIDADE_REAL_SUS")
    )


def dormant_facilities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Build(spark, base_dir)
    return dormant_facilities(b.facility_dim, b.raw.admissions, b.production_fact)


DORMANT_FACILITIES_SQL = with_silver(
    f""" SELECT CNES, CODUFMUN, TP_UNID, NO_ESTABELECIMENTO, CAPACIDADE_REAL_SUS FROM fdim
WHERE CNES NOT IN (SELECT {FID('CNES')} FROM admissions WHERE CNES IS NOT NULL)
  AND CNES NOT IN (SELECT CNES FROM prod)"""
)


def non_resident_admissions(admissions: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Raw admissions excluded by the territory filter, by residence code and
    hospital, with how many had a valid admission date."""
    res = trimmed("MUNIC_RES")
    out = admissions.filter(~F.coalesce(res.startswith(profile.state_prefix), F.lit(False)))
    return out.groupBy(res.alias("residence"), facility_id("CNES").alias("CNES")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(compact_date("DT_INTER").isNotNull()).alias("valid_date")
    )


def non_resident_admissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return non_resident_admissions(Build(spark, base_dir).raw.admissions)


NON_RESIDENT_ADMISSIONS_SQL = f"""
SELECT {T('MUNIC_RES')} AS residence, {FID('CNES')} AS CNES, count(*) AS rows,
       count(*) FILTER (WHERE {DATE8('DT_INTER')} IS NOT NULL) AS valid_date
FROM admissions WHERE NOT coalesce(starts_with({T('MUNIC_RES')}, '13'), false) GROUP BY 1, 2"""


def late_arrival_profile(admissions: DataFrame, production: DataFrame) -> DataFrame:
    """Raw rows per extract month by months of delay between event and extract."""
    a = admissions.select(
        F.lit("admissions").alias("source"),
        extract_month("ANO_CMPT", "MES_CMPT").alias("extract_month"),
        month_key(compact_date("DT_INTER")).alias("event_month"),
    )
    p = production.select(
        F.lit("production").alias("source"),
        month_key_from_compact("CMP").alias("extract_month"),
        F.coalesce(month_key_from_compact("DT_ATEND"), month_key_from_compact("CMP")).alias("event_month"),
    )
    rows = a.unionByName(p).filter(F.col("extract_month").isNotNull() & F.col("event_month").isNotNull())
    delay = (month_index("extract_month") - month_index("event_month")).cast("int")
    return rows.groupBy("source", "extract_month", delay.alias("delay_months")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def late_arrival_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Build(spark, base_dir).raw
    return late_arrival_profile(raw.admissions, raw.outpatient_production)


_EXTRACT_MONTH_SQL = (
    f"(CASE WHEN regexp_full_match({T('ANO_CMPT')}, '[0-9]{{4}}') "
    f"AND TRY_CAST({T('MES_CMPT')} AS INTEGER) BETWEEN 1 AND 12 "
    f"THEN {T('ANO_CMPT')} || '-' || lpad(CAST(TRY_CAST({T('MES_CMPT')} AS INTEGER) AS VARCHAR), 2, '0') END)"
)

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH r AS (
  SELECT 'admissions' AS source, {_EXTRACT_MONTH_SQL} AS extract_month,
         strftime({DATE8('DT_INTER')}, '%Y-%m') AS event_month FROM admissions
  UNION ALL
  SELECT 'production', {MONTH6('CMP')}, coalesce({MONTH6('DT_ATEND')}, {MONTH6('CMP')}) FROM outpatient_production
)
SELECT source, extract_month, CAST({sql_month_index('extract_month')} - {sql_month_index('event_month')} AS INTEGER)
         AS delay_months, count(*) AS rows
FROM r WHERE extract_month IS NOT NULL AND event_month IS NOT NULL GROUP BY 1, 2, 3"""


def late_record_impact(build: Build) -> DataFrame:
    """Facility-months of the monitoring table that change when late records
    (event month at least ``late_months`` before the extract month) are
    included, with both versions side by side.

    Both versions come out of one aggregation per fact: each facility-month
    counts its rows with and without the late ones, so the monitoring logic
    is not run twice. Status depends only on the counts, the production total
    and the facility's capacity.
    """
    profile = build.profile
    lag = profile.late_months
    adm = with_admission_month(build.admissions_fact)
    adm_late = F.coalesce(
        month_index(extract_month("ANO_CMPT", "MES_CMPT")) - month_index("COMPETENCIA") >= lag, F.lit(False)
    )
    a = adm.withColumn("_late", adm_late).groupBy("CNES", "COMPETENCIA").agg(
        F.count(F.lit(1)).alias("_adm_all"), F.count_if(~F.col("_late")).alias("_adm_on_time")
    )
    prod = production_fact(build.raw.outpatient_production, build.procedure_dictionary, profile, keep=("CMP",))
    prod_late = F.coalesce(
        month_index(month_key_from_compact("CMP")) - month_index("COMPETENCIA") >= lag, F.lit(False)
    )
    p = prod.withColumn("_late", prod_late).groupBy("CNES", "COMPETENCIA").agg(
        F.sum("QT_APROV").alias("_prod_all"),
        F.sum(F.when(~F.col("_late"), F.col("QT_APROV"))).alias("_prod_on_time"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("QT_APROV"))), F.lit(0.0)).alias("_prod_late"),
        F.count_if(~F.col("_late")).alias("_prod_rows_on_time"),
    )
    dims = named_facilities(build.facility_dim, build.municipality_dim).filter(
        F.col("NO_MUNICIPIO").isNotNull() & F.col("NO_ESTABELECIMENTO").isNotNull()
    ).select("CNES", "CAPACIDADE_REAL_SUS")
    j = a.join(p, ["CNES", "COMPETENCIA"], "full_outer").join(dims, "CNES")
    before = (F.coalesce(F.col("_adm_on_time"), F.lit(0)) > 0) | (F.coalesce(F.col("_prod_rows_on_time"), F.lit(0)) > 0)
    adm_after = F.coalesce(F.col("_adm_all"), F.lit(0)).cast("long")
    prod_after = F.coalesce(F.col("_prod_all"), F.lit(0.0))
    adm_before = F.when(before, F.coalesce(F.col("_adm_on_time"), F.lit(0))).cast("long")
    prod_before = F.when(before, F.coalesce(F.col("_prod_on_time"), F.lit(0.0)))

    def status(adm_col, prod_col):
        rate = occupancy_rate(adm_col, "CAPACIDADE_REAL_SUS")
        return pressure_status(rate, prod_col, profile.critical_rate, profile.high_rate)

    out = j.select(
        "CNES",
        "COMPETENCIA",
        adm_before.alias("admissions_before"),
        adm_after.alias("admissions_after"),
        prod_before.alias("production_before"),
        prod_after.alias("production_after"),
        F.coalesce("_prod_late", F.lit(0.0)).alias("_prod_late"),
        "CAPACIDADE_REAL_SUS",
    )
    out = out.withColumns(
        {
            "status_before": F.when(
                F.col("admissions_before").isNotNull(), status("admissions_before", "production_before")
            ),
            "status_after": status("admissions_after", "production_after"),
        }
    )
    changed = (
        F.col("admissions_before").isNull()
        | (F.col("admissions_before") != F.col("admissions_after"))
        | (F.col("_prod_late") != 0)
        | (F.col("status_before") != F.col("status_after"))
    )
    return out.filter(changed).drop("CAPACIDADE_REAL_SUS", "_prod_late")


def late_record_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_record_impact(Build(spark, base_dir))


LATE_RECORD_IMPACT_SQL = (
    "WITH"
    + SILVER_CTES
    + f""", pc AS (
  SELECT {FID('CODUNI')} AS CNES, coalesce({MONTH6('DT_ATEND')}, {MONTH6('CMP')}) AS COMPETENCIA,
         {MONTH6('CMP')} AS CMPK, {T('PROC_ID')} AS PROC_ID,
         {NUM('QT_APROV')} AS QT_APROV
  FROM outpatient_production
), prod_late AS (
  SELECT p.*, coalesce({sql_month_index('CMPK')} - {sql_month_index('p.COMPETENCIA')} >= 2, false) AS late
  FROM pc p JOIN proc c ON p.PROC_ID = c.PROC_ID WHERE p.COMPETENCIA IS NOT NULL
), adm_late AS (
  SELECT *, coalesce({sql_month_index(_EXTRACT_MONTH_SQL)} - {sql_month_index('COMPETENCIA')} >= 2, false) AS late
  FROM adm
), a AS (
  SELECT CNES, COMPETENCIA, count(*) AS n_all, count(*) FILTER (WHERE NOT late) AS n_on FROM adm_late GROUP BY 1, 2
), p AS (
  SELECT CNES, COMPETENCIA, sum(QT_APROV) AS q_all, sum(QT_APROV) FILTER (WHERE NOT late) AS q_on,
         count(*) FILTER (WHERE NOT late) AS r_on FROM prod_late GROUP BY 1, 2
), d AS (
  SELECT f.CNES, f.CAPACIDADE_REAL_SUS FROM fdim f JOIN mun m ON f.CODUFMUN = m.CODUFMUN
  WHERE f.NO_ESTABELECIMENTO IS NOT NULL
), j AS (
  SELECT coalesce(a.CNES, p.CNES) AS CNES, coalesce(a.COMPETENCIA, p.COMPETENCIA) AS COMPETENCIA,
         a.n_all, a.n_on, p.q_all, p.q_on, p.r_on
  FROM a FULL OUTER JOIN p ON a.CNES = p.CNES AND a.COMPETENCIA = p.COMPETENCIA
), v AS (
  SELECT j.CNES, j.COMPETENCIA,
         CASE WHEN coalesce(n_on, 0) > 0 OR coalesce(r_on, 0) > 0 THEN coalesce(n_on, 0) END AS admissions_before,
         coalesce(n_all, 0) AS admissions_after,
         CASE WHEN coalesce(n_on, 0) > 0 OR coalesce(r_on, 0) > 0 THEN coalesce(q_on, 0.0) END AS production_before,
         coalesce(q_all, 0.0) AS production_after, d.CAPACIDADE_REAL_SUS AS cap
  FROM j JOIN d ON j.CNES = d.CNES
), s AS (
  SELECT *,
    CASE WHEN admissions_before IS NULL THEN NULL
         WHEN (CASE WHEN cap > 0 THEN admissions_before / cap ELSE 0 END) > 1.5 THEN 'Critical'
         WHEN (CASE WHEN cap > 0 THEN admissions_before / cap ELSE 0 END) > 0.8 THEN 'High'
         WHEN production_before > 0 THEN 'Normal' ELSE 'Indetermined' END AS status_before,
    CASE WHEN (CASE WHEN cap > 0 THEN admissions_after / cap ELSE 0 END) > 1.5 THEN 'Critical'
         WHEN (CASE WHEN cap > 0 THEN admissions_after / cap ELSE 0 END) > 0.8 THEN 'High'
         WHEN production_after > 0 THEN 'Normal' ELSE 'Indetermined' END AS status_after
  FROM v
)
SELECT CNES, COMPETENCIA, admissions_before, admissions_after, production_before, production_after,
       status_before, status_after
FROM s WHERE admissions_before IS NULL OR admissions_before <> admissions_after
   OR production_before <> production_after OR status_before <> status_after"""
)


def quality_gate_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, stage by stage."""
    return quality_gates(Build(spark, base_dir))


QUALITY_GATE_REPORT_SQL = with_gold(
    """ SELECT 'municipality' AS stage, 'missing_code_or_name' AS rule,
       count(*) FILTER (WHERE CODUFMUN IS NULL OR NO_MUNICIPIO IS NULL) AS removed FROM mun_raw
UNION ALL SELECT 'admissions', 'non_resident', count(*) FILTER (WHERE NOT resident) FROM adm0
UNION ALL SELECT 'admissions', 'invalid_admission_date', count(*) FILTER (WHERE resident AND DT_INTER IS NULL)
  FROM adm0
UNION ALL SELECT 'production', 'not_marker', count(*) FILTER (WHERE c.PROC_ID IS NULL)
  FROM prod0 p LEFT JOIN proc c ON p.PROC_ID = c.PROC_ID
UNION ALL SELECT 'production', 'no_service_month', count(*) FILTER (WHERE c.PROC_ID IS NOT NULL AND p.COMPETENCIA IS NULL)
  FROM prod0 p LEFT JOIN proc c ON p.PROC_ID = c.PROC_ID
UNION ALL SELECT 'monitoring', 'no_municipality_name', count(*) FILTER (WHERE NO_MUNICIPIO IS NULL) FROM combined
UNION ALL SELECT 'monitoring', 'no_facility_name',
  count(*) FILTER (WHERE NO_MUNICIPIO IS NOT NULL AND NO_ESTABELECIMENTO IS NULL) FROM combined"""
)
