"""Prompt records: one language-model prompt per monitoring row.

``prompt_dataset`` renders every row in one pass after the look-back window.
``incremental_prompts`` produces the same rules month by month, keeping only
each facility's last monitored rows as state between months: a monthly run
reads one month of the stored monitoring table plus that state, and a stopped
run resumes after its last completed month.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varzea import profile as P
from varzea.functions import month_key_from_compact
from varzea.operators.anomalies import abrupt_drop, history_mean, latest_peak
from varzea.operators.prompts import DEFAULT_TEMPLATE, Template, prompt_id, render_prompt
from varzea.plans.audits import extract_month
from varzea.plans.build import Build
from varzea.plans.cleaning import admissions_fact, production_fact
from varzea.plans.lookback import HISTORY_SQL, HISTORY_FIELDS, alert_state, peak_columns, rule_codes, with_lookback
from varzea.plans.sqlkit import with_gold
from varzea.sources.files import path_exists, write_json_records, write_marker
from varzea.workspace import scratch_dir, stored


def prompt_records(lookback: DataFrame, profile: P.Profile = P.DEFAULT, template: Template = DEFAULT_TEMPLATE) -> DataFrame:
    """``id``, ``meta``, ``prompt`` and ``config`` for each look-back row."""
    meta = F.struct(
        F.col("CNES").alias("cnes"),
        F.col("NO_MUNICIPIO").alias("municipality"),
        F.col("COMPETENCIA").alias("competence"),
        F.col("ESTACAO_AMAZONICA").alias("season"),
        F.col("IS_UBS_FLUVIAL").alias("is_fluvial"),
    )
    config = F.struct(
        F.lit(profile.model).alias("model"),
        F.lit(float(profile.temperature)).alias("temperature"),
        F.lit(int(profile.max_output_tokens)).cast("int").alias("max_output_tokens"),
    )
    return lookback.select(
        prompt_id("CNES", "COMPETENCIA").alias("id"),
        meta.alias("meta"),
        render_prompt(template).alias("prompt"),
        config.alias("config"),
    )


def prompt_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One prompt record per monitoring row."""
    return prompt_records(with_lookback(Build(spark, base_dir).monitoring_table))


def write_prompt_dataset(prompts: DataFrame, path: str) -> None:
    """Prompt records as UTF-8 JSON lines, accents unescaped."""
    write_json_records(prompts, path)


# ---------------------------------------------------------------- after a new extract


def extract_of(raw: DataFrame, source: str) -> Column:
    """Extract month ``YYYY-MM`` of raw records; those without a valid one count as
    older than all others."""
    month = extract_month("ANO_CMPT", "MES_CMPT") if source == "admissions" else month_key_from_compact("CMP")
    return F.coalesce(month, F.lit(""))


def _differs(column: str, kind: T.DataType) -> Column:
    """Whether ``column`` and ``old_column`` differ; numbers that agree to nine
    digits are equal, as sums depend on the order of their parts."""
    new, old = F.col(column), F.col(f"old_{column}")
    if isinstance(kind, T.DoubleType):
        close = F.abs(new - old) <= F.greatest(F.abs(new), F.abs(old)) * 1e-9
        return ~(new.eqNullSafe(old) | F.coalesce(close, F.lit(False)))
    return ~new.eqNullSafe(old)


def outdated_prompts(after: DataFrame, before: DataFrame, rows_back: int = 2) -> DataFrame:
    """The rows of the monitoring table ``after`` whose prompts are out of date
    against ``before``: ``new`` rows, ``changed`` ones, and those with one of them
    among the ``rows_back`` previous rows that their prompt tells of (``history``)."""
    keys = ["CNES", "COMPETENCIA"]
    values = [f for f in after.schema if f.name not in keys]
    old = before.select(*keys, F.lit(True).alias("was_there"), *[F.col(f.name).alias(f"old_{f.name}") for f in values])
    changed = reduce(lambda a, b: a | b, [_differs(f.name, f.dataType) for f in values])
    own = F.when(F.col("was_there").isNull(), "new").when(changed, "changed")
    history = F.count("own").over(Window.partitionBy("CNES").orderBy("COMPETENCIA").rowsBetween(-rows_back, -1))
    judged = after.join(old, keys, "left").select(*keys, own.alias("own")).withColumn("earlier", history)
    return judged.select(*keys, F.coalesce("own", F.when(F.col("earlier") > 0, "history")).alias("reason")).filter("reason IS NOT NULL")


def prompts_to_renew(build: Build, month: str | None = None) -> tuple[DataFrame, DataFrame]:
    """What the extract of ``month`` (default: the latest) makes out of date, with
    the reason, and the prompt records to send to the model again."""
    facts = {"admissions": build.raw.admissions, "production": build.raw.outpatient_production}
    dated = {source: raw.withColumn("_extract", extract_of(raw, source)) for source, raw in facts.items()}
    if month is None:
        month = max(rows.agg(F.max("_extract")).first()[0] or "" for rows in dated.values())

    def monitoring(chosen: Column) -> DataFrame:
        kept = {source: rows.filter(chosen).drop("_extract") for source, rows in dated.items()}
        return build.monitoring_from(
            admissions_fact(kept["admissions"], build.diagnosis_dictionary, build.profile),
            production_fact(kept["production"], build.procedure_dictionary, build.profile),
        )

    after = stored(monitoring(F.col("_extract") <= month), "monitoring-after")
    renewals = stored(outdated_prompts(after, monitoring(F.col("_extract") < month), build.profile.history_rows), "renewals")
    lookback = with_lookback(after, build.profile).join(renewals, ["CNES", "COMPETENCIA"], "left_semi")
    return renewals, prompt_records(lookback, build.profile)


def prompts_to_renew_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility-months whose prompts the latest extract made out of date. Their new
    prompts are written as JSON lines."""
    renewals, records = prompts_to_renew(Build(spark, base_dir))
    write_prompt_dataset(records, scratch_dir(spark, "renewed-prompts"))
    return renewals


# ---------------------------------------------------------------- month by month

STEP_SCHEMA = "CNES string, COMPETENCIA string, alert_state string, prod_peak_month string, adm_peak_month string, is_drop boolean"

STATE_FIELDS = HISTORY_FIELDS + ["PROCEDIMENTO_AP_PREDOMINANTE"]


def _step(month_rows: DataFrame, state: DataFrame | None, profile: P.Profile) -> tuple[DataFrame, DataFrame]:
    """One month: rule results for its rows, and the new per-facility state
    (the last ``history_rows`` monitored rows, oldest first)."""
    item = F.struct(*[F.col(f) for f in STATE_FIELDS])
    hist_type = T.ArrayType(T.StructType([month_rows.schema[f] for f in STATE_FIELDS]))
    empty = F.array().cast(hist_type)
    if state is None:
        joined = month_rows.withColumn("_hist", empty)
    else:
        # Merged, since the state grows with the facilities: a broadcast would pass
        # all of it through the driver, month after month.
        joined = month_rows.join(state.hint("merge"), "CNES", "left").withColumn("_hist", F.coalesce(F.col("_hist"), empty))
    t = joined.withColumns(
        {
            "hist_mean_production": history_mean("_hist", "TOTAL_PRODUCAO_AP"),
            "hist_mean_admissions": history_mean("_hist", "TOTAL_INTERNACOES"),
        }
    )
    t = t.withColumns(
        {
            "_prod_peak": latest_peak("_hist", "TOTAL_PRODUCAO_AP", F.col("hist_mean_production"),
                                      profile.peak_ratio, profile.production_peak_floor),
            "_adm_peak": latest_peak("_hist", "TOTAL_INTERNACOES", F.col("hist_mean_admissions"),
                                     profile.peak_ratio, profile.admission_peak_floor),
            "is_drop": abrupt_drop(F.col("TOTAL_PRODUCAO_AP"), F.col("hist_mean_production"),
                                   profile.drop_ratio, profile.drop_min_baseline),
        }
    )
    out = t.select(
        "CNES",
        "COMPETENCIA",
        alert_state().alias("alert_state"),
        F.col("_prod_peak.COMPETENCIA").alias("prod_peak_month"),
        F.col("_adm_peak.COMPETENCIA").alias("adm_peak_month"),
        "is_drop",
    )
    appended = t.select(
        "CNES", F.concat(F.col("_hist"), F.array(item)).alias("_all")
    ).select("CNES", F.slice("_all", F.greatest(F.size("_all") - profile.history_rows + 1, F.lit(1)),
                             profile.history_rows).alias("_hist"))
    if state is None:
        new_state = appended
    else:
        new_state = state.join(appended.withColumnRenamed("_hist", "_new"), "CNES", "full_outer").select(
            "CNES", F.coalesce(F.col("_new"), F.col("_hist")).alias("_hist")
        )
    return out, new_state


def incremental_prompts(
    spark: SparkSession,
    monitoring: DataFrame,
    work_dir: str,
    profile: P.Profile = P.DEFAULT,
) -> DataFrame:
    """Prompt rule results built one month at a time under ``work_dir``.

    Each step reads one month and the previous state, writes its results and the
    new state, then commits a marker. The table is first stored partitioned by
    month: it is built once, and a step reads no other month.

    Markers name a month by its rows and those of all months before it. So a rerun
    skips what is still right, a new month costs one step, and when late records
    change a month, it and all after it are done again. Returns the union of all
    steps with the number of months.
    """
    table = scratch_dir(spark, "months")
    monitoring.write.partitionBy("COMPETENCIA").parquet(table)
    monitoring = spark.read.schema(monitoring.schema).parquet(table)
    rows = F.xxhash64("CNES", *STATE_FIELDS).cast("decimal(20,0)")
    contents = monitoring.groupBy("COMPETENCIA").agg(F.count("*").alias("n"), F.sum(rows).alias("rows")).orderBy("COMPETENCIA")
    tags, past = {}, ""
    for month, n, total in contents.collect():
        past = hashlib.sha256(f"{past} {month} {n} {total}".encode()).hexdigest()
        tags[month] = f"{month.replace('-', '')}-{past[:16]}"

    def step_path(kind: str, month: str) -> str:
        return os.path.join(work_dir, kind, tags[month])

    open_ = [m for m in tags if not path_exists(spark, step_path("done", m))]
    state = None
    for m in tags:
        if m in open_:
            out, new_state = _step(monitoring.filter(F.col("COMPETENCIA") == m), state, profile)
            out.write.mode("overwrite").parquet(step_path("steps", m))
            new_state.write.mode("overwrite").parquet(step_path("state", m))
            write_marker(spark, step_path("done", m))
        state = spark.read.parquet(step_path("state", m))
    steps = spark.read.schema(STEP_SCHEMA).parquet(*[step_path("steps", m) for m in tags])
    return steps.withColumn("steps", F.lit(len(tags)).cast("int"))


def incremental_monthly_prompts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-by-month prompt rules with history carried as state."""
    return incremental_prompts(spark, Build(spark, base_dir).monitoring_table, scratch_dir(spark, "incremental-prompts"))


def whole_table_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same results computed over the whole table at once."""
    lb = with_lookback(Build(spark, base_dir).monitoring_table)
    codes = rule_codes(lb).select("CNES", "COMPETENCIA", "alert_state")
    peaks = lb.select("CNES", "COMPETENCIA", *peak_columns(), "is_drop")
    return codes.join(peaks, ["CNES", "COMPETENCIA"]).select(
        "CNES", "COMPETENCIA", "alert_state", "prod_peak_month", "adm_peak_month", "is_drop"
    )


INCREMENTAL_MONTHLY_PROMPTS_SQL = with_gold(
    HISTORY_SQL
    + """ SELECT CNES, COMPETENCIA,
  CASE WHEN len(h) = 0 THEN 'insufficient_history' WHEN pp IS NOT NULL OR ap IS NOT NULL OR is_drop THEN 'alerts'
       ELSE 'none' END AS alert_state,
  pp.COMPETENCIA AS prod_peak_month, ap.COMPETENCIA AS adm_peak_month, is_drop,
  CAST((SELECT count(DISTINCT COMPETENCIA) FROM gold) AS INTEGER) AS steps
FROM look"""
)
