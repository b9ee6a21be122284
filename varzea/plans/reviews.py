"""Model replies held against the rules of their prompt and the measured figures.

A reply belongs to a facility-month by its metadata. Replies that break a rule are
kept apart with the rules they break, so that only accepted ones reach the
dashboard.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import facility_id, trimmed
from varzea.operators.replies import alert_class
from varzea.plans.assessments import recovered_assessments
from varzea.plans.build import Build
from varzea.plans.lookback import with_lookback
from varzea.sources.files import write_json_records
from varzea.sources.tables import read_table
from varzea.workspace import scratch_dir, stored

# What a reply must contain, and the levels that fit a facility-month with a peak
# or a drop.
ACTIONS = 3
ALARMED_LEVELS = ("Médio", "Alto")


def with_facility_month(recovered: DataFrame) -> DataFrame:
    """Adds ``CNES`` and ``COMPETENCIA`` from a reply's metadata."""
    return recovered.withColumns({"CNES": facility_id("meta.cnes"), "COMPETENCIA": F.col("meta.competence")})


def _blank(value: Column) -> Column:
    return F.coalesce(trimmed(value) == "", F.lit(True))


def assessment_rule_check(recovered: DataFrame, lookback: DataFrame) -> DataFrame:
    """The rules that each reply breaks, in ``violations``, and whether it is
    ``accepted``, which means none.

    ``format``: not plain JSON (then nothing else is checked if no JSON was found);
    ``analysis``: no analysis; ``actions``: not exactly three recommendations;
    ``level`` and ``strategy``: not one of the words asked for; ``understated``: a
    low alert although the facility-month has an ``anomaly``, a peak in its history
    or an abrupt drop. ``lookback`` is the monitoring table with its look-back."""
    alarmed = lookback.filter(F.col("_prod_peak").isNotNull() | F.col("_adm_peak").isNotNull() | F.col("is_drop"))
    alarmed = alarmed.select("CNES", "COMPETENCIA", F.lit(True).alias("found"))
    rows = with_facility_month(recovered).join(alarmed, ["CNES", "COMPETENCIA"], "left")
    rows = rows.withColumn("anomaly", F.coalesce("found", F.lit(False)))

    def one_of(column: str, words) -> Column:
        return F.coalesce(F.col(column).isin(*words), F.lit(False))

    actions = F.col("recomendacoes_prioritarias")
    complete = F.coalesce((F.size(actions) == ACTIONS) & ~F.exists(actions, _blank), F.lit(False))
    broken = {
        "analysis": _blank(F.col("analise_situacional")),
        "actions": ~complete,
        "level": ~one_of("nivel_alerta", P.ALERT_LEVELS),
        "strategy": ~one_of("estrategia_logistica", P.STRATEGIES),
        "understated": F.col("anomaly") & ~one_of("nivel_alerta", ALARMED_LEVELS),
    }
    read = F.col("outcome") != "raw"
    codes = [F.when(F.col("outcome") != "direct", "format"), *(F.when(read & test, code) for code, test in broken.items())]
    violations = F.array_compact(F.array(*codes))
    return rows.select("id", "outcome", "anomaly", violations.alias("violations")).withColumn("accepted", F.size("violations") == 0)


def write_reviewed(recovered: DataFrame, checked: DataFrame, out_dir: str) -> None:
    """Accepted assessments and, apart from them, the others with their violations,
    both as JSON lines under ``out_dir``."""
    verdicts = recovered.join(checked.select("id", "violations", "accepted"), "id")
    write_json_records(verdicts.filter("accepted").drop("accepted", "violations"), os.path.join(out_dir, "accepted"))
    write_json_records(verdicts.filter("NOT accepted").drop("accepted"), os.path.join(out_dir, "quarantine"))


def assessment_rule_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reply against the rules of its prompt. Accepted and broken ones are
    written apart."""
    recovered = recovered_assessments(read_table(spark, base_dir, "model_outputs"))
    checked = stored(assessment_rule_check(recovered, with_lookback(Build(spark, base_dir).monitoring_table)), "rule-check")
    write_reviewed(recovered, checked, scratch_dir(spark, "reviewed"))
    return checked


def alert_vs_pressure(recovered: DataFrame, lookback: DataFrame) -> DataFrame:
    """The alert levels of readable replies per bed-pressure status of their
    facility-month, and how many of those months are abrupt drops.

    Replies without a monitored facility-month have the status null. ``share`` is
    the part of a status's replies with this level."""
    measured = lookback.select("CNES", "COMPETENCIA", "STATUS_PRESSAO", "is_drop")
    replies = with_facility_month(recovered.filter("outcome != 'raw'")).join(measured, ["CNES", "COMPETENCIA"], "left")
    counts = replies.groupBy("STATUS_PRESSAO", alert_class(F.col("nivel_alerta")).alias("alert_class")).agg(
        F.count(F.lit(1)).alias("assessments"), F.count_if("is_drop").alias("drops")
    )
    totals = counts.groupBy(F.col("STATUS_PRESSAO").alias("of")).agg(F.sum("assessments").alias("total"))
    return counts.join(totals, F.col("STATUS_PRESSAO").eqNullSafe(F.col("of"))).select(
        "STATUS_PRESSAO", "alert_class", "assessments", (F.col("assessments") / F.col("total")).alias("share"), "drops"
    )


def alert_vs_pressure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's alert levels against the measured bed pressure."""
    recovered = recovered_assessments(read_table(spark, base_dir, "model_outputs"))
    return alert_vs_pressure(recovered, with_lookback(Build(spark, base_dir).monitoring_table))
