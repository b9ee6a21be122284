"""Prompt records in, structured assessments out, and the dashboard feed.

Prompt records are read from JSON lines with a declared schema; a trial run
takes the first prompts in facility and month order; inference replies are
recovered into four assessment fields, flattened into dashboard rows and
summarised per outcome. Everything is keyed by the prompt id, so each step is
one aggregation or join on that key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea.operators.inference import generate_batch, non_empty_prompts
from varzea.operators.replies import (
    alert_class,
    month_label,
    recover_json,
    strategy_class,
    unit_kind,
)
from varzea.sources.files import PROMPT_RECORD_SCHEMA, read_json_lines, write_json_records
from varzea.sources.tables import read_table

# ---------------------------------------------------------------- prompt records


def prompt_record_view(records: DataFrame) -> DataFrame:
    """Flat view of prompt records with the defaults for missing metadata:
    municipality ``Unknown``, month and season ``N/A``."""
    return records.select(
        "id",
        F.col("meta.cnes").alias("cnes"),
        F.coalesce(F.col("meta.municipality"), F.lit("Unknown")).alias("municipality"),
        F.coalesce(F.col("meta.competence"), F.lit("N/A")).alias("competence"),
        F.coalesce(F.col("meta.season"), F.lit("N/A")).alias("season"),
        F.col("meta.is_fluvial").alias("is_fluvial"),
        (F.col("prompt").isNotNull() & (F.col("prompt") != "")).alias("has_prompt"),
        F.col("config.model").alias("model"),
        F.col("config.temperature").alias("temperature"),
        F.col("config.max_output_tokens").alias("max_output_tokens"),
    )


def read_prompt_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Prompt records from JSON lines at ``path`` (declared schema), as
    ``(flat view, malformed lines)``."""
    records, malformed = read_json_lines(spark, path, PROMPT_RECORD_SCHEMA)
    return prompt_record_view(records), malformed


def first_prompts(prompts: DataFrame, n: int | None = 50) -> DataFrame:
    """The first ``n`` non-empty prompts by facility, month and id (nulls last),
    numbered from 1; ``n`` null or 0 keeps all.

    Prompts are numbered within their facility, after those of all facilities
    before it. Only the counts, one row per facility, are summed in one place."""
    facility = F.col("meta.cnes")
    cand = non_empty_prompts(prompts).select("id", "meta", "prompt", facility.alias("_facility"))
    before = Window.orderBy(F.col("_counted").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    counts = cand.groupBy(F.col("_facility").alias("_counted")).agg(F.count("*").alias("_size"))
    offsets = counts.select("_counted", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    if n:
        # Facilities that start after the last position hold none of the first n.
        offsets = offsets.filter(F.col("_offset") < n)
    own = Window.partitionBy("_facility").orderBy(F.col("meta.competence").asc_nulls_last(), F.col("id").asc_nulls_last())
    numbered = cand.join(offsets, F.col("_facility").eqNullSafe(F.col("_counted"))).select(
        (F.col("_offset") + F.row_number().over(own)).cast("int").alias("position"), "id", "meta", "prompt"
    )
    return numbered.filter(F.col("position") <= n) if n else numbered


# ---------------------------------------------------------------- replies


def latest_replies(outputs: DataFrame) -> DataFrame:
    """For each id, its reply of largest attempt among attempts with text."""
    ok = outputs.filter(F.col("response_text").isNotNull())
    return ok.groupBy("id").agg(
        F.max_by(F.struct("meta", "response_text", "attempt"), "attempt").alias("r")
    ).select("id", "r.meta", "r.response_text", "r.attempt")


def recovered_assessments(outputs: DataFrame) -> DataFrame:
    """Structured assessments: one row per id with a reply, with the recovery
    outcome and the four fields, or the untouched reply when kept raw."""
    r = latest_replies(outputs).withColumn("_rec", recover_json("response_text"))
    raw = F.col("_rec.outcome") == "raw"
    return r.select(
        "id",
        "meta",
        F.col("_rec.outcome").alias("outcome"),
        F.col("_rec.analise_situacional").alias("analise_situacional"),
        F.col("_rec.recomendacoes_prioritarias").alias("recomendacoes_prioritarias"),
        F.col("_rec.nivel_alerta").alias("nivel_alerta"),
        F.col("_rec.estrategia_logistica").alias("estrategia_logistica"),
        F.when(raw, F.col("response_text")).alias("response_raw"),
    )


def assessment_records(recovered: DataFrame) -> DataFrame:
    """Export shape: ``id``, ``meta`` and either ``response`` or ``response_raw``."""
    response = F.when(
        F.col("outcome") != "raw",
        F.struct(*[F.col(c) for c in (
            "analise_situacional", "recomendacoes_prioritarias", "nivel_alerta", "estrategia_logistica"
        )]),
    )
    return recovered.select("id", "meta", response.alias("response"), "response_raw")


def write_assessments(recovered: DataFrame, path: str) -> None:
    """UTF-8 JSON lines with accents as they are; null fields are omitted, so
    a record never holds both a parsed response and a raw reply."""
    write_json_records(assessment_records(recovered), path)


def alert_feed(recovered: DataFrame) -> DataFrame:
    """One dashboard row per assessment, raw ones included."""
    return recovered.select(
        "id",
        F.col("meta.municipality").alias("municipality"),
        F.col("meta.season").alias("season"),
        month_label(F.col("meta.competence")).alias("month_label"),
        unit_kind(F.col("meta.is_fluvial")).alias("unit_kind"),
        (F.col("outcome") != "raw").alias("parsed"),
        "analise_situacional",
        "nivel_alerta",
        alert_class(F.col("nivel_alerta")).alias("alert_class"),
        "estrategia_logistica",
        strategy_class(F.col("estrategia_logistica")).alias("strategy_class"),
    )


def alert_recommendations(recovered: DataFrame) -> DataFrame:
    """One row per recommendation of each parsed assessment, in order."""
    return recovered.select("id", F.posexplode("recomendacoes_prioritarias").alias("pos", "recommendation")).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "recommendation"
    )


def alert_level_summary(feed: DataFrame) -> DataFrame:
    """Assessments per municipality, alert class and strategy class."""
    return feed.groupBy(
        F.coalesce(F.col("municipality"), F.lit("Unknown")).alias("municipality"), "alert_class", "strategy_class"
    ).agg(F.count(F.lit(1)).alias("assessments"), F.count_if(~F.col("parsed")).alias("raw"))


def assessment_resume(prompts: DataFrame, outputs: DataFrame) -> DataFrame:
    """Prompts still needing a reply after a stopped run: ids with a non-empty
    prompt and no reply text yet (prompts whose every attempt failed are
    listed again), with how many attempts they had."""
    cand = non_empty_prompts(prompts).groupBy("id").agg(
        F.min_by(F.struct("meta", "prompt"), "prompt").alias("r")
    )
    tried = outputs.groupBy("id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("response_text").alias("_answered")
    )
    j = cand.join(tried, "id", "left")
    return j.filter(F.coalesce(F.col("_answered"), F.lit(0)) == 0).select(
        "id", "r.meta", "r.prompt", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts")
    )


def recovery_outcome_summary(prompts: DataFrame, outputs: DataFrame) -> DataFrame:
    """Prompts per inference outcome: direct, braces, raw, failed, pending."""
    ids = non_empty_prompts(prompts).select("id").distinct()
    outcomes = recovered_assessments(outputs).select("id", "outcome")
    tried = outputs.select("id").distinct().withColumn("_tried", F.lit(True))
    j = ids.join(outcomes, "id", "left").join(tried, "id", "left")
    outcome = F.coalesce(
        F.col("outcome"), F.when(F.col("_tried"), F.lit("failed")).otherwise(F.lit("pending"))
    )
    return j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("prompts"))


# ---------------------------------------------------------------- jobs


def first_prompts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 50 prompts of a trial inference run."""
    return first_prompts(read_table(spark, base_dir, "prompt_requests"), 50)


FIRST_PROMPTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY meta.cnes NULLS LAST, meta.competence NULLS LAST, id NULLS LAST) AS INTEGER)
         AS position, id, meta, prompt
FROM prompt_requests WHERE prompt IS NOT NULL AND prompt <> ''
ORDER BY position LIMIT 50"""


def assessment_resume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assessment_resume(read_table(spark, base_dir, "prompt_requests"), read_table(spark, base_dir, "model_outputs"))


def recovered_assessments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recovered_assessments(read_table(spark, base_dir, "model_outputs"))


def alert_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_feed(recovered_assessments(read_table(spark, base_dir, "model_outputs")))


def alert_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_recommendations(recovered_assessments(read_table(spark, base_dir, "model_outputs")))


def alert_level_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_level_summary(alert_feed(recovered_assessments(read_table(spark, base_dir, "model_outputs"))))


def recovery_outcome_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recovery_outcome_summary(
        read_table(spark, base_dir, "prompt_requests"), read_table(spark, base_dir, "model_outputs")
    )



def run_assessments(
    spark: SparkSession,
    prompts_path: str,
    load_generator,
    out_dir: str,
    limit: int | None = None,
    partitions: int | None = None,
    max_new_tokens: int = 1024,
    temperature: float = 0.2,
    top_p: float = 0.95,
) -> DataFrame:
    """Prompts in, structured assessments out.

    Reads prompt records from JSON lines (malformed lines stored apart),
    keeps the first ``limit`` non-empty prompts in facility and month order
    (all when ``limit`` is null or 0), generates replies, stores them, and
    only then recovers the JSON assessments from the stored replies - so no
    later action regenerates a reply. Returns the recovered assessments.
    """
    records, malformed = read_json_lines(spark, prompts_path, PROMPT_RECORD_SCHEMA)
    malformed.write.mode("overwrite").json(os.path.join(out_dir, "malformed_prompts"))
    chosen = first_prompts(records, limit) if limit else non_empty_prompts(records).select("id", "meta", "prompt")
    replies = generate_batch(
        chosen, load_generator, max_new_tokens, temperature, top_p, partitions=partitions
    ).withColumn("attempt", F.lit(1))
    replies.write.mode("overwrite").parquet(os.path.join(out_dir, "replies"))
    stored = spark.read.parquet(os.path.join(out_dir, "replies"))
    recovered = recovered_assessments(stored)
    write_assessments(recovered, os.path.join(out_dir, "assessments"))
    return spark.read.json(os.path.join(out_dir, "assessments"))
