"""Streaming versions of the facility-month aggregates, pressure status,
sentinel alerts and reply recovery.

Sources are folders where extract files land (Parquet, all columns text);
dictionaries and dimensions are static DataFrames joined to the stream.
State lives in the query checkpoint (keyed by facility-month or prompt id,
so it is bounded by the size of the monitoring table, not by the raw volume);
no watermark is set, because late records may arrive up to a year after
their month and must still update it. Results are upserted into keyed output
tables (:class:`varzea.streaming.sink.UpsertTable`), which makes replays
after a restart exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varzea import profile as P
from varzea.functions import is_waterborne, occupancy_rate, pressure_status, sentinel_prefix
from varzea.operators.replies import recover_json
from varzea.plans.audits import extract_month
from varzea.plans.cleaning import admissions_fact, production_fact, with_admission_month
from varzea.plans.monitoring import named_facilities
from varzea.sources.files import META_TYPE
from varzea.streaming.sink import UpsertTable
from varzea.workspace import stored

PARTITIONS = "spark.sql.shuffle.partitions"

ADMISSION_COLUMNS = (
    "N_AIH", "IDENT", "CNES", "MUNIC_RES", "MUNIC_MOV", "DIAG_PRINC", "DIAG_SECUN", "DT_INTER", "DT_SAIDA",
    "IDADE", "SEXO", "ESPEC", "VAL_TOT", "MORTE", "ANO_CMPT", "MES_CMPT",
)
PRODUCTION_COLUMNS = (
    "CODUNI", "GESTAO", "UFMUN", "TPUPS", "DT_ATEND", "CMP", "PROC_ID", "CIDPRI", "CBOPROF", "IDADEPAC",
    "SEXOPAC", "QT_APRES", "QT_APROV", "VL_APROV",
)

ADMISSIONS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ADMISSION_COLUMNS])
PRODUCTION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCTION_COLUMNS])
MODEL_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("meta", META_TYPE),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("response_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def read_landing(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream of the Parquet files landing in ``source_dir`` (oldest first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def static(dimension: DataFrame) -> DataFrame:
    """``dimension`` built once for a run; otherwise each micro-batch builds it anew."""
    return stored(dimension, "stream-dimension")


def _run(agg: DataFrame, checkpoint: str, handler, once: bool = True):
    """Starts the stream. Each micro-batch loads and stores every partition of the
    state, however few rows it has, so there is one for each core and no more."""
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    spark = agg.sparkSession
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start()  # keeps the settings of this moment
    finally:
        spark.conf.set(PARTITIONS, usual)
    if once:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- admissions


def admissions_monthly_stream(
    spark: SparkSession,
    source_dir: str,
    diagnoses: DataFrame,
    work_dir: str,
    profile: P.Profile = P.DEFAULT,
    once: bool = True,
    files_per_batch: int = 1,
):
    """Facility-month admission counts, water-borne counts and stay totals,
    kept current as admission extracts land. Returns the output table."""
    out = UpsertTable(os.path.join(work_dir, "table"), ["CNES", "COMPETENCIA"])
    fact = with_admission_month(admissions_fact(read_landing(spark, source_dir, ADMISSIONS_SCHEMA, files_per_batch), static(diagnoses), profile))
    agg = fact.groupBy("CNES", "COMPETENCIA").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES"),
        F.count_if(is_waterborne("DIAG_PRINC", profile.waterborne_prefixes)).alias("INTERNACOES_HIDRICAS"),
        F.sum("TEMPO_PERMANENCIA").alias("_stay"),
    )
    _run(agg, os.path.join(work_dir, "checkpoint"), out.upsert, once)
    return out


def admissions_monthly_result(spark: SparkSession, table: UpsertTable) -> DataFrame:
    t = table.read(spark)
    return t.select(
        "CNES",
        "COMPETENCIA",
        F.col("TOTAL_INTERNACOES").cast("long").alias("TOTAL_INTERNACOES"),
        F.col("INTERNACOES_HIDRICAS").cast("long").alias("INTERNACOES_HIDRICAS"),
        (F.col("_stay") / F.col("TOTAL_INTERNACOES")).cast("double").alias("PERMANENCIA_MEDIA"),
    )


# ---------------------------------------------------------------- production


def production_monthly_stream(
    spark: SparkSession,
    source_dir: str,
    procedures: DataFrame,
    work_dir: str,
    profile: P.Profile = P.DEFAULT,
    once: bool = True,
    files_per_batch: int = 1,
):
    """Facility-month marker production totals and row counts, counted in the
    service month whatever the processing month."""
    out = UpsertTable(os.path.join(work_dir, "table"), ["CNES", "COMPETENCIA"])
    fact = production_fact(read_landing(spark, source_dir, PRODUCTION_SCHEMA, files_per_batch), static(procedures), profile)
    agg = fact.groupBy("CNES", "COMPETENCIA").agg(
        F.sum("QT_APROV").alias("TOTAL_PRODUCAO_AP"), F.count(F.lit(1)).alias("n_rows")
    )
    _run(agg, os.path.join(work_dir, "checkpoint"), out.upsert, once)
    return out


def production_monthly_result(spark: SparkSession, table: UpsertTable) -> DataFrame:
    return table.read(spark).select(
        "CNES", "COMPETENCIA", F.col("TOTAL_PRODUCAO_AP").cast("double"), F.col("n_rows").cast("long")
    )


# ---------------------------------------------------------------- pressure status


def pressure_status_stream(
    spark: SparkSession,
    admissions_dir: str,
    production_dir: str,
    diagnoses: DataFrame,
    procedures: DataFrame,
    facilities: DataFrame,
    municipalities: DataFrame,
    work_dir: str,
    profile: P.Profile = P.DEFAULT,
    once: bool = True,
    files_per_batch: int = 1,
):
    """Bed-pressure status per facility-month from both fact streams.

    The two streams are reduced to one shape and unioned, so one stateful
    aggregation holds both counts; each micro-batch joins the changed keys to
    the static named-facility dimension and upserts their status.
    """
    out = UpsertTable(os.path.join(work_dir, "table"), ["CNES", "COMPETENCIA"])
    adm = with_admission_month(
        admissions_fact(read_landing(spark, admissions_dir, ADMISSIONS_SCHEMA, files_per_batch), static(diagnoses), profile)
    ).select("CNES", "COMPETENCIA", F.lit(1).alias("_adm"), F.lit(0.0).alias("_prod"))
    prod = production_fact(read_landing(spark, production_dir, PRODUCTION_SCHEMA, files_per_batch), static(procedures), profile).select(
        "CNES", "COMPETENCIA", F.lit(0).alias("_adm"), F.col("QT_APROV").alias("_prod")
    )
    agg = adm.unionByName(prod).groupBy("CNES", "COMPETENCIA").agg(
        F.sum("_adm").alias("TOTAL_INTERNACOES"), F.sum("_prod").alias("TOTAL_PRODUCAO_AP")
    )
    named = named_facilities(facilities, municipalities).filter(
        F.col("NO_MUNICIPIO").isNotNull() & F.col("NO_ESTABELECIMENTO").isNotNull()
    )
    dims = static(named.select("CNES", "CAPACIDADE_REAL_SUS"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(dims, "CNES")
        rate = occupancy_rate("TOTAL_INTERNACOES", "CAPACIDADE_REAL_SUS")
        rows = rows.withColumn("TAXA_OCUPACAO_ESTIMADA", rate).withColumn(
            "STATUS_PRESSAO",
            pressure_status("TAXA_OCUPACAO_ESTIMADA", "TOTAL_PRODUCAO_AP", profile.critical_rate, profile.high_rate),
        )
        out.upsert(
            rows.select(
                "CNES",
                "COMPETENCIA",
                F.col("TOTAL_INTERNACOES").cast("long").alias("TOTAL_INTERNACOES"),
                F.col("TOTAL_PRODUCAO_AP").cast("double").alias("TOTAL_PRODUCAO_AP"),
                "TAXA_OCUPACAO_ESTIMADA",
                "STATUS_PRESSAO",
            ),
            batch_id,
        )

    _run(agg, os.path.join(work_dir, "checkpoint"), handle, once)
    return out


# ---------------------------------------------------------------- sentinel alerts


def sentinel_alerts_stream(
    spark: SparkSession,
    source_dir: str,
    diagnoses: DataFrame,
    work_dir: str,
    profile: P.Profile = P.DEFAULT,
    once: bool = True,
    files_per_batch: int = 1,
):
    """Sentinel-disease cases per facility, month and sentinel, with the first
    extract month that carried one; a new key is also appended once to an
    alert log. Returns ``(cases table, alert log)``."""
    table = UpsertTable(os.path.join(work_dir, "table"), ["CNES", "COMPETENCIA", "sentinel"])
    log = UpsertTable(os.path.join(work_dir, "alerts"), ["CNES", "COMPETENCIA", "sentinel"])
    fact = admissions_fact(read_landing(spark, source_dir, ADMISSIONS_SCHEMA, files_per_batch), static(diagnoses), profile).withColumn(
        "_extract", extract_month("ANO_CMPT", "MES_CMPT")
    )
    code = sentinel_prefix("DIAG_PRINC", profile.sentinels)
    agg = (
        with_admission_month(fact)
        .filter(code.isNotNull())
        .groupBy("CNES", "COMPETENCIA", code.alias("sentinel"))
        .agg(F.count(F.lit(1)).alias("cases"), F.min("_extract").alias("first_extract"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Used by two writes: keep the micro-batch in executor memory once.
        batch.persist()
        log.append_new_keys(batch, batch_id, seen=table)
        table.upsert(batch, batch_id)
        batch.unpersist()

    _run(agg, os.path.join(work_dir, "checkpoint"), handle, once)
    return table, log


# ---------------------------------------------------------------- replies


def reply_recovery_stream(spark: SparkSession, source_dir: str, work_dir: str, once: bool = True, files_per_batch: int = 1):
    """Recovered assessments kept current as replies land; a later successful
    attempt replaces an earlier one, whatever their arrival order."""
    out = UpsertTable(os.path.join(work_dir, "table"), ["id"])
    replies = read_landing(spark, source_dir, MODEL_OUTPUT_SCHEMA, files_per_batch).filter(F.col("response_text").isNotNull())
    rec = replies.withColumn("_rec", recover_json("response_text"))
    item = F.struct(
        F.col("attempt"),
        F.col("_rec.outcome").alias("outcome"),
        F.col("_rec.nivel_alerta").alias("nivel_alerta"),
        F.col("_rec.estrategia_logistica").alias("estrategia_logistica"),
        F.when(F.col("_rec.outcome") == "raw", F.col("response_text")).alias("response_raw"),
    )
    agg = rec.groupBy("id").agg(F.max_by(item, "attempt").alias("r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.upsert(batch.select("id", "r.outcome", "r.nivel_alerta", "r.estrategia_logistica", "r.response_raw"),
                   batch_id)

    _run(agg, os.path.join(work_dir, "checkpoint"), handle, once)
    return out

