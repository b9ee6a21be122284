"""Stored raw extracts and an incrementally refreshed monitoring table.

Raw extracts are landed once as Parquet, all columns text, partitioned by
extract month under ``<store>/<source>/state=<prefix>/``. Selection is by
extract month only - never by event month - so a late record stays in the
extract that carried it. A store is complete when its ``_SUCCESS`` marker
exists; a complete store is reused and missing months are added to it, an
interrupted or empty one is rebuilt.

:class:`MonitoringStore` keeps landed facts and versions of the monitoring
table. A refresh lands the cleaned rows of a batch by event month, finds the
facility-months that the batch touches, recomputes exactly those from all
landed rows of their months, and writes a new version: untouched rows as
stored, touched rows recomputed, new months inserted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varzea.functions import month_key_from_compact
from varzea.plans.audits import extract_month
from varzea.plans.build import Build
from varzea.plans.cleaning import admissions_fact, production_fact, with_admission_month
from varzea.plans.monitoring import (
    MONITORING_COLUMNS,
    facility_monthly_admissions,
    facility_monthly_production,
    monitoring_table,
)
from varzea.sources.files import is_complete, list_names, path_exists, write_marker
from varzea.streaming.sink import VersionedTable
from varzea.workspace import in_parts, scratch_dir

SOURCES = {
    "admissions": ("admissions", lambda: extract_month("ANO_CMPT", "MES_CMPT")),
    "production": ("outpatient_production", lambda: month_key_from_compact("CMP")),
}


def default_months(year: int = 2025) -> list[str]:
    return [f"{year}-{m:02d}" for m in range(1, 13)]


def with_extract_month(raw: DataFrame, source: str) -> DataFrame:
    return raw.withColumn("extract_month", SOURCES[source][1]())


def land_extracts(
    spark: SparkSession,
    raw: DataFrame,
    source: str,
    store_dir: str,
    state_prefix: str = "13",
    months: list[str] | None = None,
    raw_state: str = "13",
) -> DataFrame:
    """Land the ``months`` extracts of one source once and return their stored
    rows (with ``extract_month``). Months that the store holds are reused, those
    that it lacks are added; an interrupted store is rebuilt. ``raw`` holds the
    extracts of ``raw_state``, so any other ``state_prefix`` selects no row."""
    path = os.path.join(store_dir, source, f"state={state_prefix}")
    wanted = months or default_months()
    rows = with_extract_month(raw, source).filter(F.lit(state_prefix == raw_state))

    def landed(month: str) -> str:
        return os.path.join(path, "_months", month)

    complete = is_complete(spark, path)
    missing = [m for m in wanted if not complete or not path_exists(spark, landed(m))]
    if missing:
        dealt = in_parts(rows.filter(F.col("extract_month").isin(*missing)))
        writer = dealt.write.mode("overwrite").partitionBy("extract_month")
        writer.option("partitionOverwriteMode", "dynamic" if complete else "static").parquet(path)
        for m in missing:
            write_marker(spark, landed(m))
    return spark.read.schema(rows.schema).parquet(path).filter(F.col("extract_month").isin(*wanted))


def read_extracts(
    spark: SparkSession,
    store_dir: str,
    source: str,
    states: list[str] | None = None,
    months: list[str] | None = None,
) -> DataFrame:
    """Stored extracts of one source for the given states and extract months,
    as one table; the selection prunes partitions, reading no other month."""
    df = spark.read.option("basePath", os.path.join(store_dir, source)).parquet(os.path.join(store_dir, source))
    if states:
        df = df.filter(F.col("state").cast("string").isin(*states))
    if months:
        df = df.filter(F.col("extract_month").cast("string").isin(*months))
    return df


def extract_materialization(
    spark: SparkSession,
    base_dir: str,
    store_dir: str,
    state_prefix: str = "13",
    months: list[str] | None = None,
) -> DataFrame:
    """Raw rows stored per source and extract month."""
    build = Build(spark, base_dir)
    counts = []
    for source, (table, _m) in SOURCES.items():
        stored = land_extracts(spark, getattr(build.raw, table), source, store_dir, state_prefix, months, build.profile.state_prefix)
        counts.append(
            stored.groupBy(F.col("extract_month").cast("string").alias("extract_month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "extract_month", "rows")
        )
    return counts[0].unionByName(counts[1])


def extract_materialization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the 2025 extracts of the monitored state and count what was stored."""
    return extract_materialization(spark, base_dir, scratch_dir(spark, "extract-store"))


REFRESH_COLUMNS = [
    "CNES",
    "COMPETENCIA",
    "ESTACAO_AMAZONICA",
    "TOTAL_INTERNACOES",
    "TOTAL_PRODUCAO_AP",
    "STATUS_PRESSAO",
    "SINAIS_FRACOS",
    "TAXA_OCUPACAO_ESTIMADA",
]


def _contents(rows: DataFrame) -> str:
    """A name for the rows of a table, whatever their order."""
    n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()
    return f"{n}_{total or 0}"


class MonitoringStore:
    """Landed facts plus versions of the monitoring table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, build: Build):
        self.spark = spark
        self.path = path
        self.build = build
        self.table = VersionedTable(os.path.join(path, "monitoring"))

    def _landed(self, source: str) -> str:
        return os.path.join(self.path, "landed", source)

    def _read_landed(self, source: str, schema: StructType, months: list[str]) -> DataFrame:
        """Landed facts of all batches for the given event months."""
        rows = self.spark.read.schema(schema).parquet(self._landed(source))
        return rows.filter(F.col("COMPETENCIA").isin(*months)).select(*schema.names)

    def current(self) -> DataFrame | None:
        version = self.table.latest(self.spark)
        return None if version is None else self.table.read_version(self.spark, version)

    def _contents_of(self, batch_id: int) -> list[str]:
        """Names of what a batch has landed so far, the latest last."""
        noted = os.path.join(self.path, "contents", f"{batch_id:012d}")
        names = list_names(self.spark, noted) if path_exists(self.spark, noted) else []
        return [name.split("-", 1)[1] for name in sorted(names)]

    def _same_batch(self, batch_id: int, contents: str) -> int | None:
        """The batch that ``contents`` belong to: ``batch_id`` itself, or an earlier
        one with the same rows. None if that one was corrected since, so that these
        are a late copy of replaced rows."""
        root = os.path.join(self.path, "contents")
        others = sorted(map(int, list_names(self.spark, root))) if path_exists(self.spark, root) else []
        landed = {b: self._contents_of(b) for b in others}
        if batch_id not in landed:
            for other, past in landed.items():
                if contents in past:
                    return other if past[-1] == contents else None
        if landed.get(batch_id, [None])[-1] != contents:
            write_marker(self.spark, os.path.join(root, f"{batch_id:012d}", f"{len(landed.get(batch_id, [])):06d}-{contents}"))
        return batch_id

    def refresh(self, admissions_batch: DataFrame, production_batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch of raw extracts and return the new table version.

        A batch adds to what other batches landed, also within an extract
        month. The same ``batch_id`` again replaces what it landed before, so
        a rerun changes nothing and a corrected extract takes full effect. A new
        batch with exactly the rows of an earlier one counts as that one again; if
        that one was corrected since, the copy is ignored."""
        b, profile = self.build, self.build.profile
        keys = ["CNES", "COMPETENCIA"]
        facts = {
            "admissions": with_admission_month(admissions_fact(admissions_batch, b.diagnosis_dictionary, profile)),
            "production": production_fact(production_batch, b.procedure_dictionary, profile),
        }
        batch_id = self._same_batch(batch_id, f"{_contents(admissions_batch)}-{_contents(production_batch)}")
        if batch_id is None:
            return self.current()
        # Keys are noted before anything is replaced: a refresh that stops
        # half-way still knows them when it runs again.
        noted = os.path.join(self.path, "touched", f"{batch_id:012d}")
        for source, rows in facts.items():
            landed = os.path.join(self._landed(source), f"batch={batch_id}")
            if path_exists(self.spark, landed):
                replaced = self.spark.read.schema(rows.schema).parquet(landed)
                replaced.select(*keys).distinct().write.mode("append").parquet(noted)
            rows.select(*keys).distinct().write.mode("append").parquet(noted)
            rows.write.mode("overwrite").partitionBy("COMPETENCIA").parquet(landed)
        touched = self.spark.read.parquet(noted).distinct()
        months = [r[0] for r in touched.select("COMPETENCIA").distinct().collect() if r[0] is not None]
        adm, prod = (
            self._read_landed(source, rows.schema, months).join(touched, keys, "left_semi") for source, rows in facts.items()
        )
        recomputed = monitoring_table(
            facility_monthly_admissions(adm, profile),
            facility_monthly_production(prod, profile),
            b.facility_dim,
            b.municipality_dim,
            profile,
        )
        # Touched keys that no longer qualify (no name) must also leave the table.
        previous = self.current()
        merged = recomputed
        if previous is not None:
            merged = previous.join(touched, keys, "left_anti").unionByName(recomputed)
        version = len(self.table.committed(self.spark))
        self.table.commit(merged.select(*MONITORING_COLUMNS), version)
        return self.table.read_version(self.spark, version)


def refresh_result(table: DataFrame) -> DataFrame:
    return table.select(*REFRESH_COLUMNS)

