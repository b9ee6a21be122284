"""From the files as published to tables.

The municipality list and the code dictionaries come in two ZIP archives; the
facility registry comes as one delimited file or more for each state and month,
whose columns differ from file to file. ``files`` is always a table of whole
files, ``(path, content)``, as :func:`varzea.sources.files.read_files` gives it.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import blank_to_null, facility_id
from varzea.plans.cleaning import diagnosis_dictionary, municipality_dim, procedure_dictionary
from varzea.sources.files import Member, archive_members, delimited_rows, file_lines, missing_members, read_or_materialize, write_table
from varzea.sources.tables import read_table
from varzea.workspace import scratch_dir

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- municipalities and dictionaries

MUNICIPALITIES = Member("base_territorial.zip", "tb_municip.csv")
DIAGNOSES = Member("tabela_unificada.zip", "tb_cid.txt", anywhere=True)
PROCEDURES = Member("tabela_unificada.zip", "tb_procedimento.txt", anywhere=True)
LOOKUP_MEMBERS = [MUNICIPALITIES, DIAGNOSES, PROCEDURES]


def write_lookups(files: DataFrame, out_dir: str, markers=P.MARKER_PROCEDURES) -> DataFrame:
    """Write the municipality dimension and both code dictionaries, taken from the
    published archives, as tables under ``out_dir``.

    Returns the archives and members that are missing; their tables are empty. A
    municipality listed twice keeps its smaller name."""
    spark = files.sparkSession
    stored = os.path.join(out_dir, "members")
    write_table(archive_members(files, LOOKUP_MEMBERS), stored)
    found = spark.read.schema("archive string, member string, path string, content binary").parquet(stored)

    def member(wanted: Member) -> DataFrame:
        return found.filter((F.col("archive") == wanted.archive) & (F.col("member") == wanted.name) & F.col("path").isNotNull())

    listed = delimited_rows(member(MUNICIPALITIES), ["CO_MUNICIP", "DS_NOME"], sep=";", encoding="ISO-8859-1")
    municipalities = municipality_dim(listed).groupBy("CODUFMUN", "CODUF").agg(F.min("NO_MUNICIPIO").alias("NO_MUNICIPIO"))
    write_table(municipalities.select("CODUFMUN", "NO_MUNICIPIO", "CODUF"), os.path.join(out_dir, "municipality_dim"))
    write_table(diagnosis_dictionary(file_lines(member(DIAGNOSES))), os.path.join(out_dir, "diagnosis_dictionary"))
    write_table(procedure_dictionary(file_lines(member(PROCEDURES)), markers), os.path.join(out_dir, "procedure_dictionary"))
    return missing_members(found, LOOKUP_MEMBERS)


def stored_lookups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tables of :func:`write_lookups` as one list: source, code and name."""
    tables = [
        ("municipality", "municipality_dim", "CODUFMUN", "NO_MUNICIPIO"),
        ("diagnosis", "diagnosis_dictionary", "DIAG_PRINC", "DESC_DIAG"),
        ("procedure", "procedure_dictionary", "PROC_ID", "NO_PROCEDIMENTO"),
    ]
    lists = [
        spark.read.parquet(os.path.join(out_dir, table)).select(F.lit(source).alias("source"), F.col(code).alias("code"), F.col(name).alias("name"))
        for source, table, code, name in tables
    ]
    return lists[0].unionByName(lists[1]).unionByName(lists[2])


def lookups_from_archives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and names from the archives of the ``source_files`` table. What is
    missing is logged as a warning."""
    out_dir = scratch_dir(spark, "lookups")
    for gap in write_lookups(read_table(spark, base_dir, "source_files"), out_dir).collect():
        log.warning("%s missing: %s of %s", gap["missing"], gap["member"], gap["archive"])
    return stored_lookups(spark, out_dir)


# ---------------------------------------------------------------- facility registry

REGISTRY_COLUMNS = ["CNES", "CODUFMUN", "TP_UNID", "TPGESTAO", "COD_CEP", "LATITUDE", "LONGITUDE", "FANTASIA"]
REGISTRY_PATH = "(?:^|/)cnes/ST/([^/]+)/([0-9]{4})/([0-9]{2})/[^/]+$"


def registry_extracts(files: DataFrame, state: str = "AM", years=(2025,), months=(12,)) -> DataFrame:
    """Data lines of the registry files of ``state`` in the given years and
    months, with ``extract_month``. None selects every year or month.

    Only a file's path decides whether it is read. Repeated lines stay."""
    chosen = _registry_part(1) == state
    for part, wanted in ((2, years), (3, months)):
        if wanted is not None:
            chosen = chosen & _registry_part(part).isin(*(f"{int(w):02d}" for w in wanted))
    rows = delimited_rows(files.filter(chosen), REGISTRY_COLUMNS)
    return rows.select(_registry_month().alias("extract_month"), *REGISTRY_COLUMNS)


def _registry_part(group: int) -> Column:
    return F.regexp_extract("path", REGISTRY_PATH, group)


def _registry_month() -> Column:
    return F.concat_ws("-", _registry_part(2), _registry_part(3))


def registry_months(files: DataFrame, state: str = "AM") -> DataFrame:
    """The months for which ``state`` has registry files, in ``extract_month``."""
    return files.filter(_registry_part(1) == state).select(_registry_month().alias("extract_month")).distinct()


def stored_registry(files: DataFrame, store_dir: str, state: str = "AM", years=(2025,), months=(12,)) -> DataFrame:
    """:func:`registry_extracts`, combined once and kept under ``store_dir``: the
    same choice is read from there the next time."""

    def label(wanted) -> str:
        return "all" if wanted is None else "_".join(str(int(w)) for w in sorted(wanted)) or "none"

    path = os.path.join(store_dir, f"registry-{state}-{label(years)}-{label(months)}")
    return read_or_materialize(files.sparkSession, path, lambda: registry_extracts(files, state, years, months))


def facility_registry_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitored state's registry of December 2025, from its published files."""
    return stored_registry(read_table(spark, base_dir, "source_files"), scratch_dir(spark, "registry"))


HISTORY_FIELDS = ["CODUFMUN", "TP_UNID", "TPGESTAO"]


def facility_registry_history(extracts: DataFrame, months: DataFrame) -> DataFrame:
    """Versions of every facility: the longest runs of successive extract months
    that list it with the same municipality, type and management.

    ``extracts`` is the output of :func:`registry_extracts` for all ``months`` of a
    state. Months without files don't interrupt a version, months whose files lack
    the facility do. Of several lines in one month the smallest stands. ``cause``
    is ``first``, ``returned`` (after a month without it) or ``changed``."""
    lines = extracts.filter(blank_to_null("CNES").isNotNull())
    lines = lines.select("extract_month", facility_id("CNES").alias("CNES"), *[blank_to_null(c).alias(c) for c in HISTORY_FIELDS])
    # As an array, a missing value sorts behind all others.
    order = F.array(*[F.coalesce(F.col(c), F.lit("\U0010ffff")) for c in HISTORY_FIELDS])
    monthly = lines.groupBy("CNES", "extract_month").agg(F.min_by(F.struct(*HISTORY_FIELDS), order).alias("values"))
    # Numbered without gaps: one row for each month with files.
    months = months.select("extract_month", F.row_number().over(Window.orderBy("extract_month")).alias("at"))
    listed = monthly.join(F.broadcast(months), "extract_month")  # at most the months of the calendar

    by_month = Window.partitionBy("CNES").orderBy("at")
    gap = F.col("at") - F.lag("at").over(by_month)
    changed = ~F.col("values").eqNullSafe(F.lag("values").over(by_month))
    cause = F.when(gap.isNull(), "first").when(gap > 1, "returned").when(changed, "changed")
    marked = listed.select("*", cause.alias("cause"))
    versions = marked.withColumn("version", F.count("cause").over(by_month).cast("int"))
    latest = months.agg(F.max("extract_month")).scalar()
    runs = versions.groupBy("CNES", "version").agg(
        F.first("values").alias("values"),
        F.min("extract_month").alias("first_month"),
        F.max("extract_month").alias("last_month"),
        F.max("cause").alias("cause"),
    )
    return runs.select("CNES", "version", "values.*", "first_month", "last_month", (F.col("last_month") == latest).alias("is_current"), "cause")


def facility_registry_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitored state's registry history, written as a table and read back."""
    work = scratch_dir(spark, "registry-history")
    files = read_table(spark, base_dir, "source_files")
    extracts = stored_registry(files, work, years=None, months=None)
    path = os.path.join(work, "facility_registry_history")
    return read_or_materialize(spark, path, lambda: facility_registry_history(extracts, registry_months(files)))
