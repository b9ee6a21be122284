"""File sources and sinks at the edges of the pipeline.

Delimited text (all columns as text, any encoding), fixed-width dictionaries,
ZIP archive members, JSON-lines prompt records, and the Parquet / JSON writers.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varzea.functions.codes import trimmed

META_TYPE = T.StructType(
    [
        T.StructField("cnes", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("competence", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("is_fluvial", T.BooleanType()),
    ]
)

CONFIG_TYPE = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("max_output_tokens", T.IntegerType()),
    ]
)

PROMPT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("meta", META_TYPE),
        T.StructField("prompt", T.StringType()),
        T.StructField("config", CONFIG_TYPE),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

ROWS_PER_BATCH = 10_000

# Spark names Latin-1 by its canonical charset name; the alias 'latin-1' is
# rejected by the CSV reader.
_ENCODING_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf8": "UTF-8"}


def _encoding(name: str) -> str:
    return _ENCODING_ALIASES.get(name.lower(), name)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Header CSV; every column is text unless ``schema`` pins the types.

    For files of one layout, since columns are aligned by position; files with
    different layouts are read with :func:`delimited_rows`.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", _encoding(encoding))
        .option("inferSchema", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def decode_lines(lines: DataFrame, encoding: str = "ISO-8859-1", line_col: str = "line") -> DataFrame:
    """Binary lines to text in ``encoding``; other columns are kept."""
    return lines.withColumn(line_col, F.decode(F.col(line_col), _encoding(encoding)))


def fixed_width_fields(
    lines: DataFrame, fields: dict[str, tuple[int, int]], line_col: str = "line"
) -> DataFrame:
    """Slice 0-based, end-exclusive ``[start, end)`` fields out of text lines and
    trim them; the line number and other columns are kept."""
    cols = [c for c in lines.columns if c != line_col]
    out = [F.col(c) for c in cols]
    for name, (start, end) in fields.items():
        out.append(trimmed(F.substring(F.col(line_col), start + 1, end - start)).alias(name))
    return lines.select(*out)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files as ``(path, content)``, the input of the readers below."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def file_lines(files: DataFrame) -> DataFrame:
    """Lines of ``files`` as ``(path, line_no, line)``, numbered from 1 in file
    order. ``line`` holds the bytes as they are, without the line end."""
    # Read as ISO-8859-1, every byte is one character, so nothing is lost.
    pieces = F.split(F.decode("content", "ISO-8859-1"), "\r\n|\r|\n")
    ended = F.element_at(pieces, -1) == ""
    lines = F.when(ended, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("path", F.posexplode(lines).alias("at", "text")).select(
        "path", (F.col("at") + 1).cast("long").alias("line_no"), F.encode("text", "ISO-8859-1").alias("line")
    )


def delimited_rows(files: DataFrame, columns: list[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Data lines of delimited ``files`` as ``(path, *columns)``, all text.

    Each file's own header tells where a column stands, so files may differ in
    number and order of columns. A column that a file lacks is null, others are
    left out. Quoted fields may hold separators, line ends and doubled quotes.
    Values stay as written; empty ones are null. Empty lines are no data."""
    wanted = list(columns)
    # A byte-order mark would otherwise stick to the first column's name.
    codec = "utf-8-sig" if encoding.lower() in ("utf-8", "utf8") else encoding

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                text = (content or b"").decode(codec)
                csv.field_size_limit(len(text) + 1)
                lines = csv.reader(io.StringIO(text, newline=""), delimiter=sep)
                header = [name.strip() for name in next(lines, [])]
                places = [header.index(c) if c in header else None for c in wanted]
                rows = (
                    [path, *((line[at] or None) if at is not None and at < len(line) else None for at in places)]
                    for line in lines
                    if line
                )
                while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*chunk)], ["path", *wanted])

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["path", *wanted]])
    return files.select("path", "content").mapInArrow(parsed, schema)


@dataclass(frozen=True)
class Member:
    """A file wanted from a ZIP archive. ``anywhere``: a name that only ends with
    ``name`` will do, so the file may lie in a folder or have a prefix."""

    archive: str
    name: str
    anywhere: bool = False

    def found_in(self, names: list[str]) -> str | None:
        """The member of exactly this name; else the first one that matches
        whatever the case."""
        if self.name in names:
            return self.name
        low = self.name.lower()
        return next((n for n in names if n.lower() == low or self.anywhere and n.lower().endswith(low)), None)


MEMBER_SCHEMA = "archive string, member string, path string, content binary"


def archive_members(files: DataFrame, members: list[Member]) -> DataFrame:
    """The wanted ``members`` of ZIP archives among ``files``, as files again.

    One row per archive and member: ``archive`` and ``member`` as asked for, the
    ``path`` inside the archive and the ``content``, both null if the archive
    lacks the member or can't be read. ZIP files can't be split, so the work
    spreads by archive."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*(c.to_pylist() for c in batch.columns)):
                asked = [m for m in members if m.archive == archive]
                rows = []
                try:
                    with zipfile.ZipFile(io.BytesIO(content or b"")) as opened_archive:
                        names = [m.found_in(opened_archive.namelist()) for m in asked]
                        rows = [(archive, m.name, n, opened_archive.read(n) if n else None) for m, n in zip(asked, names)]
                except zipfile.BadZipFile:
                    rows = [(archive, m.name, None, None) for m in asked]
                types = [pa.string(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["archive", "member", "path", "content"]
                )

    name = F.substring_index("path", "/", -1)
    archives = files.select(name.alias("archive"), "content").filter(name.isin(*{m.archive for m in members}))
    return archives.mapInArrow(opened, MEMBER_SCHEMA)


def missing_members(found: DataFrame, members: list[Member]) -> DataFrame:
    """What :func:`archive_members` did not find, as ``(archive, member,
    missing)``, where ``missing`` is ``archive`` or ``member``."""
    asked = found.sparkSession.createDataFrame([(m.archive, m.name) for m in members], "archive string, member string")
    seen = found.groupBy("archive", "member").agg(F.count("path").alias("n"))
    return (
        asked.join(seen, ["archive", "member"], "left")
        .filter(F.coalesce("n", F.lit(0)) == 0)
        .select("archive", "member", F.when(F.col("n").isNull(), "archive").otherwise("member").alias("missing"))
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType
) -> tuple[DataFrame, DataFrame]:
    """JSON lines with a declared schema. Returns ``(records, malformed)``:
    malformed lines are kept apart as raw text instead of failing the run.

    Lines are read as text and parsed with ``from_json`` in permissive mode,
    so the read splits like any text file and a bad line costs only itself.
    Blank lines are skipped.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    lines = spark.read.text(path).filter(F.btrim(F.col("value")) != "")
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = lines.select(F.from_json(F.col("value"), with_corrupt, opts).alias("_r"), "value")
    bad = F.col("_r").isNull() | F.col(f"_r.{CORRUPT_COLUMN}").isNotNull()
    records = parsed.filter(~bad).select(*[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])
    malformed = parsed.filter(bad).select(F.col("value").alias("line"))
    return records, malformed


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Overwrite one layer table; ``fmt`` is ``parquet`` or ``csv`` (with header)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines, accents written as they are (Spark does not escape
    non-ASCII text). Null fields are omitted, so a record carries either its
    parsed response or its raw reply."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a stored table at ``path`` finished writing (its ``_SUCCESS``
    marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (used to commit a step)."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def read_or_materialize(spark: SparkSession, path: str, build, fmt: str = "parquet", partition_by=None) -> DataFrame:
    """The table stored at ``path`` when a completed copy exists; otherwise
    ``build()`` is written there first (an interrupted or empty copy, which
    has no ``_SUCCESS`` marker, is rebuilt), then read back."""
    if not is_complete(spark, path):
        write_table(build(), path, fmt, partition_by)
    return spark.read.format(fmt).load(path)
