"""Access to the landed raw tables of one data set.

A data set is a folder holding one Parquet table per source, named after it
(``admissions.parquet``, ``outpatient_production.parquet``...). All extract
columns are text as landed; the readers never infer types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = (
    "municipalities",
    "facilities",
    "facility_beds",
    "facility_names",
    "admissions",
    "outpatient_production",
    "diagnosis_codes",
    "procedure_codes",
    "prompt_requests",
    "model_outputs",
    "admission_patients",
    "facility_periods",
    "source_files",
)


def _text(*cols: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])


_META = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("cnes", "municipality", "competence", "season")]
    + [T.StructField("is_fluvial", T.BooleanType())]
)

# Declared layouts of the landed tables: extracts are all text as landed;
# dictionaries are numbered binary lines. Declaring them skips schema
# inference (a footer read per file) and pins the types.
SCHEMAS = {
    "municipalities": _text("CO_MUNICIP", "DS_NOME", "CO_UF", "CO_REGSAUD", "NU_POPULACAO"),
    "facilities": _text("CNES", "CODUFMUN", "TP_UNID", "TPGESTAO", "COD_CEP", "LATITUDE", "LONGITUDE", "COMPETEN"),
    "facility_beds": _text("CNES", "TP_LEITO", "CODLEITO", "QT_EXIST", "QT_CONTR", "QT_SUS", "COMPETEN"),
    "facility_names": _text("CNES", "FANTASIA"),
    "admissions": _text(
        "N_AIH", "IDENT", "CNES", "MUNIC_RES", "MUNIC_MOV", "DIAG_PRINC", "DIAG_SECUN", "DT_INTER", "DT_SAIDA",
        "IDADE", "SEXO", "ESPEC", "VAL_TOT", "MORTE", "ANO_CMPT", "MES_CMPT",
    ),
    "outpatient_production": _text(
        "CODUNI", "GESTAO", "UFMUN", "TPUPS", "DT_ATEND", "CMP", "PROC_ID", "CIDPRI", "CBOPROF", "IDADEPAC",
        "SEXOPAC", "QT_APRES", "QT_APROV", "VL_APROV",
    ),
    "admission_patients": T.StructType([T.StructField("N_AIH", T.StringType()), T.StructField("CO_PACIENTE", T.LongType())]),
    "facility_periods": _text("CNES", "MES_ATIVACAO", "MES_DESATIVACAO"),
    "source_files": T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())]),
    "diagnosis_codes": T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.BinaryType())]),
    "procedure_codes": T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.BinaryType())]),
    "prompt_requests": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("meta", _META),
            T.StructField("prompt", T.StringType()),
            T.StructField(
                "config",
                T.StructType(
                    [
                        T.StructField("model", T.StringType()),
                        T.StructField("temperature", T.DoubleType()),
                        T.StructField("max_output_tokens", T.IntegerType()),
                    ]
                ),
            ),
        ]
    ),
    "model_outputs": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("meta", _META),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("generated_at", T.TimestampNTZType()),
            T.StructField("response_text", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table of the data set in ``base_dir``, read with its
    declared layout when it has one."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


@dataclass
class RawTables:
    """Lazy handles on the raw tables of one data set, each read once."""

    spark: SparkSession
    base_dir: str

    def __post_init__(self):
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.base_dir, name)
            return self._frames[name]
        raise AttributeError(name)


def raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    return RawTables(spark, base_dir)
