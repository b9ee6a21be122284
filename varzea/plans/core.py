"""Jobs of the silver and gold layers over a data set folder.

Each ``*_job(spark, base_dir)`` returns the lazy result of one job; the
``*_SQL`` constants restate the same result in SQL over the raw tables, for
the tests. :func:`write_layers` runs the whole bronze-to-gold chain and stores
every layer with its quality-gate counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.plans import cleaning as C
from varzea.plans import monitoring as M
from varzea.plans.build import Build
from varzea.plans.sqlkit import with_gold, with_silver
from varzea.sources.files import path_exists, write_table
from varzea.sources.tables import table_path

# ---------------------------------------------------------------- silver


def municipality_dim_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality dimension (every state)."""
    return Build(spark, base_dir).municipality_dim


MUNICIPALITY_DIM_SQL = with_silver(" SELECT CODUFMUN, NO_MUNICIPIO, CODUF FROM mun")


def facility_dim_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility dimension of the monitored state."""
    return Build(spark, base_dir).facility_dim


FACILITY_DIM_SQL = with_silver(
    " SELECT CNES, CODUFMUN, TP_UNID, TPGESTAO, COD_CEP, LATITUDE, LONGITUDE, NO_ESTABELECIMENTO,"
    " QT_EXIST, QT_SUS, IS_UBS_FLUVIAL, CAPACIDADE_REAL_SUS FROM fdim"
)


def facility_bed_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing and public beds per facility id, with the bed-row count."""
    return C.bed_totals(Build(spark, base_dir).raw.facility_beds)


FACILITY_BED_TOTALS_SQL = with_silver(" SELECT CNES, QT_EXIST, QT_SUS, n_rows FROM beds")


def diagnosis_dictionary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis code to name, first line winning."""
    return Build(spark, base_dir).diagnosis_dictionary


DIAGNOSIS_DICTIONARY_SQL = with_silver(" SELECT DIAG_PRINC, DESC_DIAG FROM diag")


def procedure_dictionary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker procedure code to name, last line winning."""
    return Build(spark, base_dir).procedure_dictionary


PROCEDURE_DICTIONARY_SQL = with_silver(" SELECT PROC_ID, NO_PROCEDIMENTO FROM proc")


def admissions_fact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned admissions of state residents."""
    return Build(spark, base_dir).admissions_fact


ADMISSIONS_FACT_SQL = with_silver(
    " SELECT N_AIH, CNES, MUNIC_RES, DIAG_PRINC, DESC_DIAG, DT_INTER, DT_SAIDA, ESTACAO_AMAZONICA,"
    " TEMPO_PERMANENCIA, ANO_CMPT, MES_CMPT FROM adm"
)


def production_fact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned marker-procedure production."""
    return Build(spark, base_dir).production_fact


PRODUCTION_FACT_SQL = with_silver(
    " SELECT CNES, UFMUN, COMPETENCIA, ESTACAO_AMAZONICA, PROC_ID, NO_PROCEDIMENTO, CIDPRI, QT_APROV,"
    " VL_APROV FROM prod"
)

# ---------------------------------------------------------------- gold


def facility_monthly_admissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission aggregates per facility and admission month."""
    return Build(spark, base_dir).facility_monthly_admissions


FACILITY_MONTHLY_ADMISSIONS_SQL = with_gold(
    " SELECT CNES, COMPETENCIA, ESTACAO_AMAZONICA, TOTAL_INTERNACOES, INTERNACOES_HIDRICAS,"
    " PERMANENCIA_MEDIA, DIAGNOSTICO_PREDOMINANTE, DOENCA_HIDRICA_PREDOMINANTE, SINAIS_FRACOS FROM adm_m"
)


def facility_monthly_production_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker production aggregates per facility and service month."""
    return Build(spark, base_dir).facility_monthly_production


FACILITY_MONTHLY_PRODUCTION_SQL = with_gold(
    " SELECT CNES, COMPETENCIA, ESTACAO_AMAZONICA, TOTAL_PRODUCAO_AP, PROCEDIMENTO_AP_PREDOMINANTE, n_rows"
    " FROM prod_m"
)


def monitoring_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The facility x month monitoring table."""
    return Build(spark, base_dir).monitoring_table


MONITORING_TABLE_SQL = with_gold(" SELECT * FROM gold")


def critical_pressure_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility-months under critical bed pressure (occupancy above 1.5)."""
    return critical_pressure_months(Build(spark, base_dir).monitoring_table)


def critical_pressure_months(monitoring: DataFrame) -> DataFrame:
    return monitoring.filter(F.col("STATUS_PRESSAO") == P.CRITICAL).select(
        "CNES",
        "NO_ESTABELECIMENTO",
        "NO_MUNICIPIO",
        "COMPETENCIA",
        "ESTACAO_AMAZONICA",
        "TOTAL_INTERNACOES",
        "CAPACIDADE_REAL_SUS",
        "TAXA_OCUPACAO_ESTIMADA",
    )


CRITICAL_PRESSURE_MONTHS_SQL = with_gold(
    " SELECT CNES, NO_ESTABELECIMENTO, NO_MUNICIPIO, COMPETENCIA, ESTACAO_AMAZONICA, TOTAL_INTERNACOES,"
    " CAPACIDADE_REAL_SUS, TAXA_OCUPACAO_ESTIMADA FROM gold WHERE STATUS_PRESSAO = 'Critical'"
)

# ---------------------------------------------------------------- the whole chain


def quality_gates(build: Build) -> DataFrame:
    """Rows removed by each cleaning rule, per stage, in rule order."""
    gold_inputs = (
        build.facility_monthly_admissions,
        build.facility_monthly_production,
        build.facility_dim,
        build.municipality_dim,
    )
    return (
        C.municipality_gate(build.raw.municipalities)
        .unionByName(C.admissions_gate(build.raw.admissions, build.profile))
        .unionByName(
            C.production_gate(build.raw.outpatient_production, build.procedure_dictionary, build.profile)
        )
        .unionByName(M.monitoring_gate(*gold_inputs))
    )


def write_layers(spark: SparkSession, base_dir: str, out_dir: str, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Build and store the silver and gold layers under ``out_dir``.

    Raises when no facility names were supplied (the monitoring table keeps
    only named facilities). Returns the quality-gate counts of the run.
    """
    build = Build(spark, base_dir, profile)
    if not path_exists(spark, table_path(base_dir, "facility_names")) or build.raw.facility_names.isEmpty():
        raise FileNotFoundError("facility names were not supplied: the monitoring table needs them")
    layers = {
        "municipality_dim": build.municipality_dim,
        "facility_dim": build.facility_dim,
        "admissions_fact": build.admissions_fact,
        "production_fact": build.production_fact,
    }
    for name, df in layers.items():
        write_table(df, os.path.join(out_dir, name))
    stored = {n: spark.read.parquet(os.path.join(out_dir, n)) for n in layers}
    gold = M.monitoring_table(
        M.facility_monthly_admissions(stored["admissions_fact"], profile),
        M.facility_monthly_production(stored["production_fact"], profile),
        stored["facility_dim"],
        stored["municipality_dim"],
        profile,
    )
    write_table(gold, os.path.join(out_dir, "monitoring_table"))
    gates = quality_gates(build)
    write_table(gates, os.path.join(out_dir, "quality_gates"))
    return spark.read.parquet(os.path.join(out_dir, "quality_gates"))
