"""Gold layer: facility-month aggregates and the monitoring table.

Plan shape: each fact is filtered and labelled map-side (broadcast code
dictionaries), partially aggregated per ``(facility, month, label)``,
shuffled once on those keys, reduced again per ``(facility, month)``, and the
two aggregates meet in a full outer join on the same keys. The facility and
municipality dimensions are joined once, as one combined dimension, after the
facts are aggregated; adaptive execution broadcasts it when its measured size
is small, and sort-merges it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import (
    is_waterborne,
    occupancy_rate,
    pressure_status,
    season_of_key,
    sentinel_priority,
)
from varzea.operators.aggregates import predominant, top_labels
from varzea.operators.conform import fill_defaults, gate, gate_counts, select_available
from varzea.plans.cleaning import with_admission_month

KEYS = ["CNES", "COMPETENCIA"]

MONITORING_COLUMNS = [
    "COMPETENCIA",
    "ESTACAO_AMAZONICA",
    "NO_MUNICIPIO",
    "NO_ESTABELECIMENTO",
    "TOTAL_INTERNACOES",
    "DIAGNOSTICO_PREDOMINANTE",
    "SINAIS_FRACOS",
    "INTERNACOES_HIDRICAS",
    "DOENCA_HIDRICA_PREDOMINANTE",
    "TOTAL_PRODUCAO_AP",
    "PROCEDIMENTO_AP_PREDOMINANTE",
    "STATUS_PRESSAO",
    "IS_UBS_FLUVIAL",
    "CAPACIDADE_REAL_SUS",
    "CNES",
    "PERMANENCIA_MEDIA",
    "CODUFMUN",
    "TP_UNID",
    "TPGESTAO",
    "COD_CEP",
    "QT_EXIST",
    "QT_SUS",
    "TAXA_OCUPACAO_ESTIMADA",
]


def weak_signal(priority, labels, sentinels=P.SENTINELS):
    """Weak-signal text: the first sentinel present (by priority), else the
    second most frequent diagnosis as emerging, else stable."""
    name = F.element_at(F.array(*[F.lit(n) for _p, n in sentinels]), priority)
    emerging = F.try_element_at(labels, F.lit(2))
    return (
        F.when(priority.isNotNull(), F.concat(F.lit(P.SENTINEL_SIGNAL_PREFIX), name))
        .when(emerging.isNotNull(), F.concat(F.lit(P.EMERGING_SIGNAL_PREFIX), emerging))
        .otherwise(F.lit(P.STABLE_SIGNAL))
    )


def facility_monthly_admissions(admissions: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Per facility and admission month: admissions, water-borne admissions,
    mean stay, predominant diagnosis, predominant water-borne disease and the
    weak signal. ``admissions`` is the cleaned fact."""
    a = with_admission_month(admissions).select(
        "CNES",
        "COMPETENCIA",
        "DESC_DIAG",
        is_waterborne("DIAG_PRINC", profile.waterborne_prefixes).alias("_water"),
        sentinel_priority("DIAG_PRINC", profile.sentinels).alias("_prio"),
        "TEMPO_PERMANENCIA",
    )
    per_label = a.groupBy("CNES", "COMPETENCIA", "DESC_DIAG").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_water").alias("_wn"),
        F.sum("TEMPO_PERMANENCIA").alias("_stay"),
        F.min("_prio").alias("_prio"),
    )
    monthly = per_label.groupBy(*KEYS).agg(
        F.sum("_n").alias("TOTAL_INTERNACOES"),
        F.sum("_wn").alias("INTERNACOES_HIDRICAS"),
        F.sum("_stay").alias("_stay"),
        F.min("_prio").alias("_prio"),
        top_labels("_n", "DESC_DIAG").alias("_labels"),
        predominant("_wn", "DESC_DIAG", where=F.col("_wn") > 0).alias("DOENCA_HIDRICA_PREDOMINANTE"),
    )
    return monthly.select(
        *KEYS,
        season_of_key("COMPETENCIA", profile.low_water_months).alias("ESTACAO_AMAZONICA"),
        F.col("TOTAL_INTERNACOES").cast("long").alias("TOTAL_INTERNACOES"),
        F.col("INTERNACOES_HIDRICAS").cast("long").alias("INTERNACOES_HIDRICAS"),
        (F.col("_stay") / F.col("TOTAL_INTERNACOES")).cast("double").alias("PERMANENCIA_MEDIA"),
        F.col("_labels")[0].alias("DIAGNOSTICO_PREDOMINANTE"),
        "DOENCA_HIDRICA_PREDOMINANTE",
        weak_signal(F.col("_prio"), F.col("_labels"), profile.sentinels).alias("SINAIS_FRACOS"),
    )


def facility_monthly_production(production: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Per facility and service month: approved quantity, the procedure done in
    most rows (not the largest quantity) and the row count. ``production`` is
    the cleaned fact."""
    per_label = production.groupBy("CNES", "COMPETENCIA", "NO_PROCEDIMENTO").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("QT_APROV").alias("_q")
    )
    monthly = per_label.groupBy(*KEYS).agg(
        F.sum("_q").alias("TOTAL_PRODUCAO_AP"),
        predominant("_n", "NO_PROCEDIMENTO", where=F.col("NO_PROCEDIMENTO").isNotNull()).alias(
            "PROCEDIMENTO_AP_PREDOMINANTE"
        ),
        F.sum("_n").alias("n_rows"),
    )
    return monthly.select(
        *KEYS,
        season_of_key("COMPETENCIA", profile.low_water_months).alias("ESTACAO_AMAZONICA"),
        F.col("TOTAL_PRODUCAO_AP").cast("double").alias("TOTAL_PRODUCAO_AP"),
        "PROCEDIMENTO_AP_PREDOMINANTE",
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def align_facts(adm_monthly: DataFrame, prod_monthly: DataFrame) -> DataFrame:
    """Full outer join of the two facility-month aggregates, so a month with
    only one kind of activity survives; the missing side gets zero counts, a
    stable signal and null labels."""
    a = adm_monthly.drop("ESTACAO_AMAZONICA")
    p = prod_monthly.drop("ESTACAO_AMAZONICA", "n_rows")
    rows = a.join(p, KEYS, "full_outer")
    return fill_defaults(
        rows, {"TOTAL_INTERNACOES": 0, "INTERNACOES_HIDRICAS": 0, "TOTAL_PRODUCAO_AP": 0.0, "SINAIS_FRACOS": P.STABLE_SIGNAL}
    )


def named_facilities(facilities: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Facility dimension with its municipality name (left join on the
    facility's municipality code)."""
    return facilities.join(
        municipalities.select("CODUFMUN", "NO_MUNICIPIO"), "CODUFMUN", "left"
    )


def _monitoring_rules():
    return [
        ("no_municipality_name", F.col("NO_MUNICIPIO").isNotNull()),
        ("no_facility_name", F.col("NO_ESTABELECIMENTO").isNotNull()),
    ]


def _combined(adm_monthly, prod_monthly, facilities, municipalities) -> DataFrame:
    rows = align_facts(adm_monthly, prod_monthly)
    return rows.join(named_facilities(facilities, municipalities), "CNES", "left")


def monitoring_table(
    adm_monthly: DataFrame,
    prod_monthly: DataFrame,
    facilities: DataFrame,
    municipalities: DataFrame,
    profile: P.Profile = P.DEFAULT,
) -> DataFrame:
    """The facility x month monitoring table (23 columns, key CNES, COMPETENCIA).

    Facility-months whose facility has no municipality name or no trade name
    are dropped - this also drops facilities outside the state or the
    registry (see :func:`monitoring_gate`). Occupancy is admissions per
    effective public bed; the pressure status follows it.
    """
    t = gate(_combined(adm_monthly, prod_monthly, facilities, municipalities), _monitoring_rules())
    rate = occupancy_rate("TOTAL_INTERNACOES", "CAPACIDADE_REAL_SUS")
    t = t.withColumn("TAXA_OCUPACAO_ESTIMADA", rate).withColumns(
        {
            "STATUS_PRESSAO": pressure_status(
                "TAXA_OCUPACAO_ESTIMADA", "TOTAL_PRODUCAO_AP", profile.critical_rate, profile.high_rate
            ),
            "ESTACAO_AMAZONICA": season_of_key("COMPETENCIA", profile.low_water_months),
        }
    )
    return select_available(t, MONITORING_COLUMNS)


def monitoring_gate(adm_monthly, prod_monthly, facilities, municipalities) -> DataFrame:
    """Facility-months dropped for a missing municipality or facility name."""
    return gate_counts(
        _combined(adm_monthly, prod_monthly, facilities, municipalities), "monitoring", _monitoring_rules()
    )
