"""Silver layer: dimensions, code dictionaries and the two cleaned facts.

Each builder takes raw DataFrames (all columns text) and returns a lazy
DataFrame; the ``*_gate`` companions return what each cleaning rule removed,
computed in one aggregation pass over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import (
    blank_to_null,
    code_upper,
    compact_date,
    effective_capacity,
    facility_id,
    is_mobile_unit,
    length_of_stay,
    month_key,
    month_key_from_compact,
    parent_code,
    season_of_key,
    season_of_month,
    to_number,
    trimmed,
)
from varzea.operators.conform import conform_columns, gate, gate_counts
from varzea.sources.files import decode_lines, fixed_width_fields

# ---------------------------------------------------------------- municipalities


def _municipality_clean(raw: DataFrame) -> DataFrame:
    return raw.select(
        blank_to_null("CO_MUNICIP").alias("CODUFMUN"),
        blank_to_null("DS_NOME").alias("NO_MUNICIPIO"),
    )


def _municipality_rules():
    return [
        (
            "missing_code_or_name",
            F.col("CODUFMUN").isNotNull() & F.col("NO_MUNICIPIO").isNotNull(),
        )
    ]


def municipality_dim(raw: DataFrame) -> DataFrame:
    """Municipality dimension: trimmed code and name (accents kept), state code.

    Rows missing a code or a name are dropped (see :func:`municipality_gate`).
    """
    m = gate(_municipality_clean(raw), _municipality_rules())
    return m.select("CODUFMUN", "NO_MUNICIPIO", parent_code("CODUFMUN").alias("CODUF"))


def municipality_gate(raw: DataFrame) -> DataFrame:
    return gate_counts(_municipality_clean(raw), "municipality", _municipality_rules())


# ---------------------------------------------------------------- facilities

FACILITY_COLUMNS = ("CODUFMUN", "TP_UNID", "TPGESTAO", "COD_CEP", "LATITUDE", "LONGITUDE")


def bed_totals(beds: DataFrame) -> DataFrame:
    """Existing and public beds summed per facility id, with the bed-row count.

    Counts are text: blank, null or unreadable values count 0, '12.0' counts 12.
    """
    return (
        beds.select(
            facility_id("CNES").alias("CNES"),
            to_number("QT_EXIST").alias("QT_EXIST"),
            to_number("QT_SUS").alias("QT_SUS"),
        )
        .groupBy("CNES")
        .agg(
            F.sum("QT_EXIST").alias("QT_EXIST"),
            F.sum("QT_SUS").alias("QT_SUS"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def facility_names(names: DataFrame) -> DataFrame:
    """One trade name per facility id: the smallest non-null trimmed name."""
    return (
        names.select(facility_id("CNES").alias("CNES"), trimmed("FANTASIA").alias("NO_ESTABELECIMENTO"))
        .groupBy("CNES")
        .agg(F.min("NO_ESTABELECIMENTO").alias("NO_ESTABELECIMENTO"))
    )


def facility_dim(
    facilities: DataFrame,
    beds: DataFrame,
    names: DataFrame | None,
    profile: P.Profile = P.DEFAULT,
) -> DataFrame:
    """Facility dimension of the monitored state.

    Territory filter on the facility's own municipality, one row per id
    (repeated registry rows collapse to the smallest set of values), names,
    bed totals (0 without beds), boat-clinic flag and effective public capacity.
    Without a names table the name column is null throughout.
    """
    f = facilities.select(
        facility_id("CNES").alias("CNES"), *[trimmed(c).alias(c) for c in FACILITY_COLUMNS]
    ).filter(F.col("CODUFMUN").startswith(profile.state_prefix))
    # Deterministic choice among repeated registry rows: smallest values, nulls last.
    order = F.array(*[F.coalesce(F.col(c), F.lit("\uffff")) for c in FACILITY_COLUMNS])
    f = f.groupBy("CNES").agg(F.min_by(F.struct(*FACILITY_COLUMNS), order).alias("r")).select("CNES", "r.*")
    totals = bed_totals(beds).drop("n_rows")
    out = f.join(totals, "CNES", "left")
    if names is not None:
        out = out.join(facility_names(names), "CNES", "left")
    else:
        out = out.withColumn("NO_ESTABELECIMENTO", F.lit(None).cast("string"))
    exist = F.coalesce(F.col("QT_EXIST"), F.lit(0.0))
    sus = F.coalesce(F.col("QT_SUS"), F.lit(0.0))
    return out.select(
        "CNES",
        *FACILITY_COLUMNS,
        "NO_ESTABELECIMENTO",
        exist.alias("QT_EXIST"),
        sus.alias("QT_SUS"),
        is_mobile_unit("TP_UNID", profile.mobile_unit_types).alias("IS_UBS_FLUVIAL"),
        effective_capacity("TPGESTAO", exist, sus, profile.full_capacity_management).alias(
            "CAPACIDADE_REAL_SUS"
        ),
    )


# ---------------------------------------------------------------- dictionaries


def diagnosis_dictionary(lines: DataFrame) -> DataFrame:
    """Fixed-width ICD-10 dictionary (ISO-8859-1 lines ``(line_no, line)``):
    code in characters 1-4 (upper-cased), name in 5-104; first line wins."""
    d = fixed_width_fields(
        decode_lines(lines.select("line_no", "line")), {"DIAG_PRINC": (0, 4), "DESC_DIAG": (4, 104)}
    ).withColumn("DIAG_PRINC", F.upper("DIAG_PRINC"))
    return (
        d.filter(F.col("DIAG_PRINC") != "")
        .groupBy("DIAG_PRINC")
        .agg(F.min_by("DESC_DIAG", "line_no").alias("DESC_DIAG"))
    )


def procedure_dictionary(lines: DataFrame, markers=P.MARKER_PROCEDURES) -> DataFrame:
    """Fixed-width procedure dictionary: code in characters 1-10, name in
    11-260, limited to ``markers``; the last line of a code wins (a later line
    revises an earlier one)."""
    d = fixed_width_fields(
        decode_lines(lines.select("line_no", "line")), {"PROC_ID": (0, 10), "NO_PROCEDIMENTO": (10, 260)}
    )
    return (
        d.filter(F.col("PROC_ID").isin(*markers))
        .groupBy("PROC_ID")
        .agg(F.max_by("NO_PROCEDIMENTO", "line_no").alias("NO_PROCEDIMENTO"))
    )


# ---------------------------------------------------------------- admissions


def _admissions_clean(raw: DataFrame, profile: P.Profile, keep=()) -> DataFrame:
    return raw.select(
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
        "N_AIH",
        facility_id("CNES").alias("CNES"),
        "MUNIC_RES",
        code_upper("DIAG_PRINC").alias("DIAG_PRINC"),
        compact_date("DT_INTER").alias("DT_INTER"),
        compact_date("DT_SAIDA").alias("DT_SAIDA"),
        "ANO_CMPT",
        "MES_CMPT",
        F.coalesce(trimmed("MUNIC_RES").startswith(profile.state_prefix), F.lit(False)).alias("_resident"),
    )


def _admissions_rules():
    return [
        ("non_resident", F.col("_resident")),
        ("invalid_admission_date", F.col("DT_INTER").isNotNull()),
    ]


def admissions_fact(
    raw: DataFrame, diagnoses: DataFrame | None, profile: P.Profile = P.DEFAULT, keep=()
) -> DataFrame:
    """Admissions of state residents with a valid admission date, with the
    diagnosis name, river season and length of stay. Repeated rows stay. Raw
    columns named in ``keep`` are carried along after the fact's own columns.

    ``diagnoses`` is the output of :func:`diagnosis_dictionary`: a code list of
    bounded size (the ICD-10 vocabulary), so it is broadcast.
    """
    a = gate(_admissions_clean(raw, profile, keep), _admissions_rules()).drop("_resident")
    if diagnoses is not None:
        a = a.join(F.broadcast(diagnoses), "DIAG_PRINC", "left")
    else:
        a = a.withColumn("DESC_DIAG", F.lit(None).cast("string"))
    return a.select(
        "N_AIH",
        "CNES",
        "MUNIC_RES",
        "DIAG_PRINC",
        F.coalesce(F.col("DESC_DIAG"), F.lit(P.UNKNOWN_DIAGNOSIS)).alias("DESC_DIAG"),
        "DT_INTER",
        "DT_SAIDA",
        season_of_month(F.month("DT_INTER"), profile.low_water_months).alias("ESTACAO_AMAZONICA"),
        length_of_stay("DT_INTER", "DT_SAIDA").alias("TEMPO_PERMANENCIA"),
        "ANO_CMPT",
        "MES_CMPT",
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def admissions_gate(raw: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    return gate_counts(_admissions_clean(raw, profile), "admissions", _admissions_rules())


def with_admission_month(fact: DataFrame) -> DataFrame:
    """Add ``COMPETENCIA``, the admission month ``YYYY-MM``."""
    return fact.withColumn("COMPETENCIA", month_key("DT_INTER"))


# ---------------------------------------------------------------- production


def _production_clean(raw: DataFrame, procedures: DataFrame | None, profile: P.Profile, keep=()) -> DataFrame:
    p = raw.select(
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
        facility_id("CODUNI").alias("CNES"),
        "UFMUN",
        F.coalesce(month_key_from_compact("DT_ATEND"), month_key_from_compact("CMP")).alias("COMPETENCIA"),
        trimmed("PROC_ID").alias("PROC_ID"),
        "CIDPRI",
        to_number("QT_APROV").alias("QT_APROV"),
        "VL_APROV",
    )
    p = p.withColumn("_marker", F.col("PROC_ID").isin(*profile.markers))
    if procedures is None:
        return p.withColumn("NO_PROCEDIMENTO", F.lit(None).cast("string"))
    # The dictionary only names markers: one that it lacks keeps its rows. It
    # has at most len(markers) rows, so it is broadcast.
    return p.join(F.broadcast(procedures), "PROC_ID", "left")


def _production_rules():
    return [
        ("not_marker", F.col("_marker")),
        ("no_service_month", F.col("COMPETENCIA").isNotNull()),
    ]


def production_fact(
    raw: DataFrame, procedures: DataFrame | None, profile: P.Profile = P.DEFAULT, keep=()
) -> DataFrame:
    """Outpatient production of the marker procedures, with service month
    (``DT_ATEND``, else the processing month ``CMP``), season and procedure
    name. No territory filter; repeated rows stay. Column names may carry the
    ``PA_`` prefix of the outpatient extract layout. Raw columns named in
    ``keep`` are carried along after the fact's own columns."""
    raw = conform_columns(raw, strip_prefix="PA_")
    p = raw.filter(trimmed("PROC_ID").isin(*profile.markers))
    p = gate(_production_clean(p, procedures, profile, keep), _production_rules())
    return p.select(
        "CNES",
        "UFMUN",
        "COMPETENCIA",
        season_of_key("COMPETENCIA", profile.low_water_months).alias("ESTACAO_AMAZONICA"),
        "PROC_ID",
        "NO_PROCEDIMENTO",
        "CIDPRI",
        "QT_APROV",
        "VL_APROV",
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def production_gate(raw: DataFrame, procedures: DataFrame | None, profile: P.Profile = P.DEFAULT) -> DataFrame:
    raw = conform_columns(raw, strip_prefix="PA_")
    return gate_counts(_production_clean(raw, procedures, profile), "production", _production_rules())
