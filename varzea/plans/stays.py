"""Hospital stays: real bed occupancy, and patients followed across hospitals.

Occupancy is a sweep: every admission adds a patient to its hospital's running
count, every discharge takes one away. Changes are summed per hospital and day
first, so even the busiest hospital has no more rows to run through than days.

Transfers and readmissions share one sequence of stays per patient, after
records that were sent again have fallen together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea import profile as P
from varzea.functions import compact_date, facility_id, month_key, trimmed
from varzea.plans.build import Build
from varzea.plans.cleaning import admissions_fact
from varzea.plans.sqlkit import DATE8, FID, T, with_silver

# ---------------------------------------------------------------- occupancy


def distinct_rows(df: DataFrame, keep: dict) -> DataFrame:
    """The ``keep`` columns of every distinct row of ``df``. Rows are told apart by
    a checksum of all columns, so the others are not shuffled."""
    whole = F.unhex(F.md5(F.to_json(F.struct(*df.columns))))
    return df.select(*[c.alias(n) for n, c in keep.items()], whole.alias("_row")).distinct().drop("_row")


def patients_by_interval(stays: DataFrame) -> DataFrame:
    """How many patients each hospital holds, from one change to the next.

    ``stays`` has ``CNES``, ``first_day`` and ``end_day``, the day on which the bed
    is free again. Returns ``CNES``, ``first_day``, ``end_day`` and ``patients``
    for the intervals with at least one."""
    change = F.explode(
        F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("n")),
            F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("n")),
        )
    )
    changes = stays.select("CNES", change.alias("c")).groupBy("CNES", F.col("c.day").alias("first_day")).agg(F.sum("c.n").alias("n"))
    by_day = Window.partitionBy("CNES").orderBy("first_day")
    return changes.select(
        "CNES",
        "first_day",
        F.lead("first_day").over(by_day).alias("end_day"),
        F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("patients"),
    ).filter("patients > 0")


def bed_day_occupancy(admissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Bed occupancy per hospital and month, from the days that patients stayed.

    Raw ``admissions`` of patients from anywhere count, if the dates are valid and
    the discharge is later than the admission; equal rows count once. A patient
    fills a bed from the day of admission to the day before discharge.
    ``facilities`` is the facility dimension, whose effective capacity counts."""
    stays = distinct_rows(
        admissions,
        {"CNES": facility_id("CNES"), "first_day": compact_date("DT_INTER"), "end_day": compact_date("DT_SAIDA")},
    ).filter("end_day > first_day")
    known = facilities.select("CNES", F.col("CAPACIDADE_REAL_SUS").alias("capacity"))
    held = patients_by_interval(stays.join(known, "CNES", "left_semi"))
    # An interval is cut at the turn of each month.
    months = F.sequence(F.trunc("first_day", "month"), F.trunc(F.date_sub("end_day", 1), "month"), F.expr("interval 1 month"))
    parts = held.select("*", F.explode(months).alias("month")).select(
        "CNES",
        "month",
        "patients",
        F.datediff(F.least("end_day", F.add_months("month", 1)), F.greatest("first_day", "month")).alias("days"),
    )
    over = F.when(F.col("patients") > F.col("capacity"), F.col("days")).otherwise(0)
    monthly = parts.join(known, "CNES").groupBy("CNES", "month", "capacity").agg(
        F.sum(F.col("patients") * F.col("days")).alias("patient_days"),
        F.max("patients").alias("peak_patients"),
        F.sum(over).cast("int").alias("days_over"),
    )
    capacity_days = F.col("capacity") * F.dayofmonth(F.last_day("month"))
    return monthly.select(
        "CNES",
        month_key("month").alias("COMPETENCIA"),
        "patient_days",
        capacity_days.alias("capacity_days"),
        F.when(capacity_days != 0, F.col("patient_days") / F.nullif(capacity_days, F.lit(0.0))).alias("occupancy"),
        "peak_patients",
        "days_over",
    )


def bed_day_occupancy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real bed occupancy per hospital and month."""
    b = Build(spark, base_dir)
    return bed_day_occupancy(b.raw.admissions, b.facility_dim)


BED_DAY_OCCUPANCY_SQL = with_silver(
    f""", once AS (SELECT DISTINCT * FROM admissions),
stay AS (
  SELECT {FID('CNES')} AS CNES, {DATE8('DT_INTER')} AS d1, {DATE8('DT_SAIDA')} AS d2 FROM once
),
days AS (
  SELECT CNES, unnest(generate_series(d1, d2 - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM stay WHERE d2 > d1
),
daily AS (SELECT CNES, day, count(*) AS n FROM days GROUP BY 1, 2)
SELECT d.CNES, strftime(day, '%Y-%m') AS COMPETENCIA, CAST(sum(n) AS BIGINT) AS patient_days,
       any_value(CAPACIDADE_REAL_SUS) * any_value(day(last_day(day))) AS capacity_days,
       sum(n) / nullif(any_value(CAPACIDADE_REAL_SUS) * any_value(day(last_day(day))), 0) AS occupancy,
       max(n) AS peak_patients, CAST(count(*) FILTER (WHERE n > CAPACIDADE_REAL_SUS) AS INTEGER) AS days_over
FROM daily d JOIN fdim f ON f.CNES = d.CNES GROUP BY 1, 2"""
)

# ---------------------------------------------------------------- patients


def patient_stays(admissions: DataFrame, patients: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """The stays of every linked patient, each with the patient's next one.

    Takes raw ``admissions`` and the link from admission number to patient. Rows
    equal in patient, hospital, admission and discharge are one stay, which ended
    in death if one of them says so. Stays follow each other by admission, then
    discharge, then hospital; ``next_CNES`` and ``next_DT_INTER`` are null for the
    last."""
    fact = admissions_fact(admissions, None, profile, keep=("MORTE",))
    ended = fact.filter(F.col("CNES").isNotNull() & (F.col("DT_SAIDA") >= F.col("DT_INTER")))
    linked = ended.join(patients.filter(F.col("CO_PACIENTE").isNotNull()).select("N_AIH", "CO_PACIENTE"), "N_AIH")
    stays = linked.groupBy("CO_PACIENTE", "CNES", "DT_INTER", "DT_SAIDA", "ESTACAO_AMAZONICA").agg(
        F.max(F.coalesce(trimmed("MORTE") == "1", F.lit(False))).alias("died")
    )
    in_order = Window.partitionBy("CO_PACIENTE").orderBy("DT_INTER", "DT_SAIDA", "CNES")
    following = {f"next_{c}": F.lead(c).over(in_order) for c in ("CNES", "DT_INTER", "ESTACAO_AMAZONICA")}
    return stays.withColumns(following)


def days_to_next():
    """Days from discharge to the patient's next admission; null without one."""
    return F.datediff("next_DT_INTER", "DT_SAIDA")


def hospital_transfers(stays: DataFrame, most_days: int = 1) -> DataFrame:
    """Patients moved between each pair of hospitals, by season of the arrival: the
    next stay is elsewhere and begins within ``most_days`` of the discharge."""
    moved = stays.filter((F.col("next_CNES") != F.col("CNES")) & days_to_next().between(0, most_days))
    return moved.groupBy(
        F.col("CNES").alias("from_cnes"), F.col("next_CNES").alias("to_cnes"), F.col("next_ESTACAO_AMAZONICA").alias("ESTACAO_AMAZONICA")
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("CO_PACIENTE").alias("patients"),
        F.count_if(days_to_next() == 0).alias("same_day"),
    )


def hospital_transfers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers per pair of hospitals and season."""
    raw = Build(spark, base_dir).raw
    return hospital_transfers(patient_stays(raw.admissions, raw.admission_patients))


def readmissions(stays: DataFrame, days: int = 30, transfer_days: int = 1) -> DataFrame:
    """Discharges per hospital and season, and how many patients were admitted
    again within ``days``.

    A discharge counts if the patient left alive, if all ``days`` after it are on
    record, and if care did not go on within ``transfer_days``; in that case the
    later stay is judged."""
    latest = stays.agg(F.max("DT_INTER")).scalar()
    discharged = stays.filter(
        ~F.col("died")
        & (F.datediff(latest, F.col("DT_SAIDA")) >= days)
        & F.coalesce(days_to_next() > transfer_days, F.lit(True))
    )
    again = F.coalesce(days_to_next() <= days, F.lit(False))
    return (
        discharged.groupBy("CNES", "ESTACAO_AMAZONICA")
        .agg(
            F.count(F.lit(1)).alias("discharges"),
            F.count_if(again).alias("readmitted"),
            F.count_if(again & (F.col("next_CNES") == F.col("CNES"))).alias("same_hospital"),
        )
        .withColumn("rate", F.col("readmitted") / F.col("discharges"))
    )


def readmissions_30_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readmissions within 30 days per hospital and season."""
    raw = Build(spark, base_dir).raw
    return readmissions(patient_stays(raw.admissions, raw.admission_patients))


STAYS_SQL = f""", morte AS (
  SELECT DISTINCT N_AIH, {FID('CNES')} AS CNES, {DATE8('DT_INTER')} AS DT_INTER, {DATE8('DT_SAIDA')} AS DT_SAIDA
  FROM admissions WHERE {T('MORTE')} = '1' AND starts_with({T('MUNIC_RES')}, '13')
),
stays0 AS (
  SELECT p.CO_PACIENTE, a.CNES, a.DT_INTER, a.DT_SAIDA, a.ESTACAO_AMAZONICA, bool_or(m.N_AIH IS NOT NULL) AS died
  FROM adm a JOIN admission_patients p ON p.N_AIH = a.N_AIH
  LEFT JOIN morte m ON m.N_AIH = a.N_AIH AND m.CNES = a.CNES AND m.DT_INTER = a.DT_INTER AND m.DT_SAIDA = a.DT_SAIDA
  WHERE a.CNES IS NOT NULL AND a.DT_SAIDA >= a.DT_INTER AND p.CO_PACIENTE IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
),
stays AS (
  SELECT *, lead(CNES) OVER w AS next_cnes, date_diff('day', DT_SAIDA, lead(DT_INTER) OVER w) AS wait,
         lead(ESTACAO_AMAZONICA) OVER w AS next_season
  FROM stays0 WINDOW w AS (PARTITION BY CO_PACIENTE ORDER BY DT_INTER, DT_SAIDA, CNES)
)"""

HOSPITAL_TRANSFERS_SQL = with_silver(
    STAYS_SQL
    + """ SELECT CNES AS from_cnes, next_cnes AS to_cnes, next_season AS ESTACAO_AMAZONICA, count(*) AS transfers,
       count(DISTINCT CO_PACIENTE) AS patients, count(*) FILTER (WHERE wait = 0) AS same_day
FROM stays WHERE next_cnes <> CNES AND wait IN (0, 1) GROUP BY 1, 2, 3"""
)

READMISSIONS_30_DAYS_SQL = with_silver(
    STAYS_SQL
    + """ SELECT CNES, ESTACAO_AMAZONICA, count(*) AS discharges,
       count(*) FILTER (WHERE wait <= 30) AS readmitted,
       count(*) FILTER (WHERE wait <= 30 AND next_cnes = CNES) AS same_hospital,
       count(*) FILTER (WHERE wait <= 30) / count(*) AS rate
FROM stays
WHERE NOT died AND DT_SAIDA + 30 <= (SELECT max(DT_INTER) FROM stays) AND (wait IS NULL OR wait > 1)
GROUP BY 1, 2"""
)
