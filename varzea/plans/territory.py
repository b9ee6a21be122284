"""Care across the territory: which markers open facilities perform, where the
nearest hospital is, and where patients travel for treatment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea import profile as P
from varzea.functions import (
    blank_to_null,
    facility_id,
    is_waterborne,
    month_from_index,
    month_index,
    month_key_from_compact,
    to_number,
    trimmed,
)
from varzea.plans.build import Build
from varzea.plans.cleaning import admissions_fact
from varzea.plans.sqlkit import BLANK_NULL, FID, MONTH6, T, month_index as sql_month_index, with_silver

# ---------------------------------------------------------------- marker coverage


def open_months(facilities: DataFrame, periods: DataFrame, first: Column, last: Column) -> DataFrame:
    """``CNES`` and ``at`` (a month index) for all months from ``first`` to ``last``
    in which a facility was open.

    A facility is open within any of its ``periods``, both ends included; a missing
    end is unbounded. Without periods it is always open."""
    known = periods.select(
        facility_id("CNES").alias("CNES"),
        month_index(month_key_from_compact("MES_ATIVACAO")).alias("since"),
        month_index(month_key_from_compact("MES_DESATIVACAO")).alias("until"),
    )
    within = facilities.select("CNES").join(known, "CNES", "left").select(
        "CNES",
        F.greatest(first, F.coalesce("since", first)).alias("since"),
        F.least(last, F.coalesce("until", last)).alias("until"),
    )
    return within.filter("since <= until").select("CNES", F.explode(F.sequence("since", "until")).alias("at")).distinct()


def marker_coverage(
    facilities: DataFrame, periods: DataFrame, production: DataFrame, raw_production: DataFrame, markers=P.MARKER_PROCEDURES
) -> DataFrame:
    """How many open facilities perform each marker, per municipality and month.

    One row for every marker wherever a municipality has an open facility, zeros
    included. Months run from the first to the last processing month of
    ``raw_production``; ``production`` is the cleaned fact, ``facilities`` the
    facility dimension. ``closed_performing`` counts facilities that perform the
    marker although not open, ``boats_missing`` open boat clinics that don't."""
    months = raw_production.select(month_index(month_key_from_compact("CMP")).alias("m")).agg(
        F.struct(F.min("m").alias("first"), F.max("m").alias("last"))
    )
    span = months.scalar()
    places = facilities.select("CNES", "CODUFMUN", "IS_UBS_FLUVIAL")
    opened = open_months(facilities, periods, span["first"], span["last"]).withColumn("is_open", F.lit(True))
    performed = production.filter("QT_APROV > 0").select("CNES", month_index("COMPETENCIA").alias("at"), "PROC_ID").distinct()

    units = opened.join(places, "CNES").groupBy("CODUFMUN", "at").agg(
        F.count(F.lit(1)).alias("open"), F.count_if("IS_UBS_FLUVIAL").alias("boats")
    )
    is_open = F.coalesce("is_open", F.lit(False))
    activity = performed.join(places, "CNES").join(opened, ["CNES", "at"], "left").groupBy("CODUFMUN", "at", "PROC_ID").agg(
        F.count_if(is_open).alias("performing"),
        F.count_if(is_open & F.col("IS_UBS_FLUVIAL")).alias("boats_performing"),
        F.count_if(~is_open).alias("closed_performing"),
    )
    grid = units.withColumn("PROC_ID", F.explode(F.array(*map(F.lit, markers))))

    def found(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    return grid.join(activity, ["CODUFMUN", "at", "PROC_ID"], "left").select(
        "CODUFMUN",
        month_from_index("at").alias("COMPETENCIA"),
        "PROC_ID",
        "open",
        found("performing").alias("performing"),
        (found("performing") / F.col("open")).alias("coverage"),
        (F.col("boats") - found("boats_performing")).alias("boats_missing"),
        found("closed_performing").alias("closed_performing"),
    )


def marker_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of the ten markers per municipality and month."""
    b = Build(spark, base_dir)
    return marker_coverage(b.facility_dim, b.raw.facility_periods, b.production_fact, b.raw.outpatient_production, b.profile.markers)


MARKER_COVERAGE_SQL = with_silver(
    f""", span AS (
  SELECT min({sql_month_index('m')}) AS a, max({sql_month_index('m')}) AS b
  FROM (SELECT {MONTH6('CMP')} AS m FROM outpatient_production) WHERE m IS NOT NULL
),
months AS (SELECT unnest(range(a, b + 1)) AS i FROM span),
per AS (
  SELECT {FID('CNES')} AS CNES, {MONTH6('MES_ATIVACAO')} AS s, {MONTH6('MES_DESATIVACAO')} AS e FROM facility_periods
),
grid AS (
  SELECT f.CNES, f.CODUFMUN, f.IS_UBS_FLUVIAL, i, printf('%04d-%02d', i // 12, i % 12 + 1) AS COMPETENCIA,
    NOT EXISTS (FROM per WHERE per.CNES = f.CNES)
    OR EXISTS (FROM per WHERE per.CNES = f.CNES AND coalesce({sql_month_index('s')} <= i, true)
               AND coalesce({sql_month_index('e')} >= i, true)) AS is_open
  FROM fdim f, months
),
did AS (SELECT DISTINCT CNES, COMPETENCIA, PROC_ID FROM prod WHERE QT_APROV > 0),
rows AS (
  SELECT g.*, p.PROC_ID, d.CNES IS NOT NULL AS performs FROM grid g CROSS JOIN proc p
  LEFT JOIN did d ON d.CNES = g.CNES AND d.COMPETENCIA = g.COMPETENCIA AND d.PROC_ID = p.PROC_ID
)
SELECT CODUFMUN, COMPETENCIA, PROC_ID, count(*) FILTER (WHERE is_open) AS open,
  count(*) FILTER (WHERE is_open AND performs) AS performing,
  count(*) FILTER (WHERE is_open AND performs) / count(*) FILTER (WHERE is_open) AS coverage,
  count(*) FILTER (WHERE is_open AND IS_UBS_FLUVIAL AND NOT performs) AS boats_missing,
  count(*) FILTER (WHERE NOT is_open AND performs) AS closed_performing
FROM rows GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE is_open) > 0"""
)

# ---------------------------------------------------------------- nearest hospital

EARTH_RADIUS_KM = 6371.0
# Cubes halve in size from level to level: from 4 earth radii to about 200 metres.
LEVELS = range(18)
AXES = ("x", "y", "z")


def coordinate(c: str, limit: float) -> Column:
    """Trimmed text as a number from ``-limit`` to ``limit``, else null."""
    number = to_number(c, default=None)
    return F.when(number.between(-limit, limit), number)


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance on the globe between positions in degrees (haversine formula)."""
    north, east = F.radians(F.col(lat2) - F.col(lat1)), F.radians(F.col(lon2) - F.col(lon1))
    h = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(df: DataFrame) -> DataFrame:
    """Adds the point on the unit sphere. In space there is neither a date line nor
    a pole to search around."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(value: Column, level: Column) -> Column:
    # Shifted so that the largest cube holds the whole sphere.
    return F.floor((value + 1.5) * F.pow(F.lit(2.0), level) / 4)


def _with_cubes(points: DataFrame) -> DataFrame:
    """Every point once per level, with the cube that holds it."""
    leveled = points.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS))))
    return leveled.withColumns({f"cube_{a}": _cube(F.col(a), F.col("level")) for a in AXES})


def nearest_places(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """For every origin (``lat``, ``lon``) the nearest target (``lat``, ``lon``,
    ``name``), as ``nearest`` with its distance ``km``. Equal distances go to the
    smaller name. Exact, without comparing all pairs:

    * One target stands for each cube of each level. The nearest one that stands
      for a cube around the origin is an upper bound of the distance.
    * All targets within that bound lie in at most eight cubes of the level whose
      cubes are twice the bound wide. Only those are compared."""
    keys = ["level", *(f"cube_{a}" for a in AXES)]
    spots = _with_cubes(_on_sphere(targets.groupBy("lat", "lon").agg(F.min("name").alias("name"))))
    origins = _on_sphere(origins.select("lat", "lon").distinct())
    standing = spots.groupBy(*keys).agg(F.min(F.struct(*AXES)).alias("s"))
    chord = F.sqrt(sum((F.col(a) - F.col(f"s.{a}")) ** 2 for a in AXES))
    # The margin is far above rounding errors and far below a millimetre.
    bounded = _with_cubes(origins).join(standing, keys).groupBy("lat", "lon", *AXES).agg((F.min(chord) + 1e-12).alias("reach"))

    level = F.least(F.lit(LEVELS[-1]), F.floor(F.log2(F.lit(2.0) / F.col("reach")))).cast("int")
    search = bounded.withColumn("level", level)
    for a in AXES:
        ends = F.array(*[_cube(F.col(a) + sign * F.col("reach"), F.col("level")) for sign in (-1, 1)])
        search = search.withColumn(f"cube_{a}", F.explode(F.array_distinct(ends)))
    near = spots.select(*keys, F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "name")
    found = search.join(near, keys).withColumn("km", great_circle_km("lat", "lon", "to_lat", "to_lon"))
    return found.groupBy("lat", "lon").agg(F.min(F.struct("km", "name")).alias("b")).select(
        "lat", "lon", F.col("b.name").alias("nearest"), F.col("b.km").alias("km")
    )


def nearest_referral_hospital(facilities: DataFrame) -> DataFrame:
    """For every facility without public beds, the nearest one on land that has
    some. ``facilities`` is the facility dimension. The hospital is null for a
    facility without a position, or if no hospital has one."""
    placed = facilities.withColumns({"lat": coordinate("LATITUDE", 90), "lon": coordinate("LONGITUDE", 180)})
    origins = placed.filter("CAPACIDADE_REAL_SUS = 0")
    hospitals = placed.filter("CAPACIDADE_REAL_SUS > 0 AND NOT IS_UBS_FLUVIAL")
    located = "lat IS NOT NULL AND lon IS NOT NULL"
    nearest = nearest_places(origins.filter(located), hospitals.filter(located).withColumnRenamed("CNES", "name"))
    names = hospitals.select(F.col("CNES").alias("nearest"), F.col("NO_ESTABELECIMENTO").alias("hospital_name"))
    return origins.join(nearest.join(names, "nearest"), ["lat", "lon"], "left").select(
        "CNES", "CODUFMUN", "IS_UBS_FLUVIAL", F.col("nearest").alias("hospital"), "hospital_name", F.col("km").alias("distance_km")
    )


def nearest_referral_hospital_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest referral hospital of every facility without public beds."""
    return nearest_referral_hospital(Build(spark, base_dir).facility_dim)


NEAREST_REFERRAL_HOSPITAL_SQL = with_silver(
    f""", pos0 AS (
  SELECT *, TRY_CAST({T('LATITUDE')} AS DOUBLE) AS la, TRY_CAST({T('LONGITUDE')} AS DOUBLE) AS lo FROM fdim
),
pos AS (
  SELECT *, radians(la) AS lat, radians(lo) AS lon,
         coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180, false) AS located FROM pos0
),
pairs AS (
  SELECT f.CNES AS f, h.CNES AS h, h.NO_ESTABELECIMENTO AS name,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((h.lat - f.lat) / 2), 2)
           + cos(f.lat) * cos(h.lat) * pow(sin((h.lon - f.lon) / 2), 2)))) AS km
  FROM pos f, pos h
  WHERE f.located AND h.located AND f.CAPACIDADE_REAL_SUS = 0 AND h.CAPACIDADE_REAL_SUS > 0 AND NOT h.IS_UBS_FLUVIAL
),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY f ORDER BY km, h) = 1)
SELECT p.CNES, p.CODUFMUN, p.IS_UBS_FLUVIAL, b.h AS hospital, b.name AS hospital_name, b.km AS distance_km
FROM pos p LEFT JOIN best b ON b.f = p.CNES WHERE p.CAPACIDADE_REAL_SUS = 0"""
)

# ---------------------------------------------------------------- where patients travel


def waterborne_residence_vs_hospital(admissions: DataFrame, municipalities: DataFrame, profile: P.Profile = P.DEFAULT) -> DataFrame:
    """Water-borne admissions per municipality of residence and of the hospital.

    Takes raw ``admissions``; a record without the hospital's municipality belongs
    to the null one. ``share`` is the part of a residence's admissions that a
    hospital's municipality treats."""
    fact = admissions_fact(admissions, None, profile, keep=("MUNIC_MOV",))
    flows = fact.filter(is_waterborne("DIAG_PRINC", profile.waterborne_prefixes)).groupBy(
        trimmed("MUNIC_RES").alias("MUNIC_RES"), blank_to_null("MUNIC_MOV").alias("MUNIC_MOV")
    ).agg(F.count(F.lit(1)).alias("admissions"))
    totals = flows.groupBy("MUNIC_RES").agg(F.sum("admissions").alias("total"))

    def names(code: str, name: str) -> DataFrame:
        return municipalities.select(F.col("CODUFMUN").alias(code), F.col("NO_MUNICIPIO").alias(name))

    named = flows.join(totals, "MUNIC_RES").join(names("MUNIC_RES", "residence_name"), "MUNIC_RES", "left")
    named = named.join(names("MUNIC_MOV", "hospital_name"), "MUNIC_MOV", "left")
    return named.select(
        "MUNIC_RES",
        "MUNIC_MOV",
        "residence_name",
        "hospital_name",
        (F.col("MUNIC_RES") != F.col("MUNIC_MOV")).alias("travelled"),
        "admissions",
        (F.col("admissions") / F.col("total")).alias("share"),
    )


def waterborne_residence_vs_hospital_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where patients with water-borne diseases are treated."""
    b = Build(spark, base_dir)
    return waterborne_residence_vs_hospital(b.raw.admissions, b.municipality_dim)


WATERBORNE_RESIDENCE_VS_HOSPITAL_SQL = with_silver(
    f""", flows AS (
  SELECT {T('MUNIC_RES')} AS MUNIC_RES, {BLANK_NULL('MUNIC_MOV')} AS MUNIC_MOV, count(*) AS n FROM admissions
  WHERE starts_with({T('MUNIC_RES')}, '13') AND regexp_full_match(DT_INTER, '[0-9]{{8}}')
    AND try_strptime(DT_INTER, '%Y%m%d') IS NOT NULL AND starts_with(upper({T('DIAG_PRINC')}), 'A0')
  GROUP BY 1, 2
)
SELECT f.MUNIC_RES, f.MUNIC_MOV, r.NO_MUNICIPIO AS residence_name, h.NO_MUNICIPIO AS hospital_name,
       f.MUNIC_RES <> f.MUNIC_MOV AS travelled, f.n AS admissions, f.n / sum(f.n) OVER (PARTITION BY f.MUNIC_RES) AS share
FROM flows f LEFT JOIN mun r ON r.CODUFMUN = f.MUNIC_RES LEFT JOIN mun h ON h.CODUFMUN = f.MUNIC_MOV"""
)
