"""What happens to patients: outbreaks as they show in hospital, and preventable
admissions against primary care.

Admissions are counted per municipality, disease and day (or month) before
anything else, so windows and joins see counts, and a window holds no more rows
than the calendar has days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea import profile as P
from varzea.functions import blank_to_null, month_index, month_key, month_start, to_number, trimmed
from varzea.operators.conform import select_segment
from varzea.plans.audits import extract_month
from varzea.plans.build import Build
from varzea.plans.lookback import HISTORY_SQL, with_lookback
from varzea.plans.sqlkit import BLANK_NULL, T, month_index as sql_month_index, with_gold, with_silver


def extract_span(admissions: DataFrame) -> Column:
    """The earliest and the latest extract month of raw ``admissions``, as a scalar
    struct of month keys ``first`` and ``last``."""
    months = admissions.select(extract_month("ANO_CMPT", "MES_CMPT").alias("m"))
    return months.agg(F.struct(F.min("m").alias("first"), F.max("m").alias("last"))).scalar()


EXTRACT_SPAN_SQL = f"""
  SELECT min(m) AS first, max(m) AS last
  FROM (SELECT {T('ANO_CMPT')} || '-' || lpad({T('MES_CMPT')}, 2, '0') AS m FROM admissions)
  WHERE regexp_full_match(m, '[0-9]{{4}}-(0[1-9]|1[0-2])')"""

# ---------------------------------------------------------------- outbreaks

LOOKBACK_DAYS = 90


def weekly_outbreak_signals(
    fact: DataFrame, municipalities: DataFrame, first_month: Column, ratio: float = 1.5, min_cases: int = 5, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Weeks in which a disease (the first three characters of the diagnosis) sends
    more than ``min_cases`` residents of a municipality to hospital, and more than
    ``ratio`` times as many as expected.

    ``expected`` is the weekly mean of the ``days`` before the week, in which days
    without cases count as zero. ``fact`` is the admissions fact. Weeks with an
    incomplete look-back, counted from the first day of ``first_month``, are left
    out."""
    disease = F.substring("DIAG_PRINC", 1, 3)
    keys = ["MUNIC_RES", "disease"]
    daily = (
        fact.select(trimmed("MUNIC_RES").alias("MUNIC_RES"), disease.alias("disease"), F.col("DT_INTER").alias("day"))
        .filter("disease != ''")
        .groupBy(*keys, "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    monday = F.trunc("day", "week")
    weeks = daily.groupBy(*keys, monday.alias("day")).agg(F.sum("n").alias("cases")).filter(F.col("cases") > min_cases)
    # A week stands among the days as a row of its own, which counts no case.
    line = daily.select("*", F.lit(None).cast("long").alias("cases")).unionByName(weeks.withColumn("n", F.lit(0).cast("long")))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counted = line.withColumn("prior", F.coalesce(F.sum("n").over(before), F.lit(0))).filter("cases IS NOT NULL")
    # Both sides are whole numbers or halves, so equality is exact.
    signals = counted.filter(
        (F.col("cases") * days > F.col("prior") * F.lit(7 * ratio)) & (F.datediff("day", month_start(first_month)) >= days)
    )
    names = municipalities.select(F.col("CODUFMUN").alias("MUNIC_RES"), "NO_MUNICIPIO")
    return signals.join(names, "MUNIC_RES", "left").select(
        *keys, F.col("day").alias("week_start"), "NO_MUNICIPIO", "cases", (F.col("prior") * 7 / days).alias("expected")
    )


def weekly_outbreak_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbreak signals per municipality, disease and week."""
    b = Build(spark, base_dir)
    return weekly_outbreak_signals(b.admissions_fact, b.municipality_dim, extract_span(b.raw.admissions)["first"])


SIGNALS_SQL = f""", span AS ({EXTRACT_SPAN_SQL}),
cases AS (
  SELECT {T('MUNIC_RES')} AS MUNIC_RES, substr(DIAG_PRINC, 1, 3) AS disease, DT_INTER,
         date_trunc('week', DT_INTER)::DATE AS week_start
  FROM adm WHERE DIAG_PRINC <> ''
),
weekly AS (SELECT MUNIC_RES, disease, week_start, count(*) AS cases FROM cases GROUP BY 1, 2, 3 HAVING count(*) > 5),
judged AS (
  SELECT w.*, (SELECT count(*) FROM cases c WHERE c.MUNIC_RES = w.MUNIC_RES AND c.disease = w.disease
               AND c.DT_INTER >= w.week_start - 90 AND c.DT_INTER < w.week_start) AS prior
  FROM weekly w
),
signals AS (
  SELECT j.MUNIC_RES, j.disease, j.week_start, m.NO_MUNICIPIO, j.cases, j.prior * 7 / 90 AS expected
  FROM judged j LEFT JOIN mun m ON m.CODUFMUN = j.MUNIC_RES
  WHERE 180 * j.cases > 21 * j.prior AND j.week_start >= CAST((SELECT first FROM span) || '-01' AS DATE) + 90
)"""

WEEKLY_OUTBREAK_SIGNALS_SQL = with_silver(SIGNALS_SQL + " SELECT * FROM signals")


def regional_outbreaks(signals: DataFrame, raw_municipalities: DataFrame) -> DataFrame:
    """Outbreak signals of neighbouring weeks joined per health region and disease.

    An outbreak lasts as long as no week is without a signal in the region.
    ``origin`` is the municipality with the most cases in the first week (ties: the
    smaller code), ``reached_later`` counts those that had none then."""
    regions = (
        raw_municipalities.select(trimmed("CO_MUNICIP").alias("MUNIC_RES"), blank_to_null("CO_REGSAUD").alias("CO_REGSAUD"))
        .groupBy("MUNIC_RES")
        .agg(F.min("CO_REGSAUD").alias("CO_REGSAUD"))
        .filter("CO_REGSAUD IS NOT NULL")
    )
    placed = signals.join(regions, "MUNIC_RES")
    keys = ["CO_REGSAUD", "disease"]
    in_order = Window.partitionBy(*keys).orderBy("week_start")
    weeks = placed.select(*keys, "week_start").distinct()
    begins = F.when(F.coalesce(F.datediff("week_start", F.lag("week_start").over(in_order)), F.lit(99)) > 7, F.col("week_start"))
    weeks = weeks.withColumn("begins", begins).withColumn("first_week", F.max("begins").over(in_order))
    towns = placed.join(weeks.drop("begins"), [*keys, "week_start"]).groupBy(*keys, "first_week", "MUNIC_RES").agg(
        F.sum("cases").alias("cases"),
        F.max("week_start").alias("last_week"),
        F.sum(F.when(F.col("week_start") == F.col("first_week"), F.col("cases"))).alias("at_first"),
    )
    return towns.groupBy(*keys, "first_week").agg(
        F.max("last_week").alias("last_week"),
        F.count(F.lit(1)).alias("municipalities"),
        F.count_if(F.col("at_first").isNull()).alias("reached_later"),
        F.sum("cases").alias("cases"),
        F.min(F.when(F.col("at_first").isNotNull(), F.struct(-F.col("at_first"), "MUNIC_RES")))["MUNIC_RES"].alias("origin"),
    )


def regional_outbreaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbreaks per health region."""
    return regional_outbreaks(weekly_outbreak_signals_job(spark, base_dir), Build(spark, base_dir).raw.municipalities)


REGIONAL_OUTBREAKS_SQL = with_silver(
    SIGNALS_SQL
    + f""", reg AS (
  SELECT {T('CO_MUNICIP')} AS MUNIC_RES, min({BLANK_NULL('CO_REGSAUD')}) AS CO_REGSAUD FROM municipalities GROUP BY 1
),
placed AS (SELECT s.*, r.CO_REGSAUD FROM signals s JOIN reg r ON r.MUNIC_RES = s.MUNIC_RES AND r.CO_REGSAUD IS NOT NULL),
weeks AS (
  SELECT *, week_start - CAST(7 * row_number() OVER (PARTITION BY CO_REGSAUD, disease ORDER BY week_start) AS INTEGER) AS run
  FROM (SELECT DISTINCT CO_REGSAUD, disease, week_start FROM placed)
),
runs AS (SELECT *, min(week_start) OVER (PARTITION BY CO_REGSAUD, disease, run) AS first_week FROM weeks),
joined AS (SELECT p.*, r.first_week FROM placed p JOIN runs r USING (CO_REGSAUD, disease, week_start))
SELECT CO_REGSAUD, disease, first_week, max(week_start) AS last_week, count(DISTINCT MUNIC_RES) AS municipalities,
  count(DISTINCT MUNIC_RES) - count(DISTINCT MUNIC_RES) FILTER (WHERE week_start = first_week) AS reached_later,
  CAST(sum(cases) AS BIGINT) AS cases,
  first(MUNIC_RES ORDER BY week_start, cases DESC, MUNIC_RES) AS origin
FROM joined GROUP BY 1, 2, 3"""
)

# ---------------------------------------------------------------- preventable admissions

# ICD-10 prefixes of admissions that good primary care prevents: water-borne
# diseases, syphilis, malaria, diabetes and high blood pressure.
PREVENTABLE = (
    "A0", "A50", "A51", "A52", "A53", "B50", "B51", "B52", "B53", "B54",
    "E10", "E11", "E12", "E13", "E14", "I10", "I11",
)

_PREVENTABLE_SQL = f"""regexp_matches(DIAG_PRINC, '^({"|".join(PREVENTABLE)})')"""


def preventable_cases(fact: DataFrame, prefixes=PREVENTABLE) -> DataFrame:
    """Preventable admissions of the admissions fact, with ``CODUFMUN``, the
    patient's municipality."""
    one_of = reduce(lambda a, b: a | b, [F.col("DIAG_PRINC").startswith(p) for p in prefixes])
    return fact.filter(one_of).withColumn("CODUFMUN", trimmed("MUNIC_RES"))


def preventable_admissions_after_drops(drops: DataFrame, fact: DataFrame, span: Column, prefixes=PREVENTABLE, months: int = 3) -> DataFrame:
    """Preventable admissions in a municipality before and after the primary care of
    one of its facilities fell abruptly.

    ``drops`` has ``CNES``, ``COMPETENCIA`` and ``CODUFMUN``. ``before`` counts the
    ``months`` before the drop, ``after`` its own month and those that follow; null
    if they don't all lie within the extract months of ``span``."""
    monthly = preventable_cases(fact, prefixes).groupBy("CODUFMUN", month_index(month_key("DT_INTER")).alias("at")).agg(
        F.count(F.lit(1)).alias("n")
    )
    at = month_index("COMPETENCIA")
    around = drops.select("CNES", "COMPETENCIA", "CODUFMUN", F.explode(F.sequence(at - months, at + months - 1)).alias("at"))
    earlier = F.col("at") < at
    counted = around.join(monthly, ["CODUFMUN", "at"], "left").groupBy("CNES", "COMPETENCIA", "CODUFMUN").agg(
        F.sum(F.when(earlier, F.coalesce("n", F.lit(0))).otherwise(0)).alias("b"),
        F.sum(F.when(~earlier, F.coalesce("n", F.lit(0))).otherwise(0)).alias("a"),
    )
    first, last = month_index(span["first"]), month_index(span["last"])
    before = F.when((at - months >= first) & (at - 1 <= last), F.col("b"))
    after = F.when((at >= first) & (at + months - 1 <= last), F.col("a"))
    return counted.select(
        "CNES", "COMPETENCIA", "CODUFMUN", before.alias("before"), after.alias("after"), (after - before).alias("change")
    )


def preventable_admissions_after_drops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preventable admissions around every abrupt drop of production."""
    b = Build(spark, base_dir)
    drops = with_lookback(b.monitoring_table).filter("is_drop")
    return preventable_admissions_after_drops(drops, b.admissions_fact, extract_span(b.raw.admissions))


PREVENTABLE_ADMISSIONS_AFTER_DROPS_SQL = with_gold(
    HISTORY_SQL
    + f""", span AS (SELECT {sql_month_index('first')} AS a, {sql_month_index('last')} AS z FROM ({EXTRACT_SPAN_SQL})),
cases AS (
  SELECT {T('MUNIC_RES')} AS mun, {sql_month_index('COMPETENCIA')} AS i FROM adm WHERE {_PREVENTABLE_SQL}
),
drops AS (SELECT CNES, COMPETENCIA, CODUFMUN, {sql_month_index('COMPETENCIA')} AS i FROM look WHERE is_drop),
counted AS (
  SELECT d.*,
    CASE WHEN i - 3 >= a AND i - 1 <= z
      THEN (SELECT count(*) FROM cases c WHERE c.mun = d.CODUFMUN AND c.i BETWEEN d.i - 3 AND d.i - 1) END AS before,
    CASE WHEN i >= a AND i + 2 <= z
      THEN (SELECT count(*) FROM cases c WHERE c.mun = d.CODUFMUN AND c.i BETWEEN d.i AND d.i + 2) END AS after
  FROM drops d, span
)
SELECT CNES, COMPETENCIA, CODUFMUN, before, after, after - before AS change FROM counted"""
)


def preventable_admission_rates(
    fact: DataFrame, municipalities: DataFrame, raw_municipalities: DataFrame, span: Column, prefixes=PREVENTABLE, state_prefix: str = "13"
) -> DataFrame:
    """Preventable admissions per 10,000 inhabitants, for every municipality of the
    state and every year of the admissions fact, zeros included.

    ``smoothed_rate`` draws a rate towards that of the state, the more the fewer
    inhabitants stand behind it: rates are mixed in proportion to the variance
    between municipalities and the chance variance of their own count. ``complete``
    tells whether the extract months of ``span`` cover the year."""
    years = fact.select(F.year("DT_INTER").alias("year")).distinct()
    population = to_number("NU_POPULACAO", default=None)
    people = raw_municipalities.select(
        trimmed("CO_MUNICIP").alias("CODUFMUN"), F.when((population > 0) & (population < float("inf")), population).alias("population")
    )
    towns = select_segment(municipalities, CODUF=state_prefix).join(people, "CODUFMUN", "left")
    cases = preventable_cases(fact, prefixes).groupBy("CODUFMUN", F.year("DT_INTER").alias("year")).agg(F.count(F.lit(1)).alias("cases"))
    # Years are few, so each municipality gets a row for all of them.
    listed = years.agg(F.collect_set("year")).scalar()
    grid = towns.withColumn("year", F.explode(listed)).join(cases, ["CODUFMUN", "year"], "left")
    rates = grid.withColumn("cases", F.coalesce("cases", F.lit(0))).withColumn("r", F.col("cases") / F.col("population"))

    counted = rates.filter("population IS NOT NULL")
    means = counted.groupBy("year").agg(
        (F.sum("cases") / F.sum("population")).alias("m"), F.avg("population").alias("mean_population"), F.sum("population").alias("all")
    )
    spread = counted.join(means, "year").groupBy("year", "m", "mean_population").agg(
        (F.sum((F.col("r") - F.col("m")) ** 2 * F.col("population")) / F.first("all")).alias("v")
    )
    between = spread.select("year", "m", F.greatest(F.col("v") - F.col("m") / F.col("mean_population"), F.lit(0.0)).alias("a"))
    own = F.when(F.col("m") == 0, 0.0).otherwise(
        F.col("m") + (F.col("r") - F.col("m")) * F.try_divide(F.col("a"), F.col("a") + F.col("m") / F.col("population"))
    )
    year = F.col("year").cast("string")
    return rates.join(between, "year", "left").select(
        "CODUFMUN",
        "year",
        "NO_MUNICIPIO",
        "cases",
        "population",
        (F.col("r") * 10_000).alias("rate"),
        F.when(F.col("population").isNotNull(), own * 10_000).alias("smoothed_rate"),
        ((F.concat(year, F.lit("-01")) >= span["first"]) & (F.concat(year, F.lit("-12")) <= span["last"])).alias("complete"),
    )


def preventable_admission_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preventable admission rates of the state's municipalities."""
    b = Build(spark, base_dir)
    return preventable_admission_rates(b.admissions_fact, b.municipality_dim, b.raw.municipalities, extract_span(b.raw.admissions))


PREVENTABLE_ADMISSION_RATES_SQL = with_silver(
    f""", span AS ({EXTRACT_SPAN_SQL}),
pop AS (
  SELECT {T('CO_MUNICIP')} AS CODUFMUN,
         CASE WHEN TRY_CAST({T('NU_POPULACAO')} AS DOUBLE) > 0 AND isfinite(TRY_CAST({T('NU_POPULACAO')} AS DOUBLE))
              THEN TRY_CAST({T('NU_POPULACAO')} AS DOUBLE) END AS p FROM municipalities
),
grid AS (
  SELECT m.CODUFMUN, m.NO_MUNICIPIO, y.year, p.p,
    (SELECT count(*) FROM adm a WHERE {T('a.MUNIC_RES')} = m.CODUFMUN AND year(a.DT_INTER) = y.year AND {_PREVENTABLE_SQL}) AS n
  FROM mun m LEFT JOIN pop p ON p.CODUFMUN = m.CODUFMUN, (SELECT DISTINCT CAST(year(DT_INTER) AS INTEGER) AS year FROM adm) y
  WHERE m.CODUF = '13'
),
mean AS (SELECT year, sum(n) / sum(p) AS m, avg(p) AS mp FROM grid WHERE p IS NOT NULL GROUP BY 1),
var AS (
  SELECT g.year, any_value(m) AS m, greatest(sum((n / p - m) * (n / p - m) * p) / sum(p) - any_value(m) / any_value(mp), 0) AS a
  FROM grid g JOIN mean USING (year) WHERE p IS NOT NULL GROUP BY 1
)
SELECT CODUFMUN, g.year, NO_MUNICIPIO, n AS cases, p AS population, n / p * 10000 AS rate,
  CASE WHEN p IS NULL THEN NULL WHEN m = 0 THEN 0 ELSE (m + (n / p - m) * a / (a + m / p)) * 10000 END AS smoothed_rate,
  g.year || '-01' >= first AND g.year || '-12' <= last AS complete
FROM grid g LEFT JOIN var v ON v.year = g.year, span"""
)
