"""Forecast of each facility's primary-care production one month ahead.

The forecast starts from the mean of the facility's last months and corrects it by
a factor that all facilities share. The factor comes from a linear model on a
logarithmic scale: how far the last month, and the longer past, lie above or below
that mean. So the model is the same for a clinic and for a facility a thousand
times as busy, and neither dominates the other in training.

Each month has a model of its own, trained on all earlier months. Recent months
weigh more, as early ones hold little more than late records.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea.functions import month_index
from varzea.plans.build import Build
from varzea.workspace import stored

log = logging.getLogger(__name__)

RECENT_MONTHS = 3
LONG_MONTHS = 6
# Added to every figure, so that small ones don't make large factors.
OFFSET = 5.0
# Weight of a month in training, against the month that follows it.
DECAY = 0.5

INPUTS = ["last_month", "long_past"]


def production_panel(monitoring: DataFrame) -> DataFrame:
    """Monitoring rows with earlier ones of the same facility, and what the model
    sees of those. Only ``change`` holds figures of the row's own month."""
    produced = F.greatest(F.col("TOTAL_PRODUCAO_AP"), F.lit(0.0))
    earlier = Window.partitionBy("CNES").orderBy("COMPETENCIA")

    def mean(months: int) -> Column:
        return F.avg(produced).over(earlier.rowsBetween(-months, -1))

    def factor(value: Column) -> Column:
        return F.ln((value + OFFSET) / (F.col("level") + OFFSET))

    rows = monitoring.select(
        "CNES",
        "COMPETENCIA",
        F.col("TOTAL_PRODUCAO_AP").alias("actual"),
        F.lag("TOTAL_PRODUCAO_AP").over(earlier).alias("naive"),
        mean(RECENT_MONTHS).alias("level"),
        mean(LONG_MONTHS).alias("long_mean"),
    ).filter("naive IS NOT NULL")
    seen = {
        "last_month": factor(F.greatest(F.col("naive"), F.lit(0.0))),
        "long_past": factor(F.col("long_mean")),
        "change": factor(F.greatest(F.col("actual"), F.lit(0.0))),
    }
    return VectorAssembler(inputCols=INPUTS, outputCol="seen").transform(rows.withColumns(seen))


def forecast_month(panel: DataFrame, month: str) -> DataFrame:
    """Forecasts for the rows of ``month``, from a model of all earlier months."""
    age = month_index(F.lit(month)) - month_index("COMPETENCIA")
    past = panel.filter(F.col("COMPETENCIA") < month).withColumn("weight", F.pow(F.lit(DECAY), age))
    rows = panel.filter(F.col("COMPETENCIA") == month)
    if past.isEmpty():
        forecast = rows.withColumn("factor", F.lit(0.0))
    else:
        model = LinearRegression(featuresCol="seen", labelCol="change", weightCol="weight", predictionCol="factor", fitIntercept=False)
        forecast = model.fit(past).transform(rows)
    predicted = F.greatest(F.exp("factor") * (F.col("level") + OFFSET) - OFFSET, F.lit(0.0))
    return forecast.select("CNES", "COMPETENCIA", "actual", "naive", predicted.alias("predicted"))


def production_forecast(monitoring: DataFrame, months: int = 3) -> DataFrame:
    """Forecasts for the last ``months`` of the monitoring table, for every row whose
    facility has an earlier one. ``naive`` is that row's production, as the measure
    to beat."""
    rows = stored(production_panel(monitoring), "production-panel")
    last = monitoring.select("COMPETENCIA").distinct().orderBy(F.desc("COMPETENCIA")).limit(months).collect()
    forecasts = [forecast_month(rows, r["COMPETENCIA"]) for r in last]
    if not forecasts:
        return rows.select("CNES", "COMPETENCIA", "actual", "naive", F.col("naive").alias("predicted"))
    return reduce(DataFrame.unionByName, forecasts)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of last month's value, in one row."""
    return forecast.agg(*[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("predicted", "naive")])


def production_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the last three months; both errors are logged."""
    forecast = stored(production_forecast(Build(spark, base_dir).monitoring_table), "production-forecast")
    errors = forecast_errors(forecast).first()
    log.info("mean absolute error: forecast %s, last month's value %s", errors["predicted"], errors["naive"])
    return forecast
