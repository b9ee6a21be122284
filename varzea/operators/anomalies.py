"""Look-back anomaly operators over an entity x period panel.

The panel holds one row per entity and period (a facility-month), so a window
partitioned by entity holds at most one row per period and stays small even
for the busiest facility.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea.functions.codes import month_index


def trailing_history(
    df: DataFrame, entity: str, period: str, fields: list[str], n: int = 2, name: str = "history"
) -> DataFrame:
    """Add ``name``: up to ``n`` previous rows of the same entity, oldest first,
    as structs of ``fields`` (the period first). Gaps between periods are not
    filled: the previous rows are the previous *rows*."""
    w = Window.partitionBy(entity).orderBy(period).rowsBetween(-n, -1)
    item = F.struct(*[F.col(f) for f in [period] + [f for f in fields if f != period]])
    return df.withColumn(name, F.sort_array(F.collect_list(item).over(w)))


def history_mean(history: str, field: str) -> Column:
    """Mean of ``field`` over a history array; null when the array is empty."""
    h = F.col(history)
    total = F.aggregate(h, F.lit(0.0), lambda acc, x: acc + x[field].cast("double"))
    return F.when(F.size(h) > 0, total / F.size(h))


def latest_peak(history: str, field: str, mean: Column, ratio: float, floor: float) -> Column:
    """Latest history element whose ``field`` exceeds ``ratio`` x ``mean`` and
    ``floor``, when the mean is positive; else null. The mean includes the
    peak itself."""
    hits = F.filter(
        F.col(history), lambda x: (x[field] > mean * ratio) & (x[field] > floor)
    )
    return F.when(mean > 0, F.try_element_at(hits, F.lit(-1)))


def abrupt_drop(current: Column, mean: Column, ratio: float = 0.5, min_baseline: float = 50.0) -> Column:
    """Current value below ``ratio`` x the history mean, with a mean above
    ``min_baseline``; false without history."""
    return F.coalesce((mean > min_baseline) & (current < mean * ratio), F.lit(False))


def group_zscore(df: DataFrame, group: str, value: str, threshold: float = -1.5) -> DataFrame:
    """Add ``z`` (sample deviation within ``group``) and ``is_outlier`` (z below
    ``threshold``). Single-row or constant groups score 0.

    Group statistics are aggregated and joined back rather than computed with
    a window, so one dominant group is reduced map-side instead of landing in
    a single task.
    """
    stats = df.groupBy(group).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    out = df.join(stats, on=df[group].eqNullSafe(stats[group]), how="left").drop(stats[group])
    z = F.when((F.col("_n") > 1) & (F.col("_sd") > 0), (F.col(value) - F.col("_mean")) / F.col("_sd")).otherwise(
        F.lit(0.0)
    )
    return out.withColumn("z", z).withColumn("is_outlier", F.col("z") < threshold).drop("_mean", "_sd", "_n")


def consecutive_runs(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Maximal runs of consecutive calendar months per entity, as
    ``(entity, first_month, last_month, months)`` (gaps-and-islands)."""
    idx = month_index(period)
    w = Window.partitionBy(entity).orderBy(period)
    islands = df.select(entity, period).withColumn(
        "_grp", idx - F.row_number().over(w)
    )
    return islands.groupBy(entity, "_grp").agg(
        F.min(period).alias("first_month"),
        F.max(period).alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
    ).drop("_grp")
