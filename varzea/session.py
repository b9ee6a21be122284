"""Session settings suited to the monitoring jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session(master: str | None = None, app: str = "varzea", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with adaptive execution (partition coalescing, skew-join
    splitting) and the UI off. Extra ``conf`` entries use ``_`` for ``.``
    only when passed as a dict key with dots."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()
