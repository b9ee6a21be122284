"""Reading the corpus tables and splitting text into words with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table; the folder may lie in any store Spark can read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def blank_separated_words(text: Column) -> Column:
    """The words of a text: runs of characters other than the ASCII blanks."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), "")
