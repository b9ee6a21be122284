"""Projections and quality gates shared by the cleaning jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, strip_prefix: str | None = "PA_", rename: dict | None = None) -> DataFrame:
    """Drop a source prefix from column names (only at the start) and rename."""
    cols = df.columns
    if strip_prefix:
        cols = [c[len(strip_prefix):] if c.startswith(strip_prefix) else c for c in cols]
    out = df.toDF(*cols)
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out


def select_available(df: DataFrame, required, optional=(), keep_rest: bool = False) -> DataFrame:
    """Listed columns that exist, in order; optionally followed by the others."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    chosen = list(required) + [c for c in optional if c in present]
    if keep_rest:
        chosen += [c for c in df.columns if c not in chosen]
    return df.select(*chosen)


def gate(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows passing every ``(name, keep_condition)`` rule; a null condition fails."""
    cond = reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for _, c in rules])
    return df.filter(cond)


def gate_counts(df: DataFrame, stage: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows removed by each rule, applied in order, as ``(stage, rule, removed)``.

    One aggregation pass: a row is charged to the first rule it fails.
    """
    aggs = []
    passed = F.lit(True)
    for i, (_name, cond) in enumerate(rules):
        ok = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(passed & ~ok).alias(f"r{i}"))
        passed = passed & ok
    counts = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("rule"), F.col(f"r{i}").alias("removed"))
                for i, (name, _c) in enumerate(rules)
            ]
        )
    )
    return counts.select(stack.alias("g")).select("g.*")


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Per-column defaults for nulls (after outer joins)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def select_segment(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values (season, boat flag, a key)."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.filter(cond)
