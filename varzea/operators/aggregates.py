"""Grouped aggregates: predominant values, frequency tables, distributions.

Predominant values are computed in two aggregation steps: first per
``(keys, label)`` - partially aggregated on the map side, so a hot key costs one
row per task in the shuffle - then per ``keys`` over the much smaller label
counts. Ties go to the smaller label in code-point order, which makes the
result independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ranked(count: Column | str, label: Column | str) -> Column:
    """Sort key putting the most frequent first, then the smaller label."""
    c = F.col(count) if isinstance(count, str) else count
    lab = F.col(label) if isinstance(label, str) else label
    return F.struct((-c).alias("k"), lab.alias("label"))


def top_labels(count: Column | str, label: Column | str, where: Column | None = None) -> Column:
    """Aggregate: labels of a group sorted by frequency (count desc, label asc).

    Use over label counts (one row per label), so the array holds one entry per
    distinct label of the group - bounded by the label vocabulary.
    """
    key = ranked(count, label)
    if where is not None:
        key = F.when(where, key)
    return F.transform(F.array_sort(F.collect_list(key)), lambda s: s["label"])


def predominant(count: Column | str, label: Column | str, where: Column | None = None) -> Column:
    """Aggregate: most frequent label (smaller label on ties); null if none."""
    key = ranked(count, label)
    lab = F.col(label) if isinstance(label, str) else label
    if where is not None:
        key = F.when(where, key)
        lab = F.when(where, lab)
    return F.min_by(lab, key)


def frequency_table(df: DataFrame, cols, count_name: str = "rows") -> DataFrame:
    """Counts of non-null value combinations."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def top_values(df: DataFrame, col: str, k: int, count_name: str = "rows", where: Column | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values with their 1-based rank; ties go
    to the smaller value. Only the counts, not the rows, reach the final sort."""
    src = df if where is None else df.filter(where)
    counts = frequency_table(src, col, count_name)
    top = counts.orderBy(F.desc(count_name), F.asc(col)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc(col))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, count_name)


def null_share(df: DataFrame, cols=None) -> DataFrame:
    """Share of nulls per column with the row count, as one row per column."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)
    ]
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.try_divide(F.col(f"_z{i}").cast("double"), F.col("_n")).alias("null_share"),
                    F.col("_n").alias("total_rows"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


STEPS = 100


def _in_steps(distinct: DataFrame) -> DataFrame:
    """Distinct values (``_g``, ``_v``) with the number of a ``_step`` in their group.

    A group is cut at ``STEPS`` of its own values, picked by checksum: however the
    values are spread, about as many fall into each step."""
    picked = F.row_number().over(Window.partitionBy("_g").orderBy(F.xxhash64("_v"), "_v"))
    cuts = distinct.select("_g", "_v", picked.alias("_n")).filter(F.col("_n") <= STEPS)
    cuts = cuts.groupBy(F.col("_g").alias("_of")).agg(F.collect_list("_v").alias("_cuts"))
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col("_v")))
    return distinct.join(cuts, F.col("_g").eqNullSafe(F.col("_of"))).select(*distinct.columns, passed.alias("_step"))


def _ranked_values(df: DataFrame, group: str, value: str):
    """Distinct values with their count ``_c`` and the 0-based rank ``_r`` of
    their first row in the group, and per-group row counts.

    A value that fills half a group is one row here. Ranks are summed over the
    steps of a group, then inside each. All of it follows from the values alone, so
    it does not matter how Spark splits or repeats the work."""
    v = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    distinct = v.groupBy("_g", "_v").agg(F.count("*").alias("_c"))
    stepped = _in_steps(distinct)
    before = (Window.unboundedPreceding, -1)
    sizes = stepped.groupBy(F.col("_g").alias("_of"), F.col("_step").alias("_at")).agg(F.sum("_c").alias("_size"))
    offsets = sizes.select(
        "_of", "_at", F.coalesce(F.sum("_size").over(Window.partitionBy("_of").orderBy("_at").rowsBetween(*before)), F.lit(0)).alias("_offset")
    )
    own = F.coalesce(F.sum("_c").over(Window.partitionBy("_g", "_step").orderBy("_v").rowsBetween(*before)), F.lit(0))
    ranked = stepped.withColumn("_own", own).join(offsets, F.col("_g").eqNullSafe(F.col("_of")) & (F.col("_step") == F.col("_at")))
    ranked = ranked.select("_g", "_v", "_c", (F.col("_offset") + F.col("_own")).alias("_r"))
    return ranked, distinct.groupBy("_g").agg(F.sum("_c").alias("n"))


def _quantiles_from_ranks(ranked: DataFrame, counts: DataFrame, probs, names) -> DataFrame:
    wanted = counts.select(
        "_g",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("q"), (F.lit(p) * (F.col("n") - 1)).alias("pos")) for i, p in enumerate(probs)])
        ).alias("w"),
    ).select("_g", "w.q", "w.pos", F.floor("w.pos").cast("long").alias("lo"))
    need = wanted.select("_g", "q", "pos", "lo", F.explode(F.array(F.col("lo"), F.col("lo") + 1)).alias("_rank"))
    need = need.withColumnRenamed("_g", "_of")
    # The wanted ranks are a handful per group: broadcast them.
    holds = (F.col("_rank") >= F.col("_r")) & (F.col("_rank") < F.col("_r") + F.col("_c"))
    hits = ranked.join(F.broadcast(need), F.col("_g").eqNullSafe(F.col("_of")) & holds)
    per_q = hits.groupBy("_g", "q", "pos", "lo").agg(
        F.max(F.when(F.col("_rank") == F.col("lo"), F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_rank") == F.col("lo") + 1, F.col("_v"))).alias("_b"),
    )
    frac = F.col("pos") - F.col("lo")
    val = F.when(F.col("_b").isNull() | (frac == 0), F.col("_a")).otherwise(F.col("_a") + frac * (F.col("_b") - F.col("_a")))
    return per_q.groupBy("_g").agg(*[F.max(F.when(F.col("q") == i, val)).alias(n) for i, n in enumerate(names)])


def exact_quantiles(df: DataFrame, group: str, value: str, probs, names) -> DataFrame:
    """Exact quantiles per group by linear interpolation between closest ranks
    (position p x (n - 1) in sorted order), without gathering a group's
    values in one task: only the rows at the two ranks around each wanted
    position are kept and interpolated."""
    ranked, counts = _ranked_values(df, group, value)
    return _quantiles_from_ranks(ranked, counts, probs, names).withColumnRenamed("_g", group)


def box_plot(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot figures per group: linear-interpolated quartiles, 1.5 x IQR
    whiskers and the outlier count.

    Quartiles are exact and distributed (see :func:`exact_quantiles`); the
    whiskers and outliers come from the same ranked values joined to the
    per-group quartiles (one row per group), so the input is read once.
    """
    ranked, counts = _ranked_values(df, group, value)
    q = counts.join(_quantiles_from_ranks(ranked, counts, (0.25, 0.5, 0.75), ("q1", "median", "q3")), "_g")
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select("_g", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    w = ranked.join(F.broadcast(bounds), "_g").groupBy("_g").agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).alias("outliers"),
    )
    return q.join(w, "_g").select(
        F.col("_g").alias(group), "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )
