"""Approximate summaries against exact brute force, and plan properties."""

from pyspark.sql import functions as F

from conftest import data_dir
from varzea.plans import approx, core, lookback, reports
from varzea.plans.build import Build


def rank_ok(values, got, p, n):
    """``got`` is a group value whose sorted rank lies within 1% of n of p*n."""
    s = sorted(values)
    lo = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(lo) and any(abs(r - p * n) <= 0.01 * n + 1 for r in lo)


def test_stay_percentiles_within_rank_error(spark):
    b = Build(spark, data_dir("sf0.01"))
    got = {r.CNES: r for r in approx.approx_stay_percentiles(b.admissions_fact).collect()}
    exact = {}
    for r in b.admissions_fact.select("CNES", "TEMPO_PERMANENCIA").collect():
        exact.setdefault(r.CNES, []).append(r.TEMPO_PERMANENCIA)
    assert set(got) == set(exact)
    for cnes, vals in exact.items():
        g = got[cnes]
        assert g.n == len(vals)
        for p, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert rank_ok(vals, v, p, len(vals)), (cnes, p, v)


def test_heavy_hitters_cover_five_percent_and_exclude_four(spark):
    b = Build(spark, data_dir("sf0.01"))
    got = {(r.MUNIC_RES, r.DIAG_PRINC): r for r in approx.heavy_hitter_diagnoses(b.admissions_fact).collect()}
    a = b.admissions_fact.filter(F.col("DIAG_PRINC").isNotNull()).select(F.btrim("MUNIC_RES").alias("m"), "DIAG_PRINC")
    counts = {(r.m, r.DIAG_PRINC): r[2] for r in a.groupBy("m", "DIAG_PRINC").count().collect()}
    totals = {}
    for (m, _d), c in counts.items():
        totals[m] = totals.get(m, 0) + c
    for key, c in counts.items():
        share = c / totals[key[0]]
        if share > 0.05:
            assert key in got and got[key].est_admissions == c
        if share < 0.04:
            assert key not in got


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monitoring_plan_has_no_python_and_no_cartesian(spark):
    m = core.monitoring_table_job(spark, data_dir("sf0.001"))
    text = plan_text(m)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_lookback_window_is_partitioned_by_facility(spark):
    lb = lookback.with_lookback(Build(spark, data_dir("sf0.001")).monitoring_table)
    text = plan_text(lookback.facility_history(lb))
    assert "Window" in text and "SinglePartition" not in text


def test_scans_read_only_the_columns_they_use(spark):
    df = reports.top_diagnoses(Build(spark, data_dir("sf0.001")).admissions_fact)
    text = plan_text(df)
    assert "FileScan parquet" in text
    for unused in ("VAL_TOT", "IDADE", "DIAG_SECUN", "SEXO"):
        assert unused not in text


def test_exact_quantiles_match_sorted_interpolation(spark):
    import random

    from varzea.operators.aggregates import exact_quantiles

    rnd = random.Random(7)
    rows = [("a" if i % 3 else "b", float(rnd.randint(0, 40))) for i in range(3000)]
    rows += [("single", 7.0), ("pair", 1.0), ("pair", 4.0), ("pair", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.q1, r.median, r.q3) for r in exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), ("q1", "median", "q3")).collect()}

    def brute(values, p):
        s = sorted(values)
        pos = p * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert got[g] == tuple(brute(vals, p) for p in (0.25, 0.5, 0.75)), g


def test_one_extreme_value_leaves_the_steps_even(spark):
    from varzea.operators import aggregates

    values = spark.range(20_000).selectExpr("'a' AS _g", "id * 0.001D AS _v").unionAll(spark.sql("SELECT 'a', 1e15D"))
    steps = aggregates._in_steps(values).groupBy("_step").count()
    assert steps.agg({"count": "max"}).first()[0] < 2_000
    ranked, _ = aggregates._ranked_values(values, "_g", "_v")
    assert [r[0] for r in ranked.orderBy("_v").select("_r").collect()] == list(range(20_001))
