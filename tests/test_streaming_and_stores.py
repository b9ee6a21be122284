"""Streaming restarts, the extract store and the monitoring refresh, on files
this test lands itself."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from varzea import profile as P
from varzea.plans import prompting
from varzea.plans.audits import extract_month
from varzea.plans.build import Build
from varzea.plans.stores import MonitoringStore, extract_materialization, land_extracts, read_extracts
from varzea.sources.tables import read_table
from varzea.streaming import jobs as S
from varzea.workspace import in_parts, stored


def land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_admission_stream_restart_counts_each_row_once(spark, tmp_dir):
    b = Build(spark, data_dir("sf0.001"))
    raw = read_table(spark, data_dir("sf0.001"), "admissions").withColumn("_m", extract_month("ANO_CMPT", "MES_CMPT"))
    months = sorted(r[0] for r in raw.select("_m").distinct().collect())
    src, work = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "job")
    half = len(months) // 2
    for m in months[:half]:
        land(raw.filter(F.col("_m") == m).drop("_m"), src)
    S.admissions_monthly_stream(spark, src, b.diagnosis_dictionary, work)
    # Second run over the same files: nothing new, nothing counted twice.
    S.admissions_monthly_stream(spark, src, b.diagnosis_dictionary, work)
    for m in months[half:]:
        land(raw.filter(F.col("_m") == m).drop("_m"), src)
    table = S.admissions_monthly_stream(spark, src, b.diagnosis_dictionary, work)
    got = S.admissions_monthly_result(spark, table)
    want = b.facility_monthly_admissions.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_state_has_no_more_partitions_than_cores(spark, tmp_dir):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        # A made-up reply.
        reply = [("a", 1, '{"nivel_alerta": "ALTO"}')]
        rows = spark.createDataFrame(reply, "id string, attempt int, response_text string")
        land(rows, os.path.join(tmp_dir, "landing"))
        table = S.reply_recovery_stream(spark, os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "job"))
        assert [(r["id"], r["nivel_alerta"]) for r in table.read(spark).collect()] == [("a", "ALTO")]
        parts = [p for p in os.listdir(os.path.join(tmp_dir, "job", "checkpoint", "state", "0")) if p.isdigit()]
        assert 1 <= len(parts) <= spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_replayed_batch_rewrites_the_same_version(spark, tmp_dir):
    from varzea.streaming.sink import UpsertTable

    t = UpsertTable(os.path.join(tmp_dir, "t"), ["k"])
    t.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    batch = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    t.upsert(batch, 1)
    t.upsert(batch, 1)
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_sentinel_alerts_are_emitted_once(spark, tmp_dir):
    b = Build(spark, data_dir("sf0.01"))
    raw = read_table(spark, data_dir("sf0.01"), "admissions").withColumn("_m", extract_month("ANO_CMPT", "MES_CMPT"))
    src, work = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "job")
    for m in sorted(r[0] for r in raw.select("_m").distinct().collect()):
        land(raw.filter(F.col("_m") == m).drop("_m"), src)
    table, log = S.sentinel_alerts_stream(spark, src, b.diagnosis_dictionary, work)
    S.sentinel_alerts_stream(spark, src, b.diagnosis_dictionary, work)
    keys = ["CNES", "COMPETENCIA", "sentinel"]
    alerts = log.read_log(spark)
    assert alerts.count() == alerts.select(*keys).distinct().count() == table.read(spark).count()


def test_extract_store_is_reused_and_rebuilt(spark, tmp_dir):
    base = data_dir("sf0.001")
    store = os.path.join(tmp_dir, "store")
    first = sorted(tuple(r) for r in extract_materialization(spark, base, store).collect())
    marker = os.path.join(store, "admissions", "state=13", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = sorted(tuple(r) for r in extract_materialization(spark, base, store).collect())
    assert first == again and os.path.getmtime(marker) == stamp
    os.remove(marker)
    rebuilt = land_extracts(spark, read_table(spark, base, "admissions"), "admissions", store)
    assert os.path.exists(marker) and rebuilt.count() == sum(r[2] for r in first if r[0] == "admissions")


def test_refresh_equals_full_build_and_is_idempotent(spark, tmp_dir):
    base = data_dir("sf0.001")
    b = Build(spark, base)
    store = MonitoringStore(spark, os.path.join(tmp_dir, "m"), b)
    adm, prod = b.raw.admissions, b.raw.outpatient_production
    early = F.col("MES_CMPT").isin("01", "02", "03")
    early_p = F.col("CMP").isin("202501", "202502", "202503")
    store.refresh(adm.filter(early), prod.filter(early_p), 1)
    merged = store.refresh(adm.filter(~early), prod.filter(~early_p), 2)
    again = store.refresh(adm.filter(~early), prod.filter(~early_p), 3)
    full = b.monitoring_table
    for got in (merged, again):
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_extract_store_adds_missing_months_and_selects_by_state(spark, tmp_dir):
    raw = read_table(spark, data_dir("sf0.001"), "admissions")
    month = extract_month("ANO_CMPT", "MES_CMPT")
    one = land_extracts(spark, raw, "admissions", tmp_dir, months=["2025-02"])
    assert one.count() == raw.filter(month == "2025-02").count() > 0
    year = land_extracts(spark, raw, "admissions", tmp_dir)
    assert year.count() == raw.filter(month.between("2025-01", "2025-12")).count()
    assert land_extracts(spark, raw, "admissions", tmp_dir, state_prefix="15").count() == 0
    kept = read_extracts(spark, tmp_dir, "admissions", states=["13"], months=["2025-02"])
    assert kept.count() == one.count()


def test_refresh_with_a_split_extract_and_a_correction(spark, tmp_dir):
    b = Build(spark, data_dir("sf0.001"))
    store = MonitoringStore(spark, os.path.join(tmp_dir, "m"), b)
    adm, prod = b.raw.admissions, b.raw.outpatient_production
    half = F.pmod(F.crc32("N_AIH"), F.lit(2)) == 0
    # Every extract month comes in two batches. The first also brings production
    # that its correction takes back.
    store.refresh(adm.filter(half), prod, 1)
    store.refresh(adm.filter(~half | half.isNull()), prod.limit(0), 2)
    got, full = store.current(), b.monitoring_table
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    fewer = prod.filter(F.col("CMP") != "202503")
    got = store.refresh(adm.filter(half), fewer, 1)
    totals = F.sum("TOTAL_PRODUCAO_AP"), F.sum("TOTAL_INTERNACOES")
    lost = full.agg(*totals).first()[0] - got.agg(*totals).first()[0]
    assert lost > 0 and got.agg(*totals).first()[1] == full.agg(*totals).first()[1]


def test_incremental_prompts_take_months_that_arrive_later(spark, tmp_dir):
    from varzea.plans.prompting import incremental_prompts, whole_table_rules

    base = data_dir("sf0.001")
    monitoring = Build(spark, base).monitoring_table
    months = sorted(r[0] for r in monitoring.select("COMPETENCIA").distinct().collect())[:4]
    for known in ([months[0], months[2]], months[:3], months):  # the second month comes after the third
        got = incremental_prompts(spark, monitoring.filter(F.col("COMPETENCIA").isin(*known)), tmp_dir).drop("steps")
    whole = whole_table_rules(spark, base).filter(F.col("COMPETENCIA").isin(*months))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_incremental_prompts_resume_and_match_whole_table(spark, tmp_dir):
    from varzea.plans.prompting import incremental_prompts, whole_table_rules

    base = data_dir("sf0.001")
    work = os.path.join(tmp_dir, "inc")
    monitoring = Build(spark, base).monitoring_table
    first = sorted(tuple(r) for r in incremental_prompts(spark, monitoring, work).drop("steps").collect())
    # Simulate a stop before the last three months were committed.
    done = sorted(n for n in os.listdir(os.path.join(work, "done")) if not n.startswith("."))
    for name in done[-3:]:
        os.remove(os.path.join(work, "done", name))
    resumed = incremental_prompts(spark, monitoring, work)
    assert resumed.select("steps").distinct().collect()[0][0] == len(done)
    resumed = sorted(tuple(r) for r in resumed.drop("steps").collect())
    whole = sorted(tuple(r) for r in whole_table_rules(spark, base).collect())
    assert first == whole and resumed == whole


def test_incremental_prompts_follow_late_records(spark, tmp_dir):
    """A month in the middle changes, then is as before."""
    from varzea.plans.lookback import peak_columns, rule_codes, with_lookback
    from varzea.plans.prompting import incremental_prompts

    given = Build(spark, data_dir("sf0.001")).monitoring_table.cache()
    middle = sorted(r[0] for r in given.select("COMPETENCIA").distinct().collect())[-6]
    late = F.when(F.col("COMPETENCIA") == middle, F.col("TOTAL_PRODUCAO_AP") * 9 + 500).otherwise(F.col("TOTAL_PRODUCAO_AP"))
    for monitoring in (given, given.withColumn("TOTAL_PRODUCAO_AP", late), given):
        lb = with_lookback(monitoring)
        whole = rule_codes(lb).select("CNES", "COMPETENCIA", "alert_state").join(
            lb.select("CNES", "COMPETENCIA", *peak_columns(), "is_drop"), ["CNES", "COMPETENCIA"]
        )
        got = incremental_prompts(spark, monitoring, tmp_dir).drop("steps")
        want = sorted(map(tuple, whole.select(*got.columns).collect()), key=str)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_late_copy_of_corrected_rows_is_ignored(spark, tmp_dir):
    b = Build(spark, data_dir("sf0.001"))
    store = MonitoringStore(spark, os.path.join(tmp_dir, "m"), b)
    adm, prod = b.raw.admissions, b.raw.outpatient_production.limit(0)
    fewer = adm.filter(F.col("MES_CMPT") != "03")

    def admissions(table):
        return table.agg(F.sum("TOTAL_INTERNACOES")).first()[0]

    first = admissions(store.refresh(adm, prod, 1))
    corrected = admissions(store.refresh(fewer, prod, 1))
    assert corrected < first
    assert admissions(store.refresh(adm, prod, 2)) == corrected, "the old rows under another number"
    assert admissions(store.refresh(adm, prod, 1)) == first, "the same batch again takes them back"


def test_table_of_changes(spark, tmp_dir, monkeypatch):
    """A batch stores only its own keys; every third version holds all rows."""
    from varzea.streaming import sink

    monkeypatch.setattr(sink, "WHOLE_EVERY", 3)
    t = sink.UpsertTable(os.path.join(tmp_dir, "t"), ["k"])
    expected = {}
    for version, changes in enumerate([{"a": 1, None: 5}, {"b": 2}, {"a": 3}, {"c": 4}, {"a": None}]):
        expected |= changes
        t.upsert(spark.createDataFrame(list(changes.items()), "k string, x int"), version)
        assert {r.k: r.x for r in t.read(spark).collect()} == expected
    sizes = [t.read_version(spark, v).count() for v in t.committed(spark)]
    assert sizes == [2, 1, 3, 1, 1]
    assert {r.k: r.x for r in t.read(spark, before=1).collect()} == {"a": 1, None: 5}


def test_rows_of_one_large_file_are_dealt_before_a_partitioned_write(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        rows = spark.range(50_000).select("id", F.lit("2025-01").alias("a.month")).coalesce(1)
        sizes = in_parts(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, before)
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 25_000


def test_monthly_state_is_not_broadcast(spark):
    table = stored(Build(spark, data_dir("sf0.001")).monitoring_table, "monitoring")
    months = sorted(r[0] for r in table.select("COMPETENCIA").distinct().collect())[:2]
    first, second = (table.filter(F.col("COMPETENCIA") == m) for m in months)
    _, state = prompting._step(first, None, P.DEFAULT)
    out, _ = prompting._step(second, stored(state, "state"), P.DEFAULT)
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
