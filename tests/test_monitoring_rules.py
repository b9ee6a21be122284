"""Hand-derived expectations for the facility-month aggregates and the
look-back rules, on small tables built here."""

import datetime

from pyspark.sql import functions as F

from varzea.operators.anomalies import consecutive_runs, group_zscore
from varzea.plans.lookback import with_lookback
from varzea.plans.monitoring import align_facts, facility_monthly_admissions, facility_monthly_production

ADM_SCHEMA = "CNES string, DIAG_PRINC string, DESC_DIAG string, DT_INTER date, TEMPO_PERMANENCIA int"


def adm_rows(spark, codes, month="2025-08"):
    d = datetime.date.fromisoformat(month + "-10")
    names = {"A010": "Tifoide", "B509": "Malaria F", "J189": "Pneumonia", "K802": "Colelitiase",
             "A009": "Colera", "A049": "Infeccao intestinal"}
    return spark.createDataFrame([("0000001", c, names.get(c, "Outro"), d, 2) for c in codes], ADM_SCHEMA)


def monthly(spark, codes):
    return facility_monthly_admissions(adm_rows(spark, codes)).collect()[0]


def test_sentinel_priority_beats_frequency(spark):
    row = monthly(spark, ["A010"] * 5 + ["B509"])
    assert row.SINAIS_FRACOS == "ALERT: Case(s) of Malária por Plasmodium falciparum"


def test_emerging_is_second_most_frequent(spark):
    row = monthly(spark, ["J189"] * 3 + ["K802"] * 2)
    assert row.SINAIS_FRACOS == "Emergentes: Colelitiase"
    assert row.DIAGNOSTICO_PREDOMINANTE == "Pneumonia"
    assert row.TOTAL_INTERNACOES == 5


def test_single_diagnosis_is_stable(spark):
    assert monthly(spark, ["J189"]).SINAIS_FRACOS == "Estável"


def test_ties_go_to_the_smaller_label(spark):
    row = monthly(spark, ["K802", "J189", "J189", "K802"])
    assert row.DIAGNOSTICO_PREDOMINANTE == "Colelitiase"
    assert row.SINAIS_FRACOS == "Emergentes: Pneumonia"


def test_waterborne_counts_and_predominant(spark):
    row = monthly(spark, ["A049", "A049", "A009", "J189", "J189", "J189"])
    assert row.INTERNACOES_HIDRICAS == 3
    assert row.DOENCA_HIDRICA_PREDOMINANTE == "Infeccao intestinal"
    assert row.ESTACAO_AMAZONICA == "Vazante"
    assert row.PERMANENCIA_MEDIA == 2.0


def test_production_predominant_by_rows_not_quantity(spark):
    df = spark.createDataFrame(
        [("0000001", "2025-03", "X", 100.0), ("0000001", "2025-03", "Y", 1.0), ("0000001", "2025-03", "Y", 1.0)],
        "CNES string, COMPETENCIA string, NO_PROCEDIMENTO string, QT_APROV double",
    )
    row = facility_monthly_production(df).collect()[0]
    assert row.TOTAL_PRODUCAO_AP == 102.0
    assert row.PROCEDIMENTO_AP_PREDOMINANTE == "Y"
    assert row.n_rows == 3


def test_production_only_month_survives_alignment(spark):
    adm = facility_monthly_admissions(adm_rows(spark, ["J189"], "2025-01"))
    prod = facility_monthly_production(
        spark.createDataFrame([("0000001", "2025-02", "X", 7.0)],
                              "CNES string, COMPETENCIA string, NO_PROCEDIMENTO string, QT_APROV double")
    )
    rows = {r.COMPETENCIA: r for r in align_facts(adm, prod).collect()}
    feb = rows["2025-02"]
    assert feb.TOTAL_INTERNACOES == 0 and feb.PERMANENCIA_MEDIA is None and feb.SINAIS_FRACOS == "Estável"
    assert rows["2025-01"].TOTAL_PRODUCAO_AP == 0.0


PANEL = (
    "CNES string, COMPETENCIA string, ESTACAO_AMAZONICA string, TOTAL_INTERNACOES long, "
    "DIAGNOSTICO_PREDOMINANTE string, SINAIS_FRACOS string, TOTAL_PRODUCAO_AP double, "
    "PROCEDIMENTO_AP_PREDOMINANTE string"
)


def panel(spark, cnes, months, prod, adm=None):
    adm = adm or [0] * len(months)
    return spark.createDataFrame(
        [(cnes, m, "Cheia", a, "D", "Estável", p, "P") for m, p, a in zip(months, prod, adm)], PANEL
    )


def lookback_of(df):
    return {(r.CNES, r.COMPETENCIA): r for r in with_lookback(df).collect()}


def test_history_is_previous_rows_whatever_the_gap(spark):
    rows = lookback_of(panel(spark, "1", ["2025-01", "2025-06", "2025-12"], [1.0, 2.0, 3.0]))
    hist = rows[("1", "2025-12")]._hist
    assert [h.COMPETENCIA for h in hist] == ["2025-01", "2025-06"]
    assert rows[("1", "2025-01")]._hist == [] and rows[("1", "2025-01")].hist_mean_production is None


def test_production_peaks(spark):
    cases = {"a": [20.0, 61.0], "b": [20.0, 60.0], "c": [10.0, 50.0], "d": [500.0]}
    df = None
    for cnes, hist in cases.items():
        months = [f"2025-0{i + 1}" for i in range(len(hist) + 1)]
        part = panel(spark, cnes, months, hist + [0.0])
        df = part if df is None else df.unionByName(part)
    rows = lookback_of(df)
    last = {c: rows[(c, f"2025-0{len(h) + 1}")] for c, h in cases.items()}
    assert last["a"]._prod_peak.TOTAL_PRODUCAO_AP == 61.0
    assert last["b"]._prod_peak is None and last["c"]._prod_peak is None and last["d"]._prod_peak is None


def test_admission_peaks(spark):
    df = panel(spark, "a", ["2025-01", "2025-02", "2025-03"], [0.0] * 3, [1, 6, 0]).unionByName(
        panel(spark, "b", ["2025-01", "2025-02", "2025-03"], [0.0] * 3, [1, 5, 0])
    )
    rows = lookback_of(df)
    assert rows[("a", "2025-03")]._adm_peak.TOTAL_INTERNACOES == 6
    assert rows[("b", "2025-03")]._adm_peak is None


def test_abrupt_drops(spark):
    df = (
        panel(spark, "a", ["2025-01", "2025-02", "2025-03"], [100.0, 100.0, 49.0])
        .unionByName(panel(spark, "b", ["2025-01", "2025-02", "2025-03"], [100.0, 100.0, 50.0]))
        .unionByName(panel(spark, "c", ["2025-01", "2025-02", "2025-03"], [50.0, 50.0, 0.0]))
    )
    rows = lookback_of(df)
    assert rows[("a", "2025-03")].is_drop
    assert not rows[("b", "2025-03")].is_drop and not rows[("c", "2025-03")].is_drop
    assert not rows[("a", "2025-01")].is_drop


def test_history_never_crosses_facilities(spark):
    df = panel(spark, "a", ["2025-01"], [10.0]).unionByName(panel(spark, "b", ["2025-02"], [10.0]))
    rows = lookback_of(df)
    assert rows[("b", "2025-02")]._hist == []


def test_group_zscore(spark):
    values = [("g1", 5.0), ("g2", 3.0), ("g2", 3.0)] + [("g3", v) for v in (0.0, 10.0, 10.0, 10.0, 10.0)]
    df = spark.createDataFrame(values, "g string, v double")
    out = group_zscore(df, "g", "v").collect()
    z = [(r.g, round(r.z, 3), r.is_outlier) for r in out]
    assert ("g1", 0.0, False) in z and z.count(("g2", 0.0, False)) == 2
    assert ("g3", -1.789, True) in z


def test_consecutive_runs(spark):
    df = spark.createDataFrame(
        [("a", m) for m in ("2024-11", "2024-12", "2025-01", "2025-03")] + [("b", "2025-05")], "CNES string, COMPETENCIA string"
    )
    runs = sorted(tuple(r) for r in consecutive_runs(df, "CNES", "COMPETENCIA").collect())
    assert runs == [("a", "2024-11", "2025-01", 3), ("a", "2025-03", "2025-03", 1), ("b", "2025-05", "2025-05", 1)]


def test_results_do_not_depend_on_partitioning(spark):
    df = adm_rows(spark, ["J189"] * 3 + ["K802"] * 2 + ["A009"])
    a = facility_monthly_admissions(df).collect()
    b = facility_monthly_admissions(df.repartition(7).orderBy(F.rand(3))).collect()
    assert a == b
