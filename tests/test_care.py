"""Stays, distances, outbreaks and forecasts on small rows made up for these tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from varzea.plans import core, forecast, outcomes, stays, territory

ADMISSION = "N_AIH string, CNES string, MUNIC_RES string, DIAG_PRINC string, DT_INTER string, DT_SAIDA string, MORTE string, ANO_CMPT string, MES_CMPT string"


def admission(number, cnes, first, last, died="0"):
    return (number, cnes, "130260", "A09", first, last, died, "2025", "06")


def test_beds_are_counted_by_day(spark):
    rows = [
        admission("1", "7", "20250130", "20250202"), admission("1", "7", "20250130", "20250202"),
        admission("2", "0000007 ", "20250131", "20250201"), admission("3", "7", "20250201", "20250201"),
        admission("4", "7", "20250210", "20250209"), admission("5", "8", "20250101", "20250102"), admission("6", None, "20250101", "20250102"),
    ]
    facilities = spark.createDataFrame([("0000007", 1.0), ("0000009", 1.0)], "CNES string, CAPACIDADE_REAL_SUS double")
    found = stays.bed_day_occupancy(spark.createDataFrame(rows, ADMISSION), facilities).collect()
    assert {tuple(r)[1:] for r in found} == {("2025-01", 3, 31.0, 3 / 31, 2, 1), ("2025-02", 1, 28.0, 1 / 28, 1, 0)}


def test_patients_are_followed_across_hospitals(spark):
    """Patient 1 moves twice (one record sent again), patient 2 returns after 30
    days, patient 3 dies, patient 4 has no complete follow-up."""
    rows = [
        admission("a", "1", "20250101", "20250105"), admission("a2", "1", "20250101", "20250105"),
        admission("b", "2", "20250106", "20250110"), admission("c", "1", "20250110", "20250111"),
        admission("d", "1", "20250201", "20250203"), admission("e", "1", "20250305", "20250306"),
        admission("f", "1", "20250201", "20250203", " 1"), admission("g", "3", "20250601", "20250602"),
        admission("h", "3", "20250201", None), admission("i", "3", "20250201", "20250202"),
    ]
    links = [("a", 1), ("a2", 1), ("b", 1), ("c", 1), ("d", 2), ("e", 2), ("f", 3), ("g", 4), ("h", 5), ("i", None)]
    sequence = stays.patient_stays(spark.createDataFrame(rows, ADMISSION), spark.createDataFrame(links, "N_AIH string, CO_PACIENTE long"))
    moved = {(r.from_cnes[-1], r.to_cnes[-1]): (r.transfers, r.patients, r.same_day) for r in stays.hospital_transfers(sequence).collect()}
    assert moved == {("1", "2"): (1, 1, 0), ("2", "1"): (1, 1, 1)}
    again = {r.CNES[-1]: (r.discharges, r.readmitted, r.same_hospital) for r in stays.readmissions(sequence).collect()}
    assert again == {"1": (3, 1, 1)}


def kilometres(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_places_equal_a_full_comparison(spark):
    """Crowded and lonely places, both sides of the date line, the poles, ties."""
    draw = np.random.default_rng(8)
    town = [(-3 + x, -60 + y) for x, y in draw.normal(0, 0.01, (150, 2))]
    world = [(float(x), float(y)) for x, y in zip(draw.uniform(-90, 90, 60), draw.uniform(-180, 180, 60))]
    edges = [(0.0, 179.9), (0.0, -179.9), (90.0, 0.0), (-90.0, 10.0), (10.0, 20.0), (10.0, 22.0), (10.0, 21.0)]
    points = [(float(a), float(b)) for a, b in town + world + edges]
    targets = [(*p, f"{i:04d}") for i, p in enumerate(points) if i % 2] + [(*points[1], "0000")]
    origins = points[::2]
    schema = "lat double, lon double"
    found = territory.nearest_places(spark.createDataFrame(origins, schema), spark.createDataFrame(targets, schema + ", name string"))
    best = {(r.lat, r.lon): (r.km, r.nearest) for r in found.collect()}
    assert len(best) == len(set(origins))
    for p in origins:
        km, name = min((kilometres(p, t[:2]), t[2]) for t in targets)
        assert best[p][0] == pytest.approx(km, abs=1e-6)
        assert best[p][1] == name or kilometres(p, next(t[:2] for t in targets if t[2] == best[p][1])) == pytest.approx(km, abs=1e-6)


def test_open_periods(spark):
    """Overlapping, unbounded and missing periods, and one that ended before."""
    facilities = spark.createDataFrame([(f"000000{i}",) for i in range(1, 6)], "CNES string")
    periods = [("1", "202501", "202502"), ("0000001", "202502", "202503"), ("2", None, "202502"), ("3", "202504", None), ("5", "202301", "202412")]
    found = territory.open_months(
        facilities, spark.createDataFrame(periods, "CNES string, MES_ATIVACAO string, MES_DESATIVACAO string"), F.lit(2025 * 12), F.lit(2025 * 12 + 3)
    )
    months = {}
    for r in found.collect():
        months.setdefault(r.CNES[-1], []).append(r["at"] - 2025 * 12 + 1)
    assert {k: sorted(v) for k, v in months.items()} == {"1": [1, 2, 3], "2": [1, 2], "3": [4], "4": [1, 2, 3, 4]}


@pytest.mark.parametrize("cases,signalled", [(8, False), (9, True)])
def test_outbreaks_exceed_the_expected_cases(spark, cases, signalled):
    """77 cases in the 90 days before make 5.99 expected, so more than 8.98 are
    needed. Older cases don't count."""
    week = dt.date(2025, 6, 2)
    before = [week - dt.timedelta(days=1 + i % 90) for i in range(77)] + [week - dt.timedelta(days=91)] * 50
    rows = [("130260 ", "A09", d) for d in before] + [("130260", "A091", week + dt.timedelta(days=i % 7)) for i in range(cases)]
    fact = spark.createDataFrame(rows, "MUNIC_RES string, DIAG_PRINC string, DT_INTER date")
    towns = spark.createDataFrame([("130260", "Manaus")], "CODUFMUN string, NO_MUNICIPIO string")

    def weeks(first_month):
        found = outcomes.weekly_outbreak_signals(fact, towns, F.lit(first_month)).filter(F.col("week_start") == week)
        return [(r.cases, r.NO_MUNICIPIO) for r in found.collect()]

    assert weeks("2025-01") == ([(cases, "Manaus")] if signalled else [])
    assert weeks("2025-04") == []


def test_equality_is_no_outbreak(spark):
    week = dt.date(2025, 6, 2)
    rows = [("1", "A09", week - dt.timedelta(days=1 + i)) for i in range(60)] + [("1", "A09", week)] * 7
    towns = spark.createDataFrame([], "CODUFMUN string, NO_MUNICIPIO string")

    def signals(cases):
        fact = spark.createDataFrame(rows + cases, "MUNIC_RES string, DIAG_PRINC string, DT_INTER date")
        return outcomes.weekly_outbreak_signals(fact, towns, F.lit("2025-01")).filter(F.col("week_start") == week).count()

    assert signals([]) == 0, "7 cases are exactly 1.5 times 60 * 7 / 90"
    assert signals([("1", "A09", week)]) == 1


def test_forecasts_see_earlier_months_only(spark):
    monitoring = core.monitoring_table_job(spark, data_dir("sf0.01")).select("CNES", "COMPETENCIA", "TOTAL_PRODUCAO_AP")
    latest = monitoring.agg(F.max("COMPETENCIA")).first()[0]
    given = {(r.CNES, r.COMPETENCIA): r for r in forecast.production_forecast(monitoring).collect()}
    assert len({m for _, m in given}) == 3 and all(r.predicted >= 0 for r in given.values())
    other = F.when(F.col("COMPETENCIA") == latest, F.col("TOTAL_PRODUCAO_AP") * 100 + 7).otherwise(F.col("TOTAL_PRODUCAO_AP"))
    changed = forecast.production_forecast(monitoring.withColumn("TOTAL_PRODUCAO_AP", other))
    for r in changed.collect():
        assert r.predicted == pytest.approx(given[r.CNES, r.COMPETENCIA].predicted)
    errors = forecast.forecast_errors(changed.sparkSession.createDataFrame(list(given.values()))).first()
    assert errors["predicted"] < errors["naive"]


def test_forecast_without_a_past(spark):
    rows = [("1", "2025-01", 10.0), ("1", "2025-02", 20.0), ("2", "2025-02", 5.0)]
    frame = spark.createDataFrame(rows, "CNES string, COMPETENCIA string, TOTAL_PRODUCAO_AP double")
    assert [(r.naive, round(r.predicted, 6)) for r in forecast.production_forecast(frame).collect()] == [(10.0, 10.0)]
    assert forecast.production_forecast(frame.limit(0)).count() == 0
