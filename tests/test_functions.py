import datetime

from pyspark.sql import functions as F

from varzea.functions import (
    compact_date,
    effective_capacity,
    facility_id,
    length_of_stay,
    month_key_from_compact,
    occupancy_rate,
    period_label,
    pressure_status,
    season_of_month,
    to_number,
    trimmed,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_facility_id_pads_short_ids_and_keeps_long_ones(spark):
    assert one_col(spark, [" 12345 ", "123456789", "0012345", "\t7\t"], facility_id) == [
        "0012345",
        "123456789",
        "0012345",
        "0000007",
    ]


def test_to_number_reads_plain_decimals_and_defaults_to_zero(spark):
    got = one_col(spark, ["x", None, " 3 ", "12.0", "1e2", "-1", "", "NaN", "1d", "Infinity"], to_number)
    assert got == [0.0, 0.0, 3.0, 12.0, 100.0, -1.0, 0.0, 0.0, 0.0, 0.0]


def test_compact_date_rejects_impossible_and_malformed_dates(spark):
    got = one_col(spark, ["20250230", "20250131", "00000000", "2025011", " 20250310", "", None], compact_date)
    assert got == [None, datetime.date(2025, 1, 31), None, None, None, None, None]


def test_season_of_month(spark):
    got = one_col(spark, [6, 7, 11, 12, None, 13, 0], season_of_month, "int")
    assert got == ["Cheia", "Vazante", "Vazante", "Cheia", "Indeterminado", "Indeterminado", "Indeterminado"]


def test_length_of_stay_clips_negative_and_missing(spark):
    df = spark.createDataFrame(
        [(datetime.date(2025, 1, 1), datetime.date(2025, 1, 4)),
         (datetime.date(2025, 1, 5), datetime.date(2025, 1, 1)),
         (datetime.date(2025, 1, 5), None)],
        "a date, d date",
    )
    assert [r[0] for r in df.select(length_of_stay("a", "d")).collect()] == [3, 0, 0]


def test_effective_capacity(spark):
    df = spark.createDataFrame([("M", 10.0, 0.0), ("D", 10.0, 0.0), ("E", 10.0, 4.0), (" M ", 6.0, 0.0)],
                               "g string, e double, s double")
    assert [r[0] for r in df.select(effective_capacity("g", "e", "s")).collect()] == [10.0, 0.0, 4.0, 6.0]


def test_pressure_status_first_match(spark):
    df = spark.createDataFrame(
        [(16, 10.0, 0.0), (15, 10.0, 0.0), (9, 10.0, 0.0), (8, 10.0, 0.0), (5, 0.0, 1.0)],
        "a long, cap double, prod double",
    )
    out = df.select(occupancy_rate("a", "cap").alias("r"), "prod").select(
        "r", pressure_status("r", "prod").alias("s")
    ).collect()
    assert [r.s for r in out] == ["Critical", "High", "High", "Indetermined", "Normal"]
    assert out[-1].r == 0.0


def test_month_key_from_compact(spark):
    got = one_col(spark, ["202507", " 20250799", "202513", "202500", "2025", "", None, "20251"], month_key_from_compact)
    assert got == ["2025-07", "2025-07", None, None, None, None, None, None]


def test_period_label(spark):
    got = one_col(spark, ["2025-02", "2024-12", "2025-00", "2025-13", "N/A", None], period_label)
    assert got == ["Fev / 2025", "Dez / 2024", None, None, None, None]


def test_trimmed_removes_tabs_and_spaces(spark):
    assert one_col(spark, ["\t a \n", "  ", None], trimmed) == ["a", "", None]


def test_sentinel_prefixes_of_any_length(spark):
    from varzea.functions import sentinel_prefix

    rows = spark.createDataFrame([("A001",), ("A010",), ("B5",), ("Z99",), (None,)], "d string")
    got = [r[0] for r in rows.select(sentinel_prefix("d", (("A001", "x"), ("A0", "y"), ("B", "z")))).collect()]
    assert got == ["A001", "A0", "B", None, None]
