"""Hostile replies, failing generators, and ranks that must follow from the data."""

import pytest
from pyspark.sql import functions as F

from varzea.operators.aggregates import box_plot
from varzea.operators.inference import generate_batch
from varzea.operators.replies import recover_one
from varzea.plans.assessments import first_prompts
from varzea.plans.cleaning import production_fact


def test_any_reply_gets_an_outcome():
    """Made-up replies that strict parsers stumble over."""
    cut_off = recover_one('{"nivel_alerta": "alto \\ud83d"}')
    assert (cut_off[0], cut_off[3]) == ("direct", "alto �")
    assert recover_one("[" * 100_000)[0] == "raw"
    assert recover_one('{"x": ' + "9" * 5_000 + "}")[0] == "direct"


def test_one_bad_prompt_costs_one_reply(spark):
    """Made-up prompts for a generator that fails on some of them."""

    class Fussy:
        def generate(self, chats, *settings):
            said = [c[0]["content"] for c in chats]
            if "bad" in said:
                raise RuntimeError("no")
            return said if "short" not in said else said[1:]

    meta = "struct<cnes:string,municipality:string,competence:string,season:string,is_fluvial:boolean>"
    rows = [(str(i), None, p) for i, p in enumerate(["a", "bad", "b", "short", "c"])]
    prompts = spark.createDataFrame(rows, f"id string, meta {meta}, prompt string").coalesce(1)
    found = {r["id"]: (r["response_text"], r["error"]) for r in generate_batch(prompts, lambda: Fussy()).collect()}
    assert [found[i][0] for i in "024"] == ["a", "b", "c"]
    assert found["1"] == (None, "RuntimeError: no") and found["3"][1].startswith("ValueError")


def test_positions_are_complete(spark):
    meta = F.struct((F.col("n") % 97).cast("string").alias("cnes"), (F.col("n") % 7).cast("string").alias("competence"))
    prompts = spark.range(60_000).select(F.col("id").alias("n")).select(F.col("n").cast("string").alias("id"), meta.alias("meta"), F.lit("p").alias("prompt"))
    found = first_prompts(prompts, None).agg(F.countDistinct("position").alias("d"), F.min("position").alias("a"), F.max("position").alias("b")).first()
    assert tuple(found) == (60_000, 1, 60_000)
    assert sorted(r["position"] for r in first_prompts(prompts, 50).collect()) == list(range(1, 51))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_box_plot_with_a_dominant_value(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(10_001).select(F.lit("g").alias("g"), F.greatest(F.col("id") - 5_000, F.lit(0)).alias("v"))
        row = box_plot(values, "g", "v").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (row["n"], row["q1"], row["median"], row["q3"], row["outliers"]) == (10_001, 0.0, 0.0, 2_500.0, 0)


def test_marker_without_name_keeps_its_rows(spark):
    """Invented production rows of a marker that the dictionary lacks."""
    from varzea.profile import DEFAULT

    columns = ["CODUNI", "UFMUN", "DT_ATEND", "CMP", "PROC_ID", "CIDPRI", "QT_APROV", "VL_APROV"]
    rows = [("1", "130260", "202501", "202501", m, "0000", "2", "1.0") for m in DEFAULT.markers[:2]]
    raw = spark.createDataFrame(rows, columns)
    names = spark.createDataFrame([(DEFAULT.markers[0], "known")], "PROC_ID string, NO_PROCEDIMENTO string")
    assert {r["NO_PROCEDIMENTO"] for r in production_fact(raw, names).collect()} == {"known", None}
