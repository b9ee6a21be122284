"""Replies against rules and figures, and prompts renewed after an extract. All
replies are made up for these tests."""

import json
import math
import os

from pyspark.sql import functions as F

from conftest import data_dir
from varzea.plans import prompting, reviews
from varzea.plans.assessments import recovered_assessments
from varzea.plans.build import Build
from varzea.sources.files import META_TYPE

GOOD = {"analise_situacional": "Estável.", "recomendacoes_prioritarias": ["a", "b", "c"], "nivel_alerta": "Baixo", "estrategia_logistica": "Remoção"}
REPLIES = {
    "good": (json.dumps(GOOD), "2"),
    "fenced": ("Segue: " + json.dumps(GOOD), "2"),
    "prose": ("Sem dados.", "2"),
    "low": (json.dumps(GOOD), " 1 "),
    "high": (json.dumps(GOOD | {"nivel_alerta": "Alto"}), "1"),
    "empty": (json.dumps({"analise_situacional": " ", "recomendacoes_prioritarias": ["a", "", "c"], "nivel_alerta": "alto"}), None),
    "many": (json.dumps(GOOD | {"recomendacoes_prioritarias": list("abcd"), "estrategia_logistica": "Remoção "}), "2"),
}


def replies(spark):
    rows = [(i, (cnes, "Manaus", "2025-05", "Cheia", False), 1, text) for i, (text, cnes) in REPLIES.items()]
    return recovered_assessments(spark.createDataFrame(rows, f"id string, meta {META_TYPE.simpleString()}, attempt int, response_text string"))


def lookback(spark):
    rows = [("0000001", "2025-05", None, None, True, "High"), ("0000002", "2025-05", None, None, False, None)]
    return spark.createDataFrame(rows, "CNES string, COMPETENCIA string, _prod_peak string, _adm_peak string, is_drop boolean, STATUS_PRESSAO string")


def test_broken_rules(spark, tmp_dir):
    recovered = replies(spark)
    checked = reviews.assessment_rule_check(recovered, lookback(spark))
    found = {r.id: r for r in checked.collect()}
    assert {i: r.violations for i, r in found.items()} == {
        "good": [], "fenced": ["format"], "prose": ["format"], "low": ["understated"], "high": [],
        "empty": ["analysis", "actions", "level", "strategy"], "many": ["actions", "strategy"],
    }
    assert {i for i, r in found.items() if r.accepted} == {"good", "high"}
    assert {i for i, r in found.items() if r.anomaly} == {"low", "high"}
    reviews.write_reviewed(recovered, checked, tmp_dir)
    assert {r.id for r in spark.read.json(os.path.join(tmp_dir, "accepted")).collect()} == {"good", "high"}
    kept = {r.id: r.violations for r in spark.read.json(os.path.join(tmp_dir, "quarantine")).collect()}
    assert len(kept) == 5 and kept["low"] == ["understated"]


def test_alerts_against_pressure(spark):
    found = {(r.STATUS_PRESSAO, r.alert_class): (r.assessments, round(r.share, 3), r.drops) for r in reviews.alert_vs_pressure(replies(spark), lookback(spark)).collect()}
    assert found == {("High", "Baixo"): (1, 0.5, 1), ("High", "Alto"): (1, 0.5, 1), (None, "Baixo"): (4, 1.0, 0)}


def test_prompts_made_out_of_date(spark, tmp_dir):
    """The reasons follow from the two monitoring tables, row by row."""
    build = Build(spark, data_dir("sf0.001"))
    month = "2025-09"
    renewals, records = prompting.prompts_to_renew(build, month)

    def monitoring(*operators):
        facts = []
        for source, raw in (("admissions", build.raw.admissions), ("production", build.raw.outpatient_production)):
            facts.append(raw.filter(prompting.extract_of(raw, source).isin(*operators)))
        rows = build.monitoring_from(
            prompting.admissions_fact(facts[0], build.diagnosis_dictionary), prompting.production_fact(facts[1], build.procedure_dictionary)
        )
        return {(r.CNES, r.COMPETENCIA): r.asDict() for r in rows.collect()}

    earlier = ["", *[f"2025-{m:02d}" for m in range(1, 9)]]
    before, after = monitoring(*earlier), monitoring(*earlier, month)

    def same(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9))

    expected = {}
    for key, row in after.items():
        if key not in before:
            expected[key] = "new"
        elif not all(same(v, before[key][c]) for c, v in row.items()):
            expected[key] = "changed"
    own = dict(expected)
    for cnes, competence in after:
        past = sorted(m for c, m in after if c == cnes and m < competence)[-2:]
        if (cnes, competence) not in own and any((cnes, m) in own for m in past):
            expected[cnes, competence] = "history"
    assert {(r.CNES, r.COMPETENCIA): r.reason for r in renewals.collect()} == expected
    assert {"new", "changed"} <= set(expected.values())
    prompting.write_prompt_dataset(records, os.path.join(tmp_dir, "prompts"))
    written = spark.read.json(os.path.join(tmp_dir, "prompts"))
    assert written.count() == len(expected) and written.filter(F.col("prompt").contains("ã")).count() > 0
    assert prompting.prompts_to_renew(build, "2031-01")[0].count() == 0
