"""Reply recovery and the dashboard feed. All replies below are made up for
the test, including the deliberately broken ones."""

import datetime

from varzea.operators.replies import recover_one
from varzea.plans.assessments import alert_feed, alert_recommendations, recovered_assessments

GOOD = '{"analise_situacional": "ok", "recomendacoes_prioritarias": ["a", "b"], "nivel_alerta": "Alto", "estrategia_logistica": "Remoção"}'


def test_recovery_outcomes():
    assert recover_one(GOOD)[0] == "direct"
    assert recover_one("```json\n" + GOOD + "\n```")[0] == "direct"
    assert recover_one("```\n" + GOOD + "```")[0] == "direct"
    assert recover_one("Segue a avaliação:\n" + GOOD + "\nObrigado.")[0] == "braces"
    assert recover_one("Não foi possível gerar a avaliação.")[0] == "raw"
    assert recover_one(GOOD[:40])[0] == "raw"


def test_json_rules():
    nan = recover_one('{"analise_situacional": NaN, "nivel_alerta": "Baixo"}')
    assert nan[0] == "direct" and nan[1] is None and nan[3] == "Baixo"
    dup = recover_one('{"nivel_alerta": "Baixo", "nivel_alerta": "Alto"}')
    assert dup[3] == "Alto"
    assert recover_one("{'nivel_alerta': 'Alto'}")[0] == "raw"
    twice = recover_one(GOOD + "\n" + GOOD)
    assert twice[0] == "raw"


def test_wrong_typed_fields_are_null():
    out = recover_one('{"analise_situacional": 3, "recomendacoes_prioritarias": "x", "nivel_alerta": ["Alto"]}')
    assert out == ("direct", None, None, None, None)
    keep_nulls = recover_one('{"recomendacoes_prioritarias": ["a", null]}')
    assert keep_nulls[2] == ["a", None]


OUT_SCHEMA = (
    "id string, meta struct<cnes:string,municipality:string,competence:string,season:string,is_fluvial:boolean>, "
    "attempt int, generated_at timestamp_ntz, response_text string, error string"
)


def outputs(spark):
    t = datetime.datetime(2026, 1, 5, 8, 0)
    meta = ("0000001", "Cidade", "2025-02", "Cheia", True)
    rows = [
        ("p1", meta, 1, t, "```json\n" + GOOD.replace("Alto", "Crítico") + "\n```", None),
        ("p1", meta, 2, t, GOOD, None),
        ("p2", meta, 1, t, None, "generation failed"),
        ("p3", (None, None, "2025-13", None, None), 1, t, "sem JSON", None),
        ("p4", meta, 2, t, '{"nivel_alerta": "alto", "recomendacoes_prioritarias": []}', None),
        ("p4", meta, 1, t, GOOD, None),
    ]
    return spark.createDataFrame(rows, OUT_SCHEMA)


def test_latest_successful_attempt_wins(spark):
    rec = {r.id: r for r in recovered_assessments(outputs(spark)).collect()}
    assert set(rec) == {"p1", "p3", "p4"}
    assert rec["p1"].nivel_alerta == "Alto" and rec["p1"].response_raw is None
    assert rec["p3"].outcome == "raw" and rec["p3"].response_raw == "sem JSON" and rec["p3"].nivel_alerta is None
    assert rec["p4"].nivel_alerta == "alto"


def test_alert_feed_classes(spark):
    feed = {r.id: r for r in alert_feed(recovered_assessments(outputs(spark))).collect()}
    assert feed["p1"].month_label == "Fev / 2025" and feed["p1"].unit_kind == "UBS Fluvial"
    assert feed["p4"].alert_class == "Baixo" and feed["p4"].nivel_alerta == "alto"
    assert feed["p4"].strategy_class == "Padrão"
    assert feed["p3"].parsed is False and feed["p3"].month_label is None
    assert feed["p3"].unit_kind == "Unidade Terrestre"


def test_recommendations_in_order(spark):
    recs = sorted(tuple(r) for r in alert_recommendations(recovered_assessments(outputs(spark))).collect())
    assert recs == [("p1", 1, "a"), ("p1", 2, "b")]
