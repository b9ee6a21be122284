import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import data_dir
from varzea.operators.inference import generate_batch
from varzea.plans.assessments import assessment_resume, first_prompts, recovery_outcome_summary
from varzea.plans.prompting import prompt_dataset_job

# The made-up generator below travels to the Python workers with its code,
# since they cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROMPT_SCHEMA = (
    "id string, meta struct<cnes:string,municipality:string,competence:string,season:string,is_fluvial:boolean>, "
    "prompt string"
)


def meta(cnes, month):
    return (cnes, "Cidade", month, "Cheia", False)


def prompts(spark):
    return spark.createDataFrame(
        [("a", meta("1", "2025-01"), "pa"), ("e", meta("1", "2025-02"), ""), ("b", meta("1", "2025-03"), "pb"),
         ("c", meta("2", "2025-01"), "pc"), ("n", meta(None, "2025-01"), "pn"), ("z", meta("1", "2025-04"), None)],
        PROMPT_SCHEMA,
    )


def test_first_prompts_skips_empty_and_numbers_in_order(spark):
    got = [(r.position, r.id) for r in first_prompts(prompts(spark), 2).orderBy("position").collect()]
    assert got == [(1, "a"), (2, "b")]
    everything = [(r.position, r.id) for r in first_prompts(prompts(spark), 0).orderBy("position").collect()]
    assert everything == [(1, "a"), (2, "b"), (3, "c"), (4, "n")]


def test_first_positions_match_all_positions(spark):
    df = prompts(spark)
    small = sorted(tuple(r) for r in first_prompts(df, 3).select("position", "id").collect())
    big = sorted(tuple(r) for r in first_prompts(df, None).filter("position <= 3").select("position", "id").collect())
    assert small == big


class EchoGenerator:
    """Made-up generator for the test: replies with the prompt's length."""

    def generate(self, chats, max_new_tokens, temperature, top_p):
        out = []
        for chat in chats:
            text = chat[0]["content"]
            if text == "pc":
                raise RuntimeError("model failure")
            out.append(json.dumps({"nivel_alerta": "Baixo", "analise_situacional": str(len(text))}))
        return out


def test_generate_batch_one_reply_per_non_empty_prompt(spark):
    replies = generate_batch(prompts(spark), EchoGenerator, batch_size=1, partitions=3).collect()
    by_id = {r.id: r for r in replies}
    assert set(by_id) == {"a", "b", "c", "n"}
    assert by_id["c"].response_text is None and "model failure" in by_id["c"].error
    assert json.loads(by_id["a"].response_text)["analise_situacional"] == "2"
    assert by_id["a"].meta.cnes == "1"


def test_resume_and_outcomes(spark):
    p = prompts(spark)
    replies = generate_batch(p, EchoGenerator, batch_size=1).withColumn("attempt", F.lit(1))
    resume = {r.id: r.attempts for r in assessment_resume(p, replies).collect()}
    assert resume == {"c": 1}
    outcomes = {r.outcome: r.prompts for r in recovery_outcome_summary(p, replies.filter("id <> 'n'")).collect()}
    assert outcomes == {"direct": 2, "failed": 1, "pending": 1}


def test_prompt_dataset_records(spark):
    df = prompt_dataset_job(spark, data_dir("sf0.001"))
    rows = df.collect()
    assert len(rows) == len({r.id for r in rows})
    assert all(len(r.id) == 64 for r in rows)
    assert all(r.prompt and r.prompt.count("\n\n") >= 8 for r in rows)
    assert all(r.config.temperature == 0.2 and r.config.max_output_tokens == 1024 for r in rows)
    again = {r.id for r in prompt_dataset_job(spark, data_dir("sf0.001")).collect()}
    assert again == {r.id for r in rows}
    first = sorted(rows, key=lambda r: r.id)[0]
    assert first.meta.competence in first.prompt and first.meta.season in first.prompt


def test_run_assessments_end_to_end(spark, tmp_dir):
    import os

    path = os.path.join(tmp_dir, "prompts")
    prompts(spark).write.json(path)
    with open(os.path.join(path, "extra.json"), "w", encoding="utf-8") as f:
        f.write("{broken line made up for the test\n")
    out = os.path.join(tmp_dir, "out")
    from varzea.plans.assessments import run_assessments

    result = run_assessments(spark, path, EchoGenerator, out, limit=2)
    rows = {r.id: r for r in result.collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].response.nivel_alerta == "Baixo"
    assert "response_raw" not in result.columns or rows["a"].response_raw is None
    assert spark.read.json(os.path.join(out, "malformed_prompts")).count() == 1
