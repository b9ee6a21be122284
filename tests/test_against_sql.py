"""Every job that has reference SQL gives the same rows as DuckDB running that
SQL over the same tables (doubles rounded, row order ignored)."""

import pytest

from conftest import data_dir
from oracle import assert_same
from varzea.plans import assessments, audits, core, lookback, outcomes, prompting, reports, stays, territory

JOBS = []
for module in (core, reports, lookback, audits, assessments, prompting, stays, territory, outcomes):
    for name in sorted(dir(module)):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower() + "_job"):
            JOBS.append((module, name[:-4].lower()))

SLOW = {"incremental_monthly_prompts"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", JOBS, ids=[j for _m, j in JOBS])
def test_job_matches_sql(spark, module, job, dataset):
    if job in SLOW and dataset != "sf0.001":
        pytest.skip("month-by-month job: one data set is enough")
    base = data_dir(dataset)
    df = getattr(module, job + "_job")(spark, base)
    assert_same(df, getattr(module, job.upper() + "_SQL"), base)


def test_monitoring_keys_are_unique(spark):
    m = core.monitoring_table_job(spark, data_dir("sf0.01"))
    assert m.count() == m.select("CNES", "COMPETENCIA").distinct().count()
    assert m.filter("NO_MUNICIPIO IS NULL OR NO_ESTABELECIMENTO IS NULL").count() == 0


def test_alignment_preserves_totals(spark):
    from pyspark.sql import functions as F

    from varzea.plans.build import Build
    from varzea.plans.monitoring import align_facts

    b = Build(spark, data_dir("sf0.01"))
    rows = align_facts(b.facility_monthly_admissions, b.facility_monthly_production)
    got = rows.agg(F.sum("TOTAL_INTERNACOES"), F.sum("TOTAL_PRODUCAO_AP")).collect()[0]
    want_a = b.admissions_fact.count()
    want_p = b.production_fact.agg(F.sum("QT_APROV")).collect()[0][0]
    assert got[0] == want_a and abs(got[1] - want_p) < 1e-6
