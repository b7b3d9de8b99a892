"""Physical plans: no Python in the hot path, no cartesian products, one scan where
one is enough, pruned columns and pushed filters."""

import re

import pytest

from marketlens.plans import feed_reports as FR
from marketlens.plans import industry_reports as IR
from marketlens.plans import prepare as P
from marketlens.plans import quality_reports as QR
from marketlens.plans import ticker_reports as TR

JOBS = [getattr(m, n) for m in (FR, IR, P, QR, TR) for n in sorted(dir(m)) if n.endswith("_job")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [TR.ticker_yearly_report_job, IR.industry_leaders_report_job,
                                 FR.ticker_report_from_feed_lines_job])
def test_single_scan(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_column_pruning(spark, data_root):
    plan = _plan(TR.yearly_price_range_job(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<ticker:string,low:double,high:double,date:date>"


def test_year_rebuild_filter_reaches_scan(spark, data_root):
    from pyspark.sql import functions as F
    from marketlens.sources.tables import Tables
    history = Tables(spark, f"{data_root}/sf0.001").ticker_history
    cond = (F.col("date") >= F.lit("2008-01-01").cast("date")) & (
        F.col("date") < F.lit("2009-01-01").cast("date"))
    from marketlens.operators.ticker import ticker_yearly_report
    plan = _plan(ticker_yearly_report(history.where(cond)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2008-01-01)" in plan


def test_flagship_shuffles_once_on_its_keys(spark, data_root):
    from marketlens.operators.ticker import ticker_yearly_report
    from marketlens.sources.tables import Tables
    plan = _plan(ticker_yearly_report(Tables(spark, f"{data_root}/sf0.001").ticker_history))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert [kind for kind, _ in exchanges] == ["hashpartitioning"]
    assert exchanges[0][1].startswith("ticker#") and "year#" in exchanges[0][1]
    assert "partial_min(" in plan and "Join" not in plan


def test_industry_report_rolls_up_without_a_join(spark, data_root):
    plan = _plan(IR.industry_leaders_report_job(spark, f"{data_root}/sf0.001"))
    keys = [k for kind, k in re.findall(r"Exchange (\w+)\(([^)]*)\)", plan) if kind == "hashpartitioning"]
    assert len(keys) == 2 and "ticker#" in keys[1] and "ticker#" not in keys[0]
    assert "Join" not in plan


@pytest.mark.parametrize("job", [TR.window_running_last_close_job, QR.duplicate_price_rows_job,
                                 FR.late_bar_corrections_job])
def test_one_shuffle_serves_both_steps(spark, data_root, job):
    # repeated rows are combined before they are dealt out, so each of the two shuffles reads an aggregate
    lines = _plan(job(spark, f"{data_root}/sf0.001")).split("\n")
    read = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert len(read) == 2 and all("Aggregate(key" in below for below in read)
    assert "functions=[partial_" in read[-1]
