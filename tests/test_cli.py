"""The command-line jobs parse their options and write their outputs."""

import os
import subprocess
import sys

from marketlens import cli
from marketlens.schemas import INDUSTRY_HISTORY

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_ticker_report_command(spark, scratch, data_root):
    out = f"{scratch}/report"
    cli.main(["ticker-report", "--input", f"{data_root}/sf0.001/ticker_history.parquet",
              "--output", out])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["ticker", "name", "year", "min_price", "max_price", "avg_volume",
                            "pct_change"]
    assert back.count() > 0


def test_industry_report_set_command(spark, scratch, data_root):
    out = f"{scratch}/set"
    cli.main(["industry-report-set", "--input", f"{data_root}/sf0.001/industry_history.parquet",
              "--output", out])
    for name in ("industry_change", "top_gainer", "volume_leader"):
        assert spark.read.option("header", True).csv(f"{out}/{name}").count() > 0
    assert INDUSTRY_HISTORY.fieldNames()[0] == "ticker"


def test_prepared_inputs_feed_every_report_command(spark, scratch, data_root):
    data, out = f"{data_root}/sf0.001", f"{scratch}/out"
    prices, companies = f"{data}/stock_prices.parquet", f"{data}/listed_companies.parquet"
    cli.main(["prepare", "--prices", prices, "--companies", companies, "--output", f"{out}/prepared"])
    tickers, industries = f"{out}/prepared/ticker_history", f"{out}/prepared/industry_history"
    tag = scratch.rsplit("-", 1)[1]
    commands = {
        "ticker-report": ["--input", tickers],
        "ticker-report-from-prices": ["--prices", prices, "--companies", companies],
        "ticker-report-windowed": ["--input", tickers, "--table", f"t_{tag}", "--table-location", f"{out}/t"],
        "ticker-report-reverse": ["--input", tickers],
        "industry-report": ["--input", industries],
        "industry-top-gainers": ["--input", industries, "--k", "3"],
        "industry-moves": ["--input", industries, "--table", f"i_{tag}", "--table-location", f"{out}/i"],
    }
    for name, options in commands.items():
        cli.main([name, *options, "--output", f"{out}/{name}"])
        assert spark.read.text(f"{out}/{name}").count() > 0, name
    assert sorted(spark.read.text(f"{out}/ticker-report").collect()) == sorted(
        spark.read.text(f"{out}/ticker-report-from-prices").collect())


def test_bar_check_command(spark, scratch, data_root, capsys):
    prices = f"{data_root}/odd/stock_prices.parquet"
    cli.main(["bar-check", "--prices", prices, "--passing", f"{scratch}/ok", "--quarantine", f"{scratch}/bad"])
    bad = spark.read.parquet(f"{scratch}/bad").count()
    assert spark.read.parquet(f"{scratch}/ok").count() + bad == spark.read.parquet(prices).count()
    assert sum(int(line.rsplit(": ", 1)[1]) for line in capsys.readouterr().out.splitlines() if "quarantined" in line) == bad


def test_report_table_is_rebuilt_by_a_new_process(spark, scratch, data_root):
    history, table = f"{data_root}/sf0.001/ticker_history.parquet", f"{scratch}/table"
    command = [sys.executable, "-m", "marketlens", "--master", "local[2]", "report-table", "--input", history,
               "--table", "yearly_report", "--table-location", table]
    subprocess.run(command, check=True, cwd=scratch, env={**os.environ, "PYTHONPATH": ROOT})
    before = sorted(map(tuple, spark.read.parquet(table).collect()), key=str)
    year = str(before[0][-1])
    subprocess.run([*command, "--years", year], check=True, cwd=scratch, env={**os.environ, "PYTHONPATH": ROOT})
    assert sorted(map(tuple, spark.read.parquet(table).collect()), key=str) == before
