"""CSV scans and sinks, catalog tables and the job entry points, on temporary folders."""

import datetime
import os

from pyspark.sql import functions as F

from marketlens.plans import feed_reports as FR
from marketlens.plans import prepare as P
from marketlens.plans import ticker_reports as TR
from marketlens.schemas import INDUSTRY_HISTORY, STOCK_PRICES, TICKER_HISTORY
from marketlens.sources import csvio
from marketlens.sources.catalog import load_table
from tests import fixtures
from tests.compare import assert_same_rows, rows_of_spark

D = datetime.date

# Made-up rows with names that need quoting and blanks that must survive.
TRICKY = [
    ("AAA", 1.5, 1.0, 2.0, 10, D(2017, 1, 3), 'Alpha, "The" Co'),
    ("BBB", None, 1.0, 2.0, None, D(2017, 1, 4), "  Padded  "),
    ("CCC", 2.0, 1.0, 2.0, 3000000000, D(2017, 1, 5), None),
    ("DDD", 2.0, 1.0, 2.0, 1, D(2017, 1, 6), "Café S.A."),
]


def test_csv_folder_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, TICKER_HISTORY)
    path = f"{scratch}/out"
    spark.range(2).selectExpr("'stale' AS x").write.text(path)
    csvio.write_csv_folder(df, path, header=False)
    back = csvio.read_csv_typed(spark, path, TICKER_HISTORY, header=False)
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))


def test_single_file_with_header(spark, scratch):
    df = spark.createDataFrame(TRICKY, TICKER_HISTORY).repartition(3)
    path = f"{scratch}/one"
    csvio.write_single_csv(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(f"{path}/{parts[0]}") as fh:
        assert fh.readline().rstrip("\n") == "ticker,close,low,high,volume,date,name"
    back = csvio.read_csv_typed(spark, f"{path}/{parts[0]}", TICKER_HISTORY)
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))


def test_inferred_scan_with_null_tokens(spark, scratch):
    path = f"{scratch}/prices.csv"
    with open(path, "w") as fh:
        # Made-up price file with null tokens in several spellings and a ticker 'NA'.
        fh.write("ticker,open,close,adj_close,low,high,volume,date\n")
        fh.write("NA,1.5,N/A,1.0,1.0,2.0,100,2017-01-03\n")
        fh.write("BBB,,2.0,NaN,1.0,2.0,3000000000,2017-01-04\n")
        fh.write("CCC,2.0,2.5,null,1.0,None,nan,2017-01-05\n")
    df = csvio.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "double", "double", "double", "double", "double", "bigint", "date"]
    rows = {r["ticker"]: r for r in df.collect()}
    assert rows["NA"]["close"] is None and rows["NA"]["open"] == 1.5
    assert rows["BBB"]["open"] is None and rows["BBB"]["volume"] == 3000000000
    assert rows["CCC"]["high"] is None and rows["CCC"]["volume"] is None


def test_table_load_replaces(spark, scratch):
    rows = spark.createDataFrame(
        [("AAA", D(2017, 1, 3), 1.0, 1.0, "OIL", "ENERGY", 5)] * 2, INDUSTRY_HISTORY)
    for _ in range(2):
        load_table(spark, rows, "test_industry_input", f"{scratch}/table")
    assert spark.table("test_industry_input").count() == 2


def test_report_table_rebuild_keeps_other_years(spark, scratch, data_root):
    from marketlens.sources.tables import Tables
    history = Tables(spark, f"{data_root}/sf0.001").ticker_history
    spark.sql("DROP TABLE IF EXISTS test_report_table")
    TR.build_report_table(spark, history, "test_report_table", f"{scratch}/report")
    years = [r["year"] for r in spark.table("test_report_table").select("year").distinct().collect()]
    TR.rebuild_report_years(history, "test_report_table", years[:1])
    assert_same_rows(rows_of_spark(spark.table("test_report_table").select(*TR.REPORT_COLUMNS)),
                     rows_of_spark(TR.ticker_yearly_report_job(spark, f"{data_root}/sf0.001")))


def test_ticker_report_job_writes_and_replaces(spark, scratch):
    src = f"{scratch}/history.csv"
    csvio.write_single_csv(spark.createDataFrame(TRICKY, TICKER_HISTORY), src)
    out = f"{scratch}/report"
    for _ in range(2):
        report = TR.run_ticker_yearly_report(spark, src, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == TR.REPORT_COLUMNS
    assert back.count() == report.count() == 4


def test_preparation_job(spark, scratch):
    prices, companies = f"{scratch}/prices.csv", f"{scratch}/companies.csv"
    csvio.write_single_csv(fixtures.prices(spark), prices)
    csvio.write_single_csv(fixtures.companies(spark), companies)
    written = P.run_preparation(spark, prices, companies, f"{scratch}/prepared", sample_rows=3)
    th = spark.read.parquet(written["ticker_history"])
    assert th.count() == 10
    sample = csvio.read_csv_typed(spark, written["ticker_history_sample"], TICKER_HISTORY).collect()
    assert [(r["ticker"], r["date"]) for r in sample] == [
        ("AAA", D(2017, 1, 3)), ("AAA", D(2017, 6, 15)), ("AAA", D(2017, 12, 29))]
    assert STOCK_PRICES.fieldNames()[0] == "ticker"


def test_feed_report_job(spark, scratch, data_root):
    out = f"{scratch}/lines"
    counts = FR.run_ticker_report_from_feed_lines(
        spark, f"{data_root}/odd/price_feed_lines.parquet", out)
    rejected = FR.csv_rejected_rows_job(spark, f"{data_root}/odd").groupBy("reason").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, rejected.collect()))
    lines = spark.read.text(out)
    assert lines.count() == FR.ticker_report_from_feed_lines_job(spark, f"{data_root}/odd").count()
    assert lines.where(F.col("value").contains(",")).count() == lines.count()


def test_feed_validation_job(spark, scratch, data_root):
    lines = f"{data_root}/odd/price_feed_lines.parquet"
    counts = {r["reason"]: r["n_lines"] for r in FR.run_feed_validation(
        spark, lines, f"{scratch}/bars", f"{scratch}/quarantine").collect()}
    bars = spark.read.parquet(f"{scratch}/bars")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == sum(counts.values())
    expected = FR.csv_ingest_validated_job(spark, f"{data_root}/odd")
    assert_same_rows(rows_of_spark(bars), rows_of_spark(expected))


def test_bar_check_job(spark, scratch, data_root):
    from marketlens.plans import quality_reports as QR
    prices = f"{data_root}/odd/stock_prices.parquet"
    counts = QR.run_bar_check(spark, prices, f"{scratch}/ok", f"{scratch}/bad").collect()
    ok, bad = spark.read.parquet(f"{scratch}/ok"), spark.read.parquet(f"{scratch}/bad")
    assert ok.count() + bad.count() == spark.read.parquet(prices).count()
    assert bad.count() == sum(r["n_rows"] for r in counts)
    assert ok.columns == STOCK_PRICES.fieldNames()


def test_catalog_report_jobs_rerun_to_the_same_result(spark, scratch, data_root):
    from marketlens.plans import industry_reports as IR
    th = f"{data_root}/sf0.001/ticker_history.parquet"
    ih = f"{data_root}/sf0.001/industry_history.parquet"
    for _ in range(2):
        windowed = TR.run_ticker_yearly_report_windowed(
            spark, th, f"{scratch}/windowed", "test_ticker_input", f"{scratch}/ticker_input")
        moves = IR.run_industry_moves_report(
            spark, ih, f"{scratch}/moves", "test_industry_moves_input", f"{scratch}/industry_input")
    assert spark.table("test_ticker_input").count() == spark.read.parquet(th).count()
    assert spark.read.option("header", True).csv(f"{scratch}/windowed").count() == windowed.count()
    assert spark.read.option("header", True).csv(f"{scratch}/moves").count() == moves.count() <= 10


def test_reverse_report_job_writes_headerless_csv(spark, scratch, data_root):
    out = f"{scratch}/reverse"
    report = TR.run_ticker_yearly_report_reverse(
        spark, f"{data_root}/sf0.001/ticker_history.parquet", out)
    back = spark.read.csv(out)
    assert back.count() == report.count()
    assert back.first()[0] != "ticker"


def test_read_input_chooses_the_format(spark, scratch, data_root):
    from marketlens.sources.tables import read_input
    parquet = f"{data_root}/sf0.001/ticker_history.parquet"
    csv_file = f"{scratch}/history.csv"
    csv_dir = f"{scratch}/history_folder"
    history = spark.read.parquet(parquet)
    csvio.write_single_csv(history, csv_file)
    csvio.write_csv_folder(history, csv_dir, header=True)
    expected = rows_of_spark(history)
    assert_same_rows(rows_of_spark(read_input(spark, parquet, "ticker_history")), expected)
    assert_same_rows(rows_of_spark(read_input(spark, csv_file, "ticker_history")), expected)
    assert_same_rows(rows_of_spark(read_input(spark, csv_dir, "ticker_history", fmt="csv")), expected)


def test_report_table_follows_its_input(spark, scratch):
    from marketlens.plans import ticker_reports as TR
    rows = fixtures.ticker_history(spark) if hasattr(fixtures, "ticker_history") else spark.createDataFrame(
        [("AAA", 1.0, 1.0, 1.0, 5, D(y, 1, 4), "A") for y in (2015, 2016, 2017)], TICKER_HISTORY)
    years = sorted(r[0] for r in rows.selectExpr("year(date)").distinct().collect())
    spark.sql("DROP TABLE IF EXISTS report_follows")
    TR.build_report_table(spark, rows, "report_follows", f"{scratch}/t")
    # a chosen year without data loses its rows
    TR.rebuild_report_years(rows.where(f"year(date) <> {years[-1]}"), "report_follows", [years[-1]])
    assert sorted({r["year"] for r in spark.table("report_follows").collect()}) == years[:-1]
    # a table that the catalog has forgotten is opened with its partitions
    spark.sql("DROP TABLE report_follows")
    TR.rebuild_report_years(rows, "report_follows", [years[-1]], f"{scratch}/t")
    assert sorted({r["year"] for r in spark.table("report_follows").collect()}) == years
    # a full build replaces everything
    TR.build_report_table(spark, rows.where(f"year(date) = {years[0]}"), "report_follows", f"{scratch}/t")
    assert {r["year"] for r in spark.table("report_follows").collect()} == {years[0]}


def test_mixed_dates_stay_text(spark, scratch):
    spark.createDataFrame([("A", "2017-01-04"), ("B", "03/01/2017"), ("C", "2017-1-4")], "ticker string, date string") \
        .write.option("header", True).csv(f"{scratch}/mixed")
    got = csvio.read_csv_inferred(spark, f"{scratch}/mixed")
    assert {r["date"] for r in got.collect()} == {"2017-01-04", "03/01/2017", "2017-1-4"}


def test_inference_tries_dates_only_where_one_can_be(spark, scratch, monkeypatch):
    # invented values: numbers and words with hyphens, a repeated row, a column without values
    rows = [("NA", "-1.5e-5", "2017-01-04", "a-b-c", None, "-7"), ("NA", "-1.5e-5", "2017-01-04", "a-b-c", None, "-7"),
            ("2017-01-04", "2", None, "2017-01-04", None, "8"), (None, None, "0099-12-31", "2017-02-30", None, None)]
    columns = ["ticker", "number", "day", "word", "nothing", "whole"]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.option("header", True).csv(f"{scratch}/kinds")
    frame, made = type(spark.range(0)), []
    agg = frame.agg
    monkeypatch.setattr(frame, "agg", lambda self, *exprs: made.append(agg(self, *exprs)) or made[-1])
    got = csvio.read_csv_inferred(spark, f"{scratch}/kinds")
    assert [kind for _, kind in got.dtypes] == ["string", "double", "date", "string", "string", "bigint"]
    day = D(2017, 1, 4)
    assert_same_rows(rows_of_spark(got), rows_of_spark(spark.createDataFrame(
        [("NA", -1.5e-5, day, "a-b-c", None, -7)] * 2 + [("2017-01-04", 2.0, None, "2017-01-04", None, 8),
                                                        (None, None, D(99, 12, 31), "2017-02-30", None, None)], got.schema)))
    assert len(made) == 1 and [c for c in made[0].columns if c.startswith("ticker")] == ["ticker__n"]


def test_numbers_with_a_carriage_return_are_rejected(spark):
    from marketlens.functions.csvline import parse_decimal, parse_whole
    df = spark.createDataFrame([("1\r",), ("120\n",), ("7",)], "x string")
    assert [tuple(r) for r in df.select(parse_decimal("x"), parse_whole("x")).collect()] == [
        (None, None), (None, None), (7.0, 7)]
