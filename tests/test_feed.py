"""Feed validation agrees with a line-at-a-time CSV reader on real and made-up lines."""

import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions.csvline import csv_fields
from marketlens.operators import feed as FD
from marketlens.plans import feed_reports as FR
from marketlens.schemas import PRICE_FEED_LINES
from tests import feed_rules as ref

# Made-up delivery lines covering the tricky cases of the feed.
ODD_LINES = [
    "ticker,close,low,high,volume,date,name",
    "ticker,close,low,high,volume,date,name\r",
    "ticker,close,low",
    "",
    "AAA,10,8,11,100,2017-1-3,Alpha Inc.",
    'AAA, 15 , 13 ,\t16 , 300\t,2017-12-29,"Alpha, Inc."',
    'BBB,1,1,1,1,2017-01-03,"""Quoted"" Co"',
    "BBB,40,38,42,301,2017-01-03",
    "BBB,30,29,36,300,2017-12-29,Beta, Corp",
    "CCC,oops,3.5,5.5,20,2017-01-03,Gamma Ltd",
    "CCC,4,3,4.5,30,2017-02-30,Gamma Ltd",
    "CCC,4,3,4.5,30,20170203,Gamma Ltd",
    "CCC,4,3,4.5,30.5,2017-02-03,Gamma Ltd",
    "CCC,4,3,4.5,,2017-02-03,Gamma Ltd",
    "CCC,1e2,-3,+4.5,99999999999999999999,2017-02-03,Gamma Ltd",
    "CCC,.5,3.,4.5,-7,2016-02-29,Gamma Ltd\r",
    "tickerX,1,1,1,1,2017-01-03,Prefix Co",
    "DDD,1,1,1,1,2017-01-03,Café S.A.",
    ",,,,,,",
    "EEE,NaN,1,1,1,2017-01-03,Not a number",
]


def _lines_df(spark, lines):
    rows = [(i, "incoming/2017/01/03/bars-000.csv", i, datetime.datetime(2017, 1, 3, 18), line)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, PRICE_FEED_LINES)


def _check(spark, lines_df):
    got = {r["line_id"]: r for r in FD.classify_feed_lines(lines_df).collect()}
    for row in lines_df.collect():
        status, reason, bar = ref.classify(row["line"])
        g = got[row["line_id"]]
        assert (g["status"], g["reason"]) == (status, reason), row["line"]
        if bar:
            assert tuple(g[c] for c in FD.BAR_COLUMNS) == bar, row["line"]


def test_made_up_lines(spark):
    _check(spark, _lines_df(spark, ODD_LINES))


def test_field_count_matches_csv_reader(spark):
    df = _lines_df(spark, ODD_LINES).select("line_id", "line", F.size(csv_fields("line")).alias("n"))
    for r in df.collect():
        text, fields = ref.split(r["line"])
        if r["line"].endswith("\r") and text != r["line"]:
            continue
        assert r["n"] == len(fields), r["line"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_real_feed_lines(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/price_feed_lines.parquet")
    _check(spark, lines)


def test_every_line_is_header_accepted_or_rejected(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/price_feed_lines.parquet")
    profile = FR.feed_delivery_profile(lines).agg(
        F.sum("n_lines"), F.sum("n_headers"), F.sum("n_accepted"), F.sum("n_rejected")).first()
    assert profile[0] == lines.count() == profile[1] + profile[2] + profile[3]
    assert FD.accepted_bars(lines).count() == profile[2]
    assert FD.rejected_lines(lines).count() == profile[3]


def test_report_lines_format(spark):
    # Made-up bars: a quoted name and values that show half-to-even rounding.
    lines = _lines_df(spark, [
        'ABCD,2.675,0.125,9.5,10,2011-01-03,"Alpha, ""A"" Co"',
        'ABCD,3,2.675,9.5,11,2011-06-01,"Alpha, ""A"" Co"',
        "ZERO,0,0,1,5,2012-01-03,Zero Co",
        "ZERO,1,0,1,6,2012-02-03,Zero Co",
    ])
    rows = {r["ticker"]: r["report_line"] for r in FR.ticker_report_from_feed_lines(lines).collect()}
    assert rows["ABCD"] == 'ABCD,2011,"Alpha, ""A"" Co",0.12,9.50,10.50,12.15'
    assert rows["ZERO"] == "ZERO,2012,Zero Co,0.00,1.00,5.50,"


def test_dirty_file_splits_three_accepted_four_rejected(spark):
    # Made-up delivered file with a repeated header and malformed lines.
    lines = [
        "ticker,close,low,high,volume,date,name",
        "AAA,10,8,11,100,2017-1-3,Alpha Inc.",
        'AAA, 15 , 13 , 16 , 300 ,2017-12-29,"Alpha, Inc."',
        "ticker,close,low,high,volume,date,name",
        "BBB,40,38,42,301,2017-01-03",
        "BBB,30,29,36,300,2017-12-29,Beta, Corp",
        "CCC,oops,3.5,5.5,20,2017-01-03,Gamma Ltd",
        "CCC,4,3,4.5,30,2017-02-30,Gamma Ltd",
        "tickerX,1,1,1,1,2017-01-03,Prefix Co",
    ]
    c = FD.classify_feed_lines(_lines_df(spark, lines)).orderBy("line_id").collect()
    assert [r["status"] for r in c].count("accepted") == 3
    assert [r["reason"] for r in c if r["status"] == "rejected"] == [
        "field_count", "field_count", "bad_number", "bad_date"]
    assert [r["name"] for r in c if r["status"] == "accepted"] == ["Alpha Inc.", "Alpha, Inc.", "Prefix Co"]
