"""Command-line entry points of the report jobs.

    python -m marketlens <job> [options]

Every job reads its inputs from the given paths (headered CSV when the path ends
in .csv, Parquet otherwise) and writes to the given output folder, replacing
what an earlier run wrote there.
"""

from __future__ import annotations

import argparse

from marketlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlens", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    p.add_argument("--shuffle-partitions", type=int, default=None,
                   help="initial shuffle partitions; adaptive execution merges small ones, "
                        "so set this for the largest row-level shuffle (inputs / 128 MB)")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, help_text, *args):
        s = sub.add_parser(name, help=help_text)
        for a in args:
            s.add_argument(f"--{a}", required=a not in ("years", "k", "delay", "report"))
        if "checkpoint" in args:
            s.add_argument("--files-per-batch", type=int, default=1000, help="files that one micro-batch takes")
            s.add_argument("--keep-running", action="store_true",
                           help="wait for further files instead of ending with the backlog")
        return s

    job("prepare", "clean companies, join prices, write both report inputs and samples",
        "prices", "companies", "output")
    job("bar-check", "split raw prices into plausible bars and a quarantine with reasons",
        "prices", "passing", "quarantine")
    job("ticker-report", "per-ticker yearly report (headered CSV)", "input", "output")
    job("ticker-report-from-prices", "ticker report straight from raw prices and companies",
        "prices", "companies", "output")
    job("ticker-report-windowed", "catalog-table variant of the ticker report",
        "input", "output", "table", "table-location")
    job("ticker-report-reverse", "reversed-change ticker report (headerless CSV)", "input", "output")
    job("report-table", "build the year-partitioned report table, or rebuild --years",
        "input", "table", "table-location", "years")
    job("industry-report", "industry leaders report (headered CSV)", "input", "output")
    job("industry-top-gainers", "top industry-years by top gainer change", "input", "output", "k")
    job("industry-moves", "catalog-table industry report of tied volume leaders",
        "input", "output", "table", "table-location", "k")
    job("industry-report-set", "industry change, top gainer and volume leader as three folders",
        "input", "output")
    job("feed-validate", "validate feed lines into typed bars and a quarantine of bad lines",
        "lines", "bars", "quarantine")
    job("feed-report", "validate feed lines and write formatted ticker report lines",
        "lines", "output")
    job("feed-ingest", "stream landed feed files into bars and quarantine tables",
        "landing", "bars", "quarantine", "checkpoint")
    job("feed-upsert", "stream landed feed files into current bars (and the yearly report state)",
        "landing", "bars", "checkpoint", "report")
    job("feed-volume", "streaming daily volume per ticker with a watermark",
        "landing", "output", "checkpoint", "delay")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"marketlens-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    a = vars(args)
    from marketlens.plans import feed_reports as FR
    from marketlens.plans import industry_reports as IR
    from marketlens.plans import prepare as P
    from marketlens.plans import quality_reports as QR
    from marketlens.plans import ticker_reports as TR
    from marketlens.sources.tables import read_input
    from marketlens.streaming import feed_stream as S

    k = int(a.get("k") or 10)
    once = not a.get("keep_running")
    if args.job == "prepare":
        P.run_preparation(spark, a["prices"], a["companies"], a["output"])
    elif args.job == "bar-check":
        for row in QR.run_bar_check(spark, a["prices"], a["passing"], a["quarantine"]).collect():
            print(f"quarantined {row['reason']}: {row['n_rows']}")
    elif args.job == "ticker-report":
        TR.run_ticker_yearly_report(spark, a["input"], a["output"])
    elif args.job == "ticker-report-from-prices":
        TR.run_ticker_report_from_prices(spark, a["prices"], a["companies"], a["output"])
    elif args.job == "ticker-report-windowed":
        TR.run_ticker_yearly_report_windowed(spark, a["input"], a["output"], a["table"],
                                             a["table_location"])
    elif args.job == "ticker-report-reverse":
        TR.run_ticker_yearly_report_reverse(spark, a["input"], a["output"])
    elif args.job == "report-table":
        history = read_input(spark, a["input"], "ticker_history")
        if a.get("years"):
            TR.rebuild_report_years(history, a["table"], a["years"].split(","), a["table_location"])
        else:
            TR.build_report_table(spark, history, a["table"], a["table_location"])
    elif args.job == "industry-report":
        IR.run_industry_leaders_report(spark, a["input"], a["output"])
    elif args.job == "industry-top-gainers":
        IR.run_industry_top_gainers_report(spark, a["input"], a["output"], k)
    elif args.job == "industry-moves":
        IR.run_industry_moves_report(spark, a["input"], a["output"], a["table"],
                                     a["table_location"], k)
    elif args.job == "industry-report-set":
        IR.write_industry_report_set(read_input(spark, a["input"], "industry_history"), a["output"])
    elif args.job == "feed-validate":
        for row in FR.run_feed_validation(spark, a["lines"], a["bars"], a["quarantine"]).collect():
            print(f"rejected {row['reason']}: {row['n_lines']}")
    elif args.job == "feed-report":
        for row in FR.run_ticker_report_from_feed_lines(spark, a["lines"], a["output"]).collect():
            print(f"rejected {row['reason']}: {row['n_lines']}")
    elif args.job == "feed-ingest":
        S.start_feed_ingest(S.feed_line_stream(spark, a["landing"], a["files_per_batch"]), a["bars"], a["quarantine"],
                            a["checkpoint"], once).awaitTermination()
    elif args.job == "feed-upsert":
        S.start_bar_upsert(S.feed_line_stream(spark, a["landing"], a["files_per_batch"]), a["bars"], a["checkpoint"],
                           a.get("report"), once).awaitTermination()
    elif args.job == "feed-volume":
        S.start_daily_volume(S.feed_line_stream(spark, a["landing"], a["files_per_batch"]), a["output"], a["checkpoint"],
                             a.get("delay") or "30 days", once).awaitTermination()


if __name__ == "__main__":
    main()
