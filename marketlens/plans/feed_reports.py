"""Reports over the raw delivery feed: validation, delivery profile, corrections,
and the line-oriented ticker job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import fixed_two_decimals, pct_change, round_half_up
from marketlens.operators import feed as FD
from marketlens.operators import ticker as T
from marketlens.operators.names import similar_names
from marketlens.operators.ticker import ticker_year_stats
from marketlens.schemas import PRICE_FEED_LINES
from marketlens.sources.tables import Tables, read_table


def feed_delivery_profile(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, headers, accepted and rejected lines, and lateness.

    A bar is late when its trade date is before the calendar date it was
    received; ``max_delay_days`` is the greatest gap in days over accepted lines.
    """
    c = FD.classify_feed_lines(lines)
    ok = F.col("status") == FD.ACCEPTED
    delay = F.datediff(F.to_date("received_at"), F.col("date"))
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == FD.HEADER).alias("n_headers"),
        F.count_if(ok).alias("n_accepted"),
        F.count_if(F.col("status") == FD.REJECTED).alias("n_rejected"),
        F.count_if(ok & (F.col("date") < F.to_date("received_at"))).alias("n_late"),
        F.max(F.when(ok, delay)).alias("max_delay_days"),
    )


def late_bar_corrections(lines: DataFrame) -> DataFrame:
    """Trading days delivered more than once with differing values.

    (ticker, date, n_lines, n_versions, first_close, final_close): a version is
    the tuple (close, low, high, volume, name); first and final close belong to
    the lines with the least and greatest (received_at, line_id).  Equal
    bars are combined before they are shuffled.
    """
    bars = FD.accepted_bars(lines, keep=("line_id", "received_at"))
    arrival = F.struct("received_at", "line_id")
    versions = bars.groupBy("ticker", "date", "close", "low", "high", "volume", "name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(arrival).alias("_first"),
        F.max(arrival).alias("_last"))
    return (versions.groupBy("ticker", "date").agg(
        F.sum("_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("close", "_first").alias("first_close"),
        F.max_by("close", "_last").alias("final_close"))
        .where(F.col("n_versions") >= 2))


def _csv_text(c) -> Column:
    # A field holding a comma or a quote is quoted, quotes doubled; null is empty.
    c = F.col(c) if isinstance(c, str) else c
    needs = c.contains(",") | c.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def ticker_report_lines(bars: DataFrame) -> DataFrame:
    """(ticker, year, report_line): the yearly ticker report as comma-joined text.

    report_line is ticker, year, name, min, max, mean volume and change; the four
    measures have exactly two decimals, rounded half to even on the exact binary
    value; a null is written empty.
    """
    s = ticker_year_stats(bars)
    change = pct_change("first_close", "last_close")

    def measure(c):
        return F.coalesce(fixed_two_decimals(c), F.lit(""))

    line = F.concat_ws(",", _csv_text("ticker"), F.col("year").cast("string"), _csv_text("name"),
                       measure(F.col("min_price")), measure(F.col("max_price")),
                       measure(F.col("avg_volume")), measure(change))
    return s.select("ticker", "year", line.alias("report_line"))


def ticker_report_from_feed_lines(lines: DataFrame) -> DataFrame:
    """The line-oriented ticker job: validate lines, aggregate per ticker and year,
    emit one formatted report line each.  Every accepted line counts."""
    return ticker_report_lines(FD.accepted_bars(lines))


def _counts_by_reason(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def run_feed_validation(spark: SparkSession, lines_path: str, bars_dir: str,
                        quarantine_dir: str) -> DataFrame:
    """Job entry point of the batch ingest: validated bars and quarantined lines.

    Both outputs (Parquet, replacing earlier output) come from a pass of their own
    over the lines: parsing twice costs less than storing a classified copy of the
    feed.  Returns the rejected-line counts by reason.
    """
    lines = spark.read.schema(PRICE_FEED_LINES).parquet(lines_path)
    FD.accepted_bars(lines).write.mode("overwrite").parquet(bars_dir)
    rejected = FD.rejected_lines(lines)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return _counts_by_reason(spark.read.schema(rejected.schema).parquet(quarantine_dir))


def run_ticker_report_from_feed_lines(spark: SparkSession, lines_path: str,
                                      output_dir: str) -> DataFrame:
    """Job entry point: feed lines in (Parquet), report lines out as a text folder
    (replacing earlier output).  Returns the rejected-line counts by reason, which
    are observed while the report is written, so every line is parsed once; a task
    repeated after the loss of an executor can count its lines again."""
    lines = spark.read.schema(PRICE_FEED_LINES).parquet(lines_path)
    seen = Observation()
    classified = FD.classify_feed_lines(lines).observe(
        seen, *[F.count_if(F.col("reason") == reason).alias(reason) for reason in FD.REASONS])
    report = ticker_report_lines(classified.where(F.col("status") == FD.ACCEPTED).select(*FD.BAR_COLUMNS))
    report.select("report_line").write.mode("overwrite").text(output_dir)
    return spark.createDataFrame([(r, n) for r, n in seen.get.items() if n], "reason string, n_lines bigint")


# Job functions over a data folder.

def _lines(spark, data_dir):
    return Tables(spark, data_dir).price_feed_lines


def csv_ingest_validated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of the feed lines that pass validation."""
    return FD.accepted_bars(_lines(spark, data_dir))


def csv_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that fail validation, with the first reason."""
    return FD.rejected_lines(_lines(spark, data_dir))


def filter_header_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines other than header lines."""
    return FD.filter_header_lines(_lines(spark, data_dir)).select(
        "line_id", "source_file", "line_no", "line")


def filter_field_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count of each non-header feed line."""
    return FD.field_counts(_lines(spark, data_dir))


def parse_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parsed from each seven-field feed line."""
    return FD.parse_dates(_lines(spark, data_dir))


def parse_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and volume parsed from each seven-field feed line."""
    return FD.parse_numbers(_lines(spark, data_dir))


def feed_delivery_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers, accepted, rejected and late lines per delivered file."""
    return feed_delivery_profile(_lines(spark, data_dir))


def late_bar_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days delivered more than once with differing values."""
    return late_bar_corrections(_lines(spark, data_dir))


def ticker_report_from_feed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly ticker report of the feed as formatted text lines."""
    return ticker_report_from_feed_lines(_lines(spark, data_dir))


def feed_missing_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days for which the feed never delivered a valid bar of a ticker."""
    return FD.missing_bars(FD.accepted_bars(_lines(spark, data_dir)))


# Expected results in DuckDB SQL over the feed registered as a view.  The split
# uses the same field grammar as the Spark expressions (leftmost alternative
# first), evaluated by DuckDB's own regular-expression engine.

_SPLIT = r"""
SELECT line_id, source_file, line_no, received_at, line, t,
       t = 'ticker,close,low,high,volume,date,name' AS is_header,
       list_transform(regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
         lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                   THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM price_feed_lines)
"""

_TYPED = rf"""
SELECT *, len(fields) AS n_fields,
       trim(fields[1], ' ' || chr(9)) AS ticker_t,
       trim(fields[2], ' ' || chr(9)) AS close_t, trim(fields[3], ' ' || chr(9)) AS low_t,
       trim(fields[4], ' ' || chr(9)) AS high_t, trim(fields[5], ' ' || chr(9)) AS volume_t,
       trim(fields[6], ' ' || chr(9)) AS date_t, trim(fields[7], ' ' || chr(9)) AS name_t
FROM ({_SPLIT})
"""

_PARSED = rf"""
SELECT *,
  CASE WHEN regexp_full_match(close_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(close_t AS DOUBLE) END AS close_v,
  CASE WHEN regexp_full_match(low_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(low_t AS DOUBLE) END AS low_v,
  CASE WHEN regexp_full_match(high_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(high_t AS DOUBLE) END AS high_v,
  CASE WHEN regexp_full_match(volume_t, '[+-]?\d+') THEN TRY_CAST(volume_t AS BIGINT) END AS volume_v,
  CASE WHEN regexp_full_match(date_t, '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
       THEN CAST(try_strptime(date_t, '%Y-%m-%d') AS DATE) END AS date_v
FROM ({_TYPED})
"""

FEED_CLASSIFIED_SQL = f"""
SELECT *, CASE WHEN is_header THEN NULL
               WHEN n_fields <> 7 THEN 'field_count'
               WHEN date_v IS NULL THEN 'bad_date'
               WHEN close_v IS NULL OR low_v IS NULL OR high_v IS NULL OR volume_v IS NULL
                 THEN 'bad_number' END AS reason,
          CASE WHEN is_header THEN 'header'
               WHEN n_fields = 7 AND date_v IS NOT NULL AND close_v IS NOT NULL AND low_v IS NOT NULL
                    AND high_v IS NOT NULL AND volume_v IS NOT NULL THEN 'accepted'
               ELSE 'rejected' END AS status
FROM ({_PARSED})
"""

CSV_INGEST_VALIDATED_SQL = f"""
SELECT line_id, source_file, ticker_t AS ticker, close_v AS close, low_v AS low, high_v AS high,
       volume_v AS volume, date_v AS date, name_t AS name
FROM ({FEED_CLASSIFIED_SQL}) WHERE status = 'accepted'
"""

CSV_REJECTED_ROWS_SQL = f"""
SELECT line_id, source_file, line_no, line, reason FROM ({FEED_CLASSIFIED_SQL})
WHERE status = 'rejected'
"""

FILTER_HEADER_LINES_SQL = r"""
SELECT line_id, source_file, line_no, line FROM price_feed_lines
WHERE regexp_replace(line, '\r$', '') <> 'ticker,close,low,high,volume,date,name'
"""

FILTER_FIELD_COUNT_SQL = f"""
SELECT line_id, CAST(len(fields) AS INTEGER) AS n_fields, len(fields) = 7 AS ok
FROM ({_SPLIT}) WHERE NOT is_header
"""

PARSE_DATE_SQL = rf"""
SELECT line_id, fields[6] AS date_text,
  CASE WHEN regexp_full_match(split_part(date_t, ' ', 1), '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
       THEN CAST(try_strptime(split_part(date_t, ' ', 1), '%Y-%m-%d') AS DATE) END AS date
FROM ({_TYPED}) WHERE NOT is_header AND len(fields) = 7
"""

PARSE_NUMBERS_SQL = f"""
SELECT line_id, close_v AS close, volume_v AS volume FROM ({_PARSED})
WHERE NOT is_header AND n_fields = 7
"""

FEED_DELIVERY_PROFILE_SQL = f"""
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'header') AS n_headers,
       count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE status = 'accepted' AND date_v < CAST(received_at AS DATE)) AS n_late,
       CAST(max(CASE WHEN status = 'accepted'
                     THEN date_diff('day', date_v, CAST(received_at AS DATE)) END) AS INTEGER)
         AS max_delay_days
FROM ({FEED_CLASSIFIED_SQL}) GROUP BY source_file
"""

LATE_BAR_CORRECTIONS_SQL = f"""
SELECT ticker_t AS ticker, date_v AS date, count(*) AS n_lines,
       count(DISTINCT (close_v, low_v, high_v, volume_v, name_t)) AS n_versions,
       arg_min(close_v, (received_at, line_id)) AS first_close,
       arg_max(close_v, (received_at, line_id)) AS final_close
FROM ({FEED_CLASSIFIED_SQL}) WHERE status = 'accepted'
GROUP BY ticker_t, date_v HAVING count(DISTINCT (close_v, low_v, high_v, volume_v, name_t)) >= 2
"""

TICKER_REPORT_FROM_FEED_LINES_SQL = f"""
WITH bars AS (
  SELECT ticker_t AS ticker, close_v AS close, low_v AS low, high_v AS high, volume_v AS volume,
         date_v AS date, name_t AS name
  FROM ({FEED_CLASSIFIED_SQL}) WHERE status = 'accepted'
), yearly AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(low) AS lo, max(high) AS hi,
         CAST(sum(volume) AS DOUBLE) / count(volume) AS vol,
         arg_min(close, (date, close)) AS c0, arg_max(close, (date, close)) AS c1,
         arg_max(name, (date, close, name)) AS name
  FROM bars GROUP BY ticker, year(date)
)
SELECT ticker, year,
       concat_ws(',',
         CASE WHEN ticker LIKE '%,%' OR ticker LIKE '%"%'
              THEN '"' || replace(ticker, '"', '""') || '"' ELSE ticker END,
         CAST(year AS VARCHAR),
         CASE WHEN name LIKE '%,%' OR name LIKE '%"%'
              THEN '"' || replace(name, '"', '""') || '"' ELSE coalesce(name, '') END,
         coalesce(printf('%.2f', lo), ''), coalesce(printf('%.2f', hi), ''),
         coalesce(printf('%.2f', vol), ''),
         coalesce(printf('%.2f', (c1 - c0) / nullif(c0, 0) * 100), '')) AS report_line
FROM yearly
"""

FEED_MISSING_BARS_SQL = f"""
WITH bars AS (
  SELECT DISTINCT ticker_t AS ticker, date_v AS date FROM ({FEED_CLASSIFIED_SQL}) WHERE status = 'accepted'
), days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM bars)
), spans AS (
  SELECT ticker, min(date) AS first, max(date) AS last FROM bars GROUP BY ticker
), missing AS (
  SELECT s.ticker, d.date, d.number FROM spans s JOIN days d ON d.date BETWEEN s.first AND s.last
  ANTI JOIN bars b ON b.ticker = s.ticker AND b.date = d.date
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_missing
FROM (SELECT *, number - row_number() OVER (PARTITION BY ticker ORDER BY number) AS run FROM missing)
GROUP BY ticker, run
"""


MEASURES = ("min_price", "max_price", "avg_volume", "pct_change")


def reconcile_reports(prepared: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per ticker and year, how two yearly reports differ.

    ``status`` is ``history_only`` or ``feed_only`` where only the prepared or only
    the delivered report has the ticker-year, else ``equal`` or ``different``.  The
    differences are delivered minus prepared, null where either value is missing.
    """
    old = prepared.select("ticker", "year", F.struct(*MEASURES).alias("old"))
    new = delivered.select("ticker", "year", F.struct(*MEASURES).alias("new"))
    status = (F.when(F.col("new").isNull(), "history_only").when(F.col("old").isNull(), "feed_only")
              .when(F.col("new").eqNullSafe(F.col("old")), "equal").otherwise("different"))
    return old.join(new, ["ticker", "year"], "full").select(
        "ticker", "year", status.alias("status"),
        *[round_half_up(F.col(f"new.{m}") - F.col(f"old.{m}")).alias(f"{m}_diff") for m in MEASURES])


def reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report of the prepared history against that of the feed's latest bars."""
    bars = FD.latest_bar_per_day(FD.accepted_bars(read_table(spark, data_dir, "price_feed_lines"),
                                                  keep=("line_id", "received_at")))
    return reconcile_reports(T.ticker_yearly_report(read_table(spark, data_dir, "feed_ticker_history")),
                             T.ticker_yearly_report(bars))


def _yearly_report_sql(rows: str) -> str:
    def two(x: str) -> str:
        return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"
    close = "CASE WHEN NOT isnan(close) THEN close END"
    return f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, {two('min(low)')} AS min_price, {two('max(high)')} AS max_price,
       {two('CAST(sum(volume) AS DOUBLE) / count(volume)')} AS avg_volume,
       {two(f"(arg_max({close}, (date, close)) FILTER (close IS NOT NULL)"
            f" - arg_min({close}, (date, close)) FILTER (close IS NOT NULL))"
            f" / nullif(arg_min({close}, (date, close)) FILTER (close IS NOT NULL), 0) * 100")} AS pct_change
FROM ({rows}) GROUP BY ticker, year(date)"""


RECONCILIATION_SQL = f"""
WITH h AS ({_yearly_report_sql('SELECT * FROM feed_ticker_history')}),
f AS ({_yearly_report_sql(f"""
  SELECT ticker_t AS ticker, close_v AS close, low_v AS low, high_v AS high, volume_v AS volume, date_v AS date
  FROM ({FEED_CLASSIFIED_SQL}) WHERE status = 'accepted'
  QUALIFY row_number() OVER (PARTITION BY ticker_t, date_v ORDER BY received_at DESC, line_id DESC) = 1""")})
SELECT coalesce(h.ticker, f.ticker) AS ticker, coalesce(h.year, f.year) AS year,
       CASE WHEN f.ticker IS NULL THEN 'history_only' WHEN h.ticker IS NULL THEN 'feed_only'
            WHEN {' AND '.join(f'h.{m} IS NOT DISTINCT FROM f.{m}' for m in MEASURES)} THEN 'equal'
            ELSE 'different' END AS status,
       {', '.join(f'CAST(round(CAST(CAST(f.{m} - h.{m} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS {m}_diff' for m in MEASURES)}
FROM h FULL JOIN f ON h.ticker = f.ticker AND h.year = f.year
"""


def bars_as_known_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar as it was known 1, 7, 30 and 365 days after its trading day."""
    bars = FD.accepted_bars(Tables(spark, data_dir).price_feed_lines, keep=("line_id", "received_at"))
    return FD.bars_known_after(FD.bar_versions(bars))


BARS_AS_KNOWN_AT_SQL = f"""
SELECT ticker_t AS ticker, date_v AS date, days_after, close_v AS close, low_v AS low, high_v AS high, volume_v AS volume,
       name_t AS name, received_at, line_id
FROM ({FEED_CLASSIFIED_SQL}), (VALUES (1), (7), (30), (365)) d(days_after)
WHERE status = 'accepted' AND received_at < CAST(date_v + days_after AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY ticker, date, days_after ORDER BY received_at DESC, line_id DESC) = 1
"""


def company_name_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose names are written differently in the company list, the report inputs and the feed."""
    tables = [read_table(spark, data_dir, t) for t in ("listed_companies", "ticker_history", "feed_ticker_history")]
    names = FD.accepted_bars(Tables(spark, data_dir).price_feed_lines).select("name", "ticker")
    for table in tables:
        names = names.union(table.select("name", "ticker"))
    return similar_names(names)


COMPANY_NAME_MATCHES_SQL = f"""
WITH names AS (
  SELECT name, list_sort(list_distinct(list(ticker))) AS tickers,
         regexp_replace(lower(name), '[^\\p{{L}}\\p{{Nd}}]+', '', 'g') AS key
  FROM (SELECT name, ticker FROM listed_companies UNION SELECT name, ticker FROM ticker_history
        UNION SELECT name, ticker FROM feed_ticker_history
        UNION SELECT name_t, ticker_t FROM ({FEED_CLASSIFIED_SQL}) WHERE status = 'accepted')
  WHERE name IS NOT NULL GROUP BY name
), sets AS (
  SELECT *, list_distinct(list_transform(range(1, greatest(length(key) - 2, 1) + 1), lambda i: substring(key, i, 3))) AS p
  FROM names WHERE key <> ''
), pairs AS (
  SELECT a.name AS name_1, b.name AS name_2, len(list_intersect(a.p, b.p)) AS met, len(a.p) + len(b.p) AS total,
         a.tickers AS tickers_1, b.tickers AS tickers_2
  FROM sets a JOIN sets b ON a.name < b.name
)
SELECT name_1, name_2, met / (total - met) AS similarity, tickers_1, tickers_2
FROM pairs WHERE 4 * met >= 3 * (total - met)
"""
