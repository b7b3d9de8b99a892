"""Per-industry yearly reports and their job functions.

All of them derive from one member aggregate per (industry, year, ticker); the
industry-level figures are a second, small aggregate over member rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from marketlens.functions.columns import pct_change
from marketlens.operators import industry as I
from marketlens.operators.cleaning import clean_companies
from marketlens.operators.joins import join_industry_year, volume_leaders_with_ties
from marketlens.operators.quality import union_all
from marketlens.operators.ranking import number_rows, top_k
from marketlens.plans.prepare import PROJECT_INDUSTRY_HISTORY_SQL
from marketlens.sources.catalog import load_table
from marketlens.sources.csvio import read_csv_folders, write_csv_folder
from marketlens.sources.tables import Tables, read_input

GROUP, MEMBER = I.GROUP, I.MEMBER


def industry_leaders_report(history: DataFrame) -> DataFrame:
    """Per industry and year: summed open-to-close change, top gainer, volume leader."""
    return I.industry_leaders(I.member_totals(history))


def industry_report_from_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """The industry leaders report straight from the raw price file and company list.

    Equal to the report over the enriched rows; prices are aggregated per ticker
    and year first and scaled by the ticker's clean company rows per industry,
    so no price row is paired with a company row.
    """
    memberships = (clean_companies(companies).groupBy("ticker", "industry")
                   .agg(F.count(F.lit(1)).alias("m")))
    return I.industry_leaders(I.members_from_prices(prices, memberships))


def industry_top_gainers_report(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` industry-years whose top gainer gained most, with the industry change.

    Ordered by top_gainer_pct_change descending, then industry, then year.
    """
    leaders = industry_leaders_report(history).where(F.col("top_gainer").isNotNull())
    cols = ["industry", "year", "industry_pct_change", "top_gainer", "top_gainer_pct_change"]
    return top_k(leaders.select(*cols), [F.desc("top_gainer_pct_change"), "industry", "year"], k,
                 name=None)


def industry_moves_report(history: DataFrame, k: int = 10) -> DataFrame:
    """Every tied volume leader paired with each distinct member change of its
    industry-year; the first ``k`` rows by member change descending, then
    industry, year and leader.

    Pairing all leaders with all changes would emit every pair within a group.
    Only ``k`` rows are wanted, and every (change, industry, year) triple of a
    group that has a leader yields at least one row, so only the ``k`` best such
    triples can appear, each with at most its ``k`` smallest leaders: both sides
    are cut to that before they meet, which keeps the result exact while the
    join handles at most k * k rows.
    """
    # Several branches read the member totals: compute them once, cut the lineage.
    members = I.member_totals(history).checkpoint(eager=True)
    order = [F.desc("member_pct_change"), "industry", "year"]
    # Only groups with a volume leader produce rows, so only their changes are candidates.
    led = members.where(F.col("total_volume").isNotNull()).select(*GROUP).distinct()
    changes = (members.where(F.col("pct_change").isNotNull())
               .select(*GROUP, F.col("pct_change").alias("member_pct_change")).distinct()
               .join(led, GROUP, "left_semi"))
    best_changes = top_k(changes, order, k, name=None)
    # At most k groups: a broadcast of proven size.
    best_groups = F.broadcast(best_changes.select(*GROUP).distinct())
    leaders = volume_leaders_with_ties(members).join(best_groups, GROUP, "left_semi")
    few_leaders = _smallest_per_group(leaders, "ticker", k)
    groups = (members.join(best_groups, GROUP, "left_semi")
              .groupBy(*GROUP).agg(F.sum("total_open").alias("o"), F.sum("total_close").alias("c"))
              .select(*GROUP, pct_change("o", "c").alias("industry_pct_change")))
    rows = (best_changes.join(few_leaders, GROUP, "inner")
            .join(groups.select(*GROUP, "industry_pct_change"), GROUP, "inner")
            .select("industry", F.col("ticker").alias("volume_leader"), "year",
                    "industry_pct_change", F.col("total_volume").alias("leader_volume"),
                    "member_pct_change"))
    full_order = [F.desc("member_pct_change"), "industry", "year", "volume_leader"]
    return rows.orderBy(*full_order).limit(k)


def _smallest_per_group(df: DataFrame, col: str, k: int) -> DataFrame:
    # Rank-limited window: Spark keeps at most k rows per group before the shuffle.
    w = Window.partitionBy(*GROUP).orderBy(col)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def join_change_with_top_gainer(history: DataFrame) -> DataFrame:
    """(industry, year, industry_pct_change, ticker, ticker_pct_change).

    Both sides roll up from one materialised member aggregate (one scan).
    """
    members = I.member_totals(history).checkpoint(eager=True)
    change = I.industry_leaders(members).select(*GROUP, "industry_pct_change")
    gainer = I.industry_top_gainer(members).withColumnRenamed("pct_change", "ticker_pct_change")
    return join_industry_year(change, gainer)


def sort_industries_by_change(history: DataFrame) -> DataFrame:
    """(position, industry, year, pct_change) numbered by change descending
    (nulls last), then industry, then year."""
    change = I.industry_yearly_change(history).select(*GROUP, "pct_change")
    return number_rows(change, [F.desc_nulls_last("pct_change"), "industry", "year"])


def top_k_by_change(history: DataFrame, k: int = 10) -> DataFrame:
    """(position, industry, year, ticker, pct_change): the ``k`` member ticker-years
    with the greatest change across all industries."""
    members = (I.member_yearly_change(history).where(F.col("pct_change").isNotNull())
               .select(*MEMBER, "pct_change"))
    return top_k(members, [F.desc("pct_change"), "industry", "year", "ticker"], k)


def industry_report_listings(history: DataFrame) -> DataFrame:
    """The three listings of the line-oriented industry job in one table.

    (listing, industry, year, ticker, value, position): 'member_volume' per
    member, 'industry_change' per industry-year numbered by change descending
    (nulls last), then industry and year, and 'member_change' per member.
    """
    members = I.member_totals(history).checkpoint(eager=True)
    volume = members.select(F.lit("member_volume").alias("listing"), *MEMBER,
                            F.col("total_volume").cast("double").alias("value"),
                            F.lit(None).cast("int").alias("position"))
    change = I.industry_leaders(members).select(*GROUP, F.col("industry_pct_change").alias("value"))
    ranked = number_rows(change, [F.desc_nulls_last("value"), "industry", "year"])
    industry = ranked.select(F.lit("industry_change").alias("listing"), *GROUP,
                             F.lit(None).cast("string").alias("ticker"), "value", "position")
    member = members.select(F.lit("member_change").alias("listing"), *MEMBER,
                            F.col("pct_change").alias("value"),
                            F.lit(None).cast("int").alias("position"))
    return union_all([volume, industry, member])


def ticker_vs_industry_change(history: DataFrame) -> DataFrame:
    """Each member's yearly change next to its industry's, and the difference.

    (industry, year, ticker, member_pct_change, industry_pct_change,
    excess_pct_change): how far a ticker moved above or below its industry.
    The industry figures roll up from the member rows and are joined back on
    (industry, year), so a very large industry is not gathered into one task.
    """
    members = I.member_totals(history).checkpoint(eager=True)
    industry = members.groupBy(*GROUP).agg(
        pct_change(F.sum("total_open"), F.sum("total_close")).alias("industry_pct_change"))
    return (members.join(industry, GROUP, "inner")
            .select(*MEMBER, F.col("pct_change").alias("member_pct_change"), "industry_pct_change")
            .withColumn("excess_pct_change",
                        F.col("member_pct_change") - F.col("industry_pct_change")))


def industry_volume_concentration(history: DataFrame) -> DataFrame:
    """How much of an industry-year's traded volume its largest member holds.

    (industry, year, n_members, total_volume, leader_volume, leader_share):
    leader_share = leader_volume / total_volume, null when there is no volume.
    """
    members = I.member_yearly_volume(history)
    return (members.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.sum("total_volume").alias("total_volume"),
                 F.max("total_volume").alias("leader_volume"))
            .withColumn("leader_share", F.try_divide(F.col("leader_volume").cast("double"),
                                                     F.col("total_volume").cast("double"))))


REPORT_SET = ("industry_change", "top_gainer", "volume_leader")


def industry_report_set(history: DataFrame) -> dict:
    """The industry job's three results from one shared member aggregate.

    The member totals are checkpointed once (cutting their lineage) and every
    result is rolled up from them.  Returns {name: DataFrame} with columns
    (industry, year, ticker, value); ticker is null for 'industry_change'.
    """
    members = I.member_totals(history).checkpoint(eager=True)
    change = I.industry_leaders(members).select(
        *GROUP, F.lit(None).cast("string").alias("ticker"),
        F.col("industry_pct_change").alias("value"))
    gainer = I.industry_top_gainer(members).select(
        *GROUP, "ticker", F.col("pct_change").alias("value"))
    leader = I.industry_volume_leader(members).select(
        *GROUP, "ticker", F.col("max_volume").cast("double").alias("value"))
    return {"industry_change": change, "top_gainer": gainer, "volume_leader": leader}


def write_industry_report_set(history: DataFrame, output_dir: str) -> dict:
    """Write the three results side by side as headered CSV folders; returns their paths."""
    out = output_dir.rstrip("/")
    paths = {}
    for name, df in industry_report_set(history).items():
        write_csv_folder(df, f"{out}/{name}", header=True)
        paths[name] = f"{out}/{name}"
    return paths


def read_industry_report_set(spark: SparkSession, paths: dict) -> DataFrame:
    """Read the written report set back as (result, industry, year, ticker, value)."""
    schema = StructType([StructField("industry", StringType()), StructField("year", IntegerType()),
                         StructField("ticker", StringType()), StructField("value", DoubleType())])
    return read_csv_folders(spark, paths, schema).select("result", "industry", "year", "ticker", "value")


def run_industry_leaders_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Job entry point: industry-report input in, headered CSV report folder out."""
    report = industry_leaders_report(read_input(spark, input_path, "industry_history"))
    write_csv_folder(report, output_dir, header=True)
    return report


def run_industry_top_gainers_report(spark: SparkSession, input_path: str,
                                    output_dir: str, k: int = 10) -> DataFrame:
    """Job entry point of the top-gainers report; rows written in report order."""
    report = industry_top_gainers_report(read_input(spark, input_path, "industry_history"), k)
    write_csv_folder(report.coalesce(1), output_dir, header=True)
    return report


def run_industry_moves_report(spark: SparkSession, input_path: str, output_dir: str,
                              table: str, table_location: str, k: int = 10) -> DataFrame:
    """Job entry point of the catalog-table variant: load the input table (created
    when absent, contents replaced), report from it, write in report order."""
    rows = load_table(spark, read_input(spark, input_path, "industry_history"), table, table_location)
    report = industry_moves_report(rows, k)
    write_csv_folder(report.coalesce(1), output_dir, header=True)
    return report


# Job functions over a data folder.

def _history(spark, data_dir):
    return Tables(spark, data_dir).industry_history


def industry_leaders_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry change, top gainer and volume leader per industry and year."""
    return industry_leaders_report(_history(spark, data_dir))


def industry_report_from_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry leaders report straight from raw prices and companies."""
    t = Tables(spark, data_dir)
    return industry_report_from_prices(t.stock_prices, t.listed_companies)


def industry_top_gainers_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten industry-years whose top gainer gained most."""
    return industry_top_gainers_report(_history(spark, data_dir))


def industry_moves_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tied volume leaders paired with member changes, top ten by change."""
    return industry_moves_report(_history(spark, data_dir))


def industry_yearly_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed opens and closes and their change per industry and year."""
    return I.industry_yearly_change(_history(spark, data_dir))


def member_yearly_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed opens and closes and their change per industry, year and ticker."""
    return I.member_yearly_change(_history(spark, data_dir))


def member_yearly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume per industry, year and ticker."""
    return I.member_yearly_volume(_history(spark, data_dir))


def industry_max_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest member volume total per industry and year."""
    return I.industry_max_volume(I.member_yearly_volume(_history(spark, data_dir)))


def industry_top_gainer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member with the greatest change per industry and year."""
    return I.industry_top_gainer(I.member_yearly_change(_history(spark, data_dir)))


def industry_volume_leader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member with the greatest volume per industry and year."""
    return I.industry_volume_leader(I.member_yearly_volume(_history(spark, data_dir)))


def volume_leaders_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member whose volume equals its group's greatest."""
    return volume_leaders_with_ties(I.member_yearly_volume(_history(spark, data_dir)))


def join_industry_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry change joined to the top gainer on industry and year."""
    return join_change_with_top_gainer(_history(spark, data_dir))


def sort_industries_by_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-years numbered by change, highest first."""
    return sort_industries_by_change(_history(spark, data_dir))


def top_k_by_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten member ticker-years with the greatest change."""
    return top_k_by_change(_history(spark, data_dir))


def industry_report_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member volumes, ranked industry changes and member changes in one table."""
    return industry_report_listings(_history(spark, data_dir))


def ticker_vs_industry_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's change next to its industry's."""
    return ticker_vs_industry_change(_history(spark, data_dir))


def industry_volume_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each industry-year's volume held by its largest member."""
    return industry_volume_concentration(_history(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct ticker and per distinct industry."""
    return I.value_counts(_history(spark, data_dir))


def industry_label_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers under two or more industry labels."""
    return I.industry_label_conflicts(_history(spark, data_dir))


def industry_membership_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each industry label of a reclassified ticker was in use."""
    return I.industry_membership_changes(_history(spark, data_dir))


def approx_distinct_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers per industry and year."""
    return I.approx_distinct_tickers(_history(spark, data_dir))


def approx_volume_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of daily volume per industry and year."""
    return I.approx_volume_quantiles(_history(spark, data_dir))


# Expected results in DuckDB SQL over the tables registered as views.

_ROWS = """
SELECT ticker, industry, CAST(year(date) AS INTEGER) AS year, volume,
       CASE WHEN NOT isnan(open) AND NOT isnan(close) THEN open END AS o,
       CASE WHEN NOT isnan(open) AND NOT isnan(close) THEN close END AS c
FROM industry_history WHERE industry IS NOT NULL
"""

MEMBERS_SQL = f"""
SELECT industry, year, ticker, sum(o) AS total_open, sum(c) AS total_close,
       (sum(c) - sum(o)) / nullif(sum(o), 0) * 100 AS pct_change,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM ({_ROWS}) GROUP BY industry, year, ticker
"""

INDUSTRY_YEARLY_CHANGE_SQL = f"""
SELECT industry, year, sum(o) AS total_open, sum(c) AS total_close,
       (sum(c) - sum(o)) / nullif(sum(o), 0) * 100 AS pct_change
FROM ({_ROWS}) GROUP BY industry, year
"""

MEMBER_YEARLY_CHANGE_SQL = f"""
SELECT industry, year, ticker, total_open, total_close, pct_change FROM ({MEMBERS_SQL})
"""

MEMBER_YEARLY_VOLUME_SQL = f"""
SELECT industry, year, ticker, total_volume FROM ({MEMBERS_SQL})
"""

INDUSTRY_MAX_VOLUME_SQL = f"""
SELECT industry, year, max(total_volume) AS max_volume FROM ({MEMBERS_SQL}) GROUP BY industry, year
"""

INDUSTRY_TOP_GAINER_SQL = f"""
SELECT industry, year, ticker, pct_change FROM (
  SELECT *, row_number() OVER (PARTITION BY industry, year ORDER BY pct_change DESC, ticker) AS rn
  FROM ({MEMBERS_SQL}) WHERE pct_change IS NOT NULL) WHERE rn = 1
"""

INDUSTRY_VOLUME_LEADER_SQL = f"""
SELECT industry, year, ticker, total_volume AS max_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY industry, year ORDER BY total_volume DESC, ticker) AS rn
  FROM ({MEMBERS_SQL}) WHERE total_volume IS NOT NULL) WHERE rn = 1
"""

VOLUME_LEADERS_WITH_TIES_SQL = f"""
SELECT industry, year, ticker, total_volume FROM (
  SELECT *, max(total_volume) OVER (PARTITION BY industry, year) AS top FROM ({MEMBERS_SQL}))
WHERE total_volume = top
"""

INDUSTRY_LEADERS_REPORT_SQL = f"""
SELECT ch.industry, ch.year, ch.pct_change AS industry_pct_change,
       g.ticker AS top_gainer, g.pct_change AS top_gainer_pct_change,
       v.ticker AS volume_leader, v.max_volume AS leader_volume
FROM ({INDUSTRY_YEARLY_CHANGE_SQL}) ch
LEFT JOIN ({INDUSTRY_TOP_GAINER_SQL}) g ON ch.industry = g.industry AND ch.year = g.year
LEFT JOIN ({INDUSTRY_VOLUME_LEADER_SQL}) v ON ch.industry = v.industry AND ch.year = v.year
"""

INDUSTRY_TOP_GAINERS_REPORT_SQL = f"""
SELECT industry, year, industry_pct_change, top_gainer, top_gainer_pct_change
FROM ({INDUSTRY_LEADERS_REPORT_SQL}) WHERE top_gainer IS NOT NULL
ORDER BY top_gainer_pct_change DESC, industry, year LIMIT 10
"""

INDUSTRY_MOVES_REPORT_SQL = f"""
SELECT DISTINCT l.industry, l.ticker AS volume_leader, l.year, ch.pct_change AS industry_pct_change,
       l.total_volume AS leader_volume, m.pct_change AS member_pct_change
FROM ({VOLUME_LEADERS_WITH_TIES_SQL}) l
JOIN ({MEMBERS_SQL}) m ON l.industry = m.industry AND l.year = m.year
JOIN ({INDUSTRY_YEARLY_CHANGE_SQL}) ch ON l.industry = ch.industry AND l.year = ch.year
WHERE m.pct_change IS NOT NULL
ORDER BY member_pct_change DESC, industry, year, volume_leader LIMIT 10
"""

JOIN_INDUSTRY_YEAR_SQL = f"""
SELECT ch.industry, ch.year, ch.pct_change AS industry_pct_change, g.ticker,
       g.pct_change AS ticker_pct_change
FROM ({INDUSTRY_YEARLY_CHANGE_SQL}) ch
JOIN ({INDUSTRY_TOP_GAINER_SQL}) g ON ch.industry = g.industry AND ch.year = g.year
"""

SORT_INDUSTRIES_BY_CHANGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, industry, year) AS INTEGER)
         AS position, industry, year, pct_change
FROM ({INDUSTRY_YEARLY_CHANGE_SQL}) ORDER BY position
"""

TOP_K_BY_CHANGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, industry, year, ticker) AS INTEGER)
         AS position, industry, year, ticker, pct_change
FROM ({MEMBERS_SQL}) WHERE pct_change IS NOT NULL
ORDER BY position LIMIT 10
"""

INDUSTRY_REPORT_LISTINGS_SQL = f"""
SELECT 'member_volume' AS listing, industry, year, ticker, CAST(total_volume AS DOUBLE) AS value,
       CAST(NULL AS INTEGER) AS position
FROM ({MEMBERS_SQL})
UNION ALL
SELECT 'industry_change', industry, year, NULL, pct_change,
       CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, industry, year) AS INTEGER)
FROM ({INDUSTRY_YEARLY_CHANGE_SQL})
UNION ALL
SELECT 'member_change', industry, year, ticker, pct_change, NULL FROM ({MEMBERS_SQL})
"""

TICKER_VS_INDUSTRY_CHANGE_SQL = f"""
SELECT m.industry, m.year, m.ticker, m.pct_change AS member_pct_change,
       ch.pct_change AS industry_pct_change, m.pct_change - ch.pct_change AS excess_pct_change
FROM ({MEMBERS_SQL}) m JOIN ({INDUSTRY_YEARLY_CHANGE_SQL}) ch ON m.industry = ch.industry AND m.year = ch.year
"""

INDUSTRY_VOLUME_CONCENTRATION_SQL = f"""
SELECT industry, year, count(*) AS n_members, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       max(total_volume) AS leader_volume,
       CAST(max(total_volume) AS DOUBLE) / nullif(CAST(sum(total_volume) AS DOUBLE), 0) AS leader_share
FROM ({MEMBERS_SQL}) GROUP BY industry, year
"""

INDUSTRY_MEMBERSHIP_CHANGES_SQL = """
SELECT ticker, industry, CAST(min(year(date)) AS INTEGER) AS first_year,
       CAST(max(year(date)) AS INTEGER) AS last_year, count(*) AS n_rows
FROM industry_history
WHERE industry IS NOT NULL
  AND ticker IN (SELECT ticker FROM industry_history WHERE industry IS NOT NULL
                 GROUP BY ticker HAVING count(DISTINCT industry) >= 2)
GROUP BY ticker, industry
"""

VALUE_COUNTS_SQL = """
SELECT 'ticker' AS column_name, ticker AS value, count(*) AS n FROM industry_history
WHERE ticker IS NOT NULL GROUP BY ticker
UNION ALL
SELECT 'industry', industry, count(*) FROM industry_history
WHERE industry IS NOT NULL GROUP BY industry
"""

INDUSTRY_LABEL_CONFLICTS_SQL = """
SELECT ticker, count(DISTINCT industry) AS n_industries,
       list_sort(list(DISTINCT industry)) AS industries
FROM industry_history WHERE industry IS NOT NULL
GROUP BY ticker HAVING count(DISTINCT industry) >= 2
"""


INDUSTRY_REPORT_FROM_PRICES_SQL = (
    f"WITH industry_history AS ({PROJECT_INDUSTRY_HISTORY_SQL}) {INDUSTRY_LEADERS_REPORT_SQL}")


def yearly_liquidity_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by mean daily traded value within their industry and year."""
    return I.yearly_liquidity_ranking(Tables(spark, data_dir).industry_history)


YEARLY_LIQUIDITY_RANKING_SQL = """
SELECT industry, year, ticker, mean_traded_value,
       CAST(row_number() OVER (PARTITION BY industry, year ORDER BY mean_traded_value DESC, ticker) AS INTEGER)
         AS liquidity_rank
FROM (
  SELECT industry, CAST(year(date) AS INTEGER) AS year, ticker,
         CAST(round(CAST(CAST(avg(close * volume) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS mean_traded_value
  FROM industry_history
  WHERE industry IS NOT NULL AND volume IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
  GROUP BY industry, year(date), ticker)
"""
