"""Contract extraction: feed flattening, signings, money and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capwise.functions.names import join_key, strip_ws
from capwise.sources.feed import (
    SIGNING_KEYS, distinct_signings, flatten_transactions, in_month, is_signing, month_calendar,
    read_landed_feed, signing_rows)
from capwise.sources.financials import financials_scan, read_financials_csv
from capwise.session import run_folder
from capwise.sources.tables import Tables

CONTRACT_COLUMNS = ("player_name", "position", "old_team", "new_team", "signed_date",
                    "contract_years", "total_value_m", "aav_m")
# Columns that pin feed order: the first occurrence of a signing, then the
# financials line (no money last).
FEED_ORDER_COLUMNS = ("first_doc_id", "first_entry_pos", "first_tx_pos", "entry_id")


def feed_order():
    return [F.col("signed_date").asc(), F.col("first_doc_id").asc(), F.col("first_entry_pos").asc(),
            F.col("first_tx_pos").asc(), F.col("entry_id").asc_nulls_last()]


def contracts_with_order(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct signings of ``pages`` with money, keeping feed-order columns.

    The money join is a left equi-join on the financials key; a name on
    several financials lines yields several rows.
    """
    fin = financials_scan(terms)
    signings = distinct_signings(flatten_transactions(pages))
    joined = signings.join(fin, join_key(signings["player_name"]) == fin["join_key"], "left")
    return joined.select(*CONTRACT_COLUMNS, *FEED_ORDER_COLUMNS)


def monthly_contracts(pages: DataFrame, terms: DataFrame, year: int, month: int,
                      keep_order: bool = False) -> DataFrame:
    """One month of signings with money (eight columns, or more with ``keep_order``)."""
    out = contracts_with_order(pages.where(in_month(F.col("feed_date"), year, month)), terms)
    return out if keep_order else out.select(*CONTRACT_COLUMNS)


def monthly_contracts_job(spark: SparkSession, root: str, year: int = 2026, month: int = 3,
                          financials_csv: str | None = None) -> DataFrame:
    """The month's contracts, with money from the financials table or from a CSV file."""
    t = Tables(spark, root)
    terms = read_financials_csv(spark, financials_csv) if financials_csv else t.contract_terms()
    return monthly_contracts(t.feed_documents(), terms, year, month)


def landed_contracts(spark: SparkSession, feed: str, financials_csv: str) -> DataFrame:
    """The contracts of every month, from landed daily feed documents and the financials CSV.

    Signings carry their day, so one scan over all months gives the same rows as a
    run for each month.
    """
    pages = read_landed_feed(spark, feed)
    return contracts_with_order(pages, read_financials_csv(spark, financials_csv)).select(*CONTRACT_COLUMNS)


def contracts_head_job(spark: SparkSession, root: str, year: int = 2026, month: int = 3,
                       top: int = 10) -> DataFrame:
    t = Tables(spark, root)
    rows = monthly_contracts(t.feed_documents(), t.contract_terms(), year, month, keep_order=True)
    w = Window.orderBy(*feed_order())
    # A global top-k: the limit runs as TakeOrderedAndProject, one small sort
    # per task before a single merge of ``top`` rows each.
    head = rows.orderBy(*feed_order()).limit(top)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), *CONTRACT_COLUMNS)


def financial_coverage_job(spark: SparkSession, root: str, year: int = 2026, month: int = 3) -> DataFrame:
    rows = monthly_contracts_job(spark, root, year, month)
    return rows.agg(F.count(F.lit(1)).alias("total"), F.count("aav_m").alias("with_aav")) \
        .withColumn("without_aav", F.col("total") - F.col("with_aav"))


def financials_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return financials_scan(Tables(spark, root).contract_terms())


def flatten_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_transactions(Tables(spark, root).feed_documents())


def distinct_signings_job(spark: SparkSession, root: str) -> DataFrame:
    ds = distinct_signings(flatten_transactions(Tables(spark, root).feed_documents()))
    return ds.select(*SIGNING_KEYS, "copies", "first_doc_id")


def transaction_code_profile_job(spark: SparkSession, root: str) -> DataFrame:
    flat = flatten_transactions(Tables(spark, root).feed_documents())
    return flat.groupBy("transaction_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("pages")) \
        .withColumn("is_signing", is_signing(F.col("transaction_code")))


def feed_refetch_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages repeating an earlier page of the same day with identical content.

    The original of each group of identical pages is an aggregate (which
    combines map-side) joined back to the pages, so a page fetched a huge
    number of times is never gathered in one task.  Groups are keyed on the
    day and a hash of the players list and matched on the full list, so a
    hash collision never merges two different pages.
    """
    pages = Tables(spark, root).feed_documents().withColumn("_h", F.xxhash64("players"))
    keys = ["feed_date", "_h", "players"]
    origin = pages.groupBy(*keys).agg(F.min(F.struct("fetched_at", "doc_id")).alias("_o"))
    joined = pages.join(origin, keys).where(F.col("doc_id") != F.col("_o.doc_id"))
    delay = F.floor((F.unix_micros("fetched_at") - F.unix_micros("_o.fetched_at")) / 1_000_000)
    return joined.select("doc_id", F.col("_o.doc_id").alias("original_doc_id"), "feed_date",
                         delay.cast("long").alias("delay_seconds"))


def player_transaction_history_job(spark: SparkSession, root: str) -> DataFrame:
    flat = flatten_transactions(Tables(spark, root).feed_documents()).where(F.col("player_name") != "")
    keys = ["player_name", "feed_date", "transaction_code", "old_team", "new_team", "position"]
    # Grouping treats a null code as one value, as the history needs.
    first = flat.groupBy(*keys).agg(F.min(F.struct("doc_id", "entry_pos", "tx_pos")).alias("p"))
    w = Window.partitionBy("player_name").orderBy("feed_date", "p")
    out = first.select(*keys, F.row_number().over(w).cast("int").alias("seq"),
                       F.lag("new_team").over(w).alias("prev_new_team"))
    return out.select("player_name", "seq", "feed_date", "transaction_code", "position",
                      "old_team", "new_team", "prev_new_team")


def _all_signings(spark: SparkSession, root: str) -> DataFrame:
    return distinct_signings(flatten_transactions(Tables(spark, root).feed_documents()))


def team_movement_flows_job(spark: SparkSession, root: str) -> DataFrame:
    s = _all_signings(spark, root)
    return s.groupBy(F.year("signed_date").alias("year"), "old_team", "new_team").agg(
        F.count(F.lit(1)).alias("signings"),
        F.count_if(F.col("old_team") == F.col("new_team")).alias("resignings"))


def unmatched_financials_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    terms = t.contract_terms().select("entry_id", "player_name",
                                      join_key(F.col("player_name")).alias("join_key"))
    keys = _all_signings(spark, root).select(join_key(F.col("player_name")).alias("join_key")).distinct()
    # A null key never equals anything, so null names stay in the result.
    return terms.join(keys, "join_key", "left_anti").select("entry_id", "player_name", "join_key")


def signing_activity_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    pages = Tables(spark, root).feed_documents()
    per_day_pages = pages.groupBy(F.col("feed_date").alias("day")).agg(F.count(F.lit(1)).alias("pages"))
    sig = _all_signings(spark, root).groupBy(F.col("signed_date").alias("day")).agg(
        F.count(F.lit(1)).alias("signings"),
        F.count_if(F.col("old_team") == F.col("new_team")).alias("resignings"))
    span = pages.agg(F.min("feed_date").alias("lo"), F.max("feed_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(per_day_pages, "day", "left").join(sig, "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("pages", "signings", "resignings")])


def feed_month_coverage_job(spark: SparkSession, root: str, year: int = 2026, month: int = 3) -> DataFrame:
    pages = Tables(spark, root).feed_documents().where(in_month(F.col("feed_date"), year, month))
    page_stats = pages.groupBy(F.col("feed_date").alias("day")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.size("players"), F.lit(0))).alias("entries"))
    sig = signing_rows(flatten_transactions(pages)).groupBy(F.col("feed_date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("signing_rows"))
    cal = month_calendar(spark, year, month)
    out = cal.join(page_stats, "day", "left").join(sig, "day", "left")
    return out.select("day", "path",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pages", "entries", "signing_rows")],
                      (F.coalesce("pages", F.lit(0)) > 0).alias("present"))


# Reasons a financials line cannot price a contract, with their tests.
def contract_terms_validation(terms: DataFrame, tolerance: float = 0.01, keep_line: bool = False) -> DataFrame:
    """(entry_id, reason) for every financials line and rule it fails."""
    name_blank = F.col("player_name").isNull() | (strip_ws(F.col("player_name")) == "")
    years, total, aav = F.col("contract_years"), F.col("total_value_m"), F.col("aav_m")
    rules = [
        ("missing_name", name_blank),
        ("missing_years", years.isNull()),
        ("missing_total", total.isNull()),
        ("missing_aav", aav.isNull()),
        ("bad_years", years < 1),
        ("negative_money", (total < 0) | (aav < 0)),
        ("total_mismatch", F.abs(total - years * aav) > F.lit(tolerance)),
    ]
    checks = F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules])
    return terms.select("*" if keep_line else "entry_id", F.explode(F.array_compact(checks)).alias("reason"))


def contract_terms_validation_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write failing financials lines whole to a quarantine table; return their ids and reasons.

    Without ``quarantine`` the table goes to a new folder under the shared
    checkpoint root.
    """
    bad = contract_terms_validation(Tables(spark, root).contract_terms(), keep_line=True)
    quarantine = quarantine or run_folder(spark, "financials-quarantine")
    bad.write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine).select("entry_id", "reason")


def position_market_rates(pages: DataFrame, terms: DataFrame, month: int = 3) -> DataFrame:
    """AAV market per signing year and feed position over one month each year.

    Each signing counts once; a name on several financials lines has the mean
    of their AAVs.  Quartiles come from a mergeable quantile sketch over the
    priced signings (AAV above zero), so no group's values are gathered in one task.
    """
    signings = distinct_signings(flatten_transactions(pages.where(F.month("feed_date") == month)))
    money = financials_scan(terms).where("aav_m > 0").groupBy("join_key").agg(F.avg("aav_m").alias("aav"))
    rows = signings.join(money, join_key(signings["player_name"]) == money["join_key"], "left")
    agg = rows.groupBy(F.year("signed_date").alias("year"), "position").agg(
        F.count(F.lit(1)).alias("signings"), F.count("aav").alias("priced"), F.avg("aav").alias("mean_aav"),
        F.percentile_approx("aav", [0.25, 0.5, 0.75], 10_000).alias("q"))
    return agg.select(F.col("year").cast("int"), "position", "signings", "priced", "mean_aav",
                      F.col("q")[0].alias("aav_p25"), F.col("q")[1].alias("aav_p50"),
                      F.col("q")[2].alias("aav_p75"))


def position_market_rates_job(spark: SparkSession, root: str, month: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return position_market_rates(t.feed_documents(), t.contract_terms(), month)
