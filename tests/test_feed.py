import datetime as dt
import json
import os

from capwise.sources.feed import PAGE, distinct_signings, flatten_transactions, month_calendar, read_landed_feed
from capwise.sources.financials import financials_scan, no_financials, require_columns

import pytest

# People, teams, pages and money in these tests are made up for the test.


def _page(doc_id, day, players):
    return (doc_id, dt.date(2026, 3, day), dt.datetime(2026, 3, day, 12), players)


def _tx(code, old=None, new="NEW"):
    return {"transaction_code": code, "from_team": None if old is None else {"alias": old},
            "to_team": {"alias": new}}


def test_flatten_defaults_and_positions(spark):
    pages = spark.createDataFrame([
        _page(1, 1, [{"name": "A", "position": None, "transactions": [_tx("SGN"), _tx("REL", "X")]},
                     {"name": None, "position": "QB", "transactions": []},
                     {"name": "B", "position": "WR", "transactions": None}]),
        _page(2, 2, None)], PAGE)
    rows = [tuple(r) for r in flatten_transactions(pages).select(
        "doc_id", "entry_pos", "tx_pos", "player_name", "position", "transaction_code", "old_team").collect()]
    assert sorted(rows) == [(1, 0, 0, "A", "", "SGN", ""), (1, 0, 1, "A", "", "REL", "X")]


def test_distinct_signings_collapse_refetch_keep_other_days(spark):
    entry = [{"name": "A", "position": "QB", "transactions": [_tx("SGN", None, "T"), _tx("sgn"), _tx("")]}]
    pages = spark.createDataFrame([_page(1, 1, entry), _page(5, 1, entry), _page(3, 2, entry)], PAGE)
    got = sorted((r.signed_date.day, r.copies, r.first_doc_id)
                 for r in distinct_signings(flatten_transactions(pages)).collect())
    assert got == [(1, 2, 1), (2, 1, 3)]


def test_financials_require_columns(spark):
    terms = spark.createDataFrame([(1, " Ann Lee ", 2, 4.0)], "entry_id long, player_name string, contract_years int, total_value_m double")
    with pytest.raises(ValueError, match="aav_m"):
        financials_scan(terms)
    assert no_financials(spark).count() == 0
    require_columns(terms, ["entry_id"])


def test_landed_feed_missing_day_gives_no_rows(spark, scratch):
    for day, names in ((1, ["Ann Lee"]), (3, ["Bob Ray", "Cy Dee"])):
        folder = os.path.join(scratch, "league", "2024", "01", f"{day:02d}")
        os.makedirs(folder)
        doc = {"players": [{"name": n, "position": "QB", "transactions": [
            {"transaction_code": "SGN", "to_team": {"alias": "T1"}}]} for n in names]}
        with open(os.path.join(folder, "transactions.json"), "w") as fh:
            json.dump(doc, fh)
    pages = read_landed_feed(spark, scratch, 2024, 1)
    flat = flatten_transactions(pages)
    got = sorted((r.feed_date.day, r.player_name, r.old_team) for r in flat.collect())
    assert got == [(1, "Ann Lee", ""), (3, "Bob Ray", ""), (3, "Cy Dee", "")]
    cal = month_calendar(spark, 2024, 1).collect()
    assert len(cal) == 31 and cal[0].path == "league/2024/01/01/transactions.json"


def test_position_market_rates(spark, data_dir):
    import os
    from capwise.plans.contracts import monthly_contracts, position_market_rates
    from capwise.sources.tables import Tables
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    rates = {(r.year, r.position): r for r in position_market_rates(
        t.feed_documents(), t.contract_terms()).collect()}
    rows = monthly_contracts(t.feed_documents(), t.contract_terms(), 2026, 3).collect()
    for pos in {r.position for r in rows}:
        mine = {}  # a signing with several financials lines has several rows
        for r in rows:
            if r.position == pos:
                mine.setdefault((r.player_name, r.old_team, r.new_team, r.signed_date), []).append(r.aav_m)
        priced = sorted(sum(a) / len(a) for a in ([x for x in m if x is not None and x > 0] for m in mine.values()) if a)
        r = rates[(2026, pos)]
        assert (r.signings, r.priced) == (len(mine), len(priced))
        if priced:
            assert r.aav_p50 in priced and priced[0] <= r.aav_p25 <= r.aav_p50 <= r.aav_p75 <= priced[-1]
        else:
            assert r.aav_p50 is None
