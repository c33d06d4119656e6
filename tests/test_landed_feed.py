"""Contracts from daily feed documents and a financials CSV; people, teams and money are made up for the tests."""

import json
import os

import pytest

from capwise.plans.contracts import CONTRACT_COLUMNS, landed_contracts
from capwise.sources.feed import UnreadableDocument, read_landed_feed

HEADER = "note,aav_m,player_name,total_value_m,contract_years\n"


def land(root, day, text):
    folder = os.path.join(root, "league", *day.split("-"))
    os.makedirs(folder)
    with open(os.path.join(folder, "transactions.json"), "w") as f:
        f.write(text if isinstance(text, str) else json.dumps({"players": [
            {"name": name, "position": "QB", "transactions": [{"transaction_code": code, "to_team": {"alias": "NEW"}}]} for name, code in text]}))


def money(spark, root, csv=None):
    path = os.path.join(root, "terms.csv")
    if csv is not None:
        with open(path, "w", newline="") as f:
            f.write(csv)
    rows = landed_contracts(spark, root, path)
    assert rows.columns == list(CONTRACT_COLUMNS)
    return sorted((str(r.signed_date), r.player_name, r.contract_years, r.aav_m) for r in rows.collect())


def test_all_months_with_money_by_name(spark, scratch):
    land(scratch, "2020-03-01", [('Al "Ace", Jr.', "SGN"), ("Bo\nLi", "RSGN"), ("Bo\nLi", "RSGN"), ("Cy", "REL"), (None, "SGN")])
    land(scratch, "2021-11-30", [("Zoë Fo", "SGN")])
    csv = HEADER + '"x, y",2.5,"  al ""ace"", jr. ",5,2.0\n,1,"bo\nli",1,1\n,4,zoë fo,,3\n,9,,9,9\n,8,"",9,9\n'
    expected = [("2020-03-01", "", None, None), ("2020-03-01", 'Al "Ace", Jr.', 2, 2.5), ("2020-03-01", "Bo\nLi", 1, 1.0), ("2021-11-30", "Zoë Fo", 3, 4.0)]
    assert money(spark, scratch, csv) == expected
    windows = csv.replace("\n", "\r\n").replace("bo\r\nli", "bo\nli")
    assert money(spark, scratch, windows) == expected
    assert [r[2:] for r in money(spark, scratch, HEADER)] == [(None, None)] * 4


def test_without_files(spark, scratch):
    assert money(spark, scratch, HEADER) == []
    land(scratch, "2020-03-01", [("Al", "SGN")])
    os.remove(f"{scratch}/terms.csv")
    assert money(spark, scratch) == [("2020-03-01", "Al", None, None)]
    assert read_landed_feed(spark, scratch, 2020, 4).count() == 0 and read_landed_feed(spark, scratch, 2020).count() == 1


def test_a_missing_column_is_named(spark, scratch):
    with pytest.raises(ValueError, match="total_value_m"):
        money(spark, scratch, HEADER.replace("total_value_m", "total"))


@pytest.mark.parametrize("text", ['{"players": [{"name": "Al"}', "[]", "not found", " ", '{"players": "none"}'])
def test_an_unreadable_document_stops_the_job(spark, scratch, text):
    land(scratch, "2020-03-01", [("Al", "SGN")])
    land(scratch, "2020-03-02", text)
    with pytest.raises(Exception, match="unreadable feed document.*2020/03/02"):
        money(spark, scratch, HEADER)


def test_an_empty_document_stops_the_job(spark, scratch):
    land(scratch, "2020-03-02", "")
    with pytest.raises(UnreadableDocument, match="2020/03/02"):
        money(spark, scratch, HEADER)
