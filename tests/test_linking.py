import datetime as dt

from capwise.plans.linking import collapse_duplicates, link_contracts, name_dictionary

# People, teams, pages and money in these tests are made up for the test.

STATS_COLUMNS = ("player_id string, player_name_abbr string, player_name string, position string, "
                 "recent_team string, season int, passing_yards bigint")
CONTRACT_COLUMNS = ("player_name string, position string, old_team string, new_team string, "
                    "signed_date date, contract_years int, total_value_m double, aav_m double")


def _stats(spark, rows):
    return spark.createDataFrame(rows, STATS_COLUMNS)


def _contracts(spark, rows):
    d = dt.date(2026, 3, 1)
    return spark.createDataFrame([(n, "QB", "", team, d, 1, aav, aav) for n, team, aav in rows], CONTRACT_COLUMNS)


def test_exact_fuzzy_and_missing_links(spark):
    # Score of two keys: 200 * common subsequence / summed lengths, words sorted.
    stats = _stats(spark, [("p1", "O.Brandvik", "Ole Brandvik", "TE", "AAA", 2025, 17),
                           ("p2", "T.Quillfeather", "Tamsin Quillfeather", "WR", "BBB", 2025, 5),
                           ("p3", "H.Zou", "Hal Zou", "RB", "CCC", 2025, 61)])
    contracts = _contracts(spark, [("BRANDVIK OLE", "DDD", 1.5), ("ole  brandvik sr.", "EEE", 2.5),
                                   ("Tamsin Quilfeather", "FFF", 9.0), ("Hal Zo", "GGG", 0.7), ("Wq Xj", "HHH", 6.1)])
    got = {r.new_team: (r.match_method, r.match_score, r.passing_yards) for r in link_contracts(contracts, stats).collect()}
    assert got == {"DDD": ("fuzzy", 100, 17.0), "EEE": ("exact", 100, 17.0), "FFF": ("fuzzy", 97, 5.0),
                   "GGG": ("fuzzy", 92, 61.0), "HHH": (None, 17, None)}


def test_row_count_is_preserved_with_repeats_and_nulls(spark):
    stats = _stats(spark, [("a", "A.Lee", "Ann Lee", "QB", "X", 2025, 1), ("b", "A.Lee", "Ann Lee", "QB", "Y", 2025, 3)])
    contracts = _contracts(spark, [("Ann Lee", "T", 1.0), ("Ann Lee", "T", 1.0), (None, "T", 2.0), ("Lee Ann", "U", 3.0)])
    out = link_contracts(contracts, stats).collect()
    assert len(out) == 4
    by_name = {(r.player_name, r.new_team): r for r in out}
    assert by_name[(None, "T")].match_score is None and by_name[(None, "T")].match_method is None
    assert by_name[("Lee Ann", "U")].match_method == "fuzzy" and by_name[("Lee Ann", "U")].match_score == 100


def test_empty_dictionary_gives_null_score(spark):
    stats = _stats(spark, []).limit(0)
    out = link_contracts(_contracts(spark, [("Ann Lee", "T", 1.0)]), stats).collect()
    assert [(r.match_score, r.match_method) for r in out] == [(None, None)]


def test_collapse_averages_and_keeps_first_id(spark):
    stats = _stats(spark, [("b", "X.Y", "Same Name", "QB", "T2", 2025, 300),
                           ("a", "X.Y", "Same Name", "QB", "T1", 2025, 100)])
    (row,) = collapse_duplicates(stats).collect()
    assert (row.player_id, row.passing_yards, row.recent_team) == ("a", 200.0, "T1")


def test_dictionary_last_name_wins(spark):
    stats = _stats(spark, [("a", "A.Lee", "Ann-Marie Lee", "QB", "T", 2025, 1),
                           ("b", "A.Lee", "Annmarie Lee", "QB", "T", 2025, 1),
                           ("c", "J.Smith", "JR Smith", "QB", "T", 2025, 1)])
    d = {r.name_key: (r.player_name, r.variants) for r in name_dictionary(stats).collect()}
    assert d == {"annmarie lee": ("Annmarie Lee", 2), "smith": ("JR Smith", 1)}
