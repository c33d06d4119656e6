"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result with default parameters (season 2025,
March 2026, threshold 85) over views named like the input tables.  Tests run
them in DuckDB and compare with the Spark jobs; they are an independent
statement of the rules, not how the jobs run.
"""

# Lower-case, suffix words removed, only a-z 0-9 and space kept, spaces collapsed.
# DuckDB's word boundary is ASCII-only, so non-ASCII letters and digits first
# become '_' (a word character that the next step deletes anyway).
NAME_KEY = ("trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower({x}), "
            "'[^\\x00-\\x7F\\P{{L}}]|[^\\x00-\\x7F\\P{{N}}]', '_', 'g'), "
            "'\\b(jr\\.?|sr\\.?|ii|iii|iv|v)\\b', '', 'g'), '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g'))")
# Lower case, outer white space removed.
JOIN_KEY = "regexp_replace(lower({x}), '^\\s+|\\s+$', '', 'g')"


def name_key(x: str) -> str:
    return NAME_KEY.format(x=x)


def join_key(x: str) -> str:
    return JOIN_KEY.format(x=x)


SEASON_TOTALS = """
SELECT player_id, player_name AS player_name_abbr, player_display_name AS player_name, position,
       recent_team, season,
       CAST(coalesce(sum(week), 0) AS BIGINT) AS week,
       CAST(coalesce(sum(completions), 0) AS BIGINT) AS completions,
       CAST(coalesce(sum(attempts), 0) AS BIGINT) AS attempts,
       CAST(coalesce(sum(passing_yards), 0) AS BIGINT) AS passing_yards,
       CAST(coalesce(sum(passing_tds), 0) AS BIGINT) AS passing_tds,
       CAST(coalesce(sum(interceptions), 0) AS BIGINT) AS interceptions,
       CAST(coalesce(sum(carries), 0) AS BIGINT) AS carries,
       CAST(coalesce(sum(rushing_yards), 0) AS BIGINT) AS rushing_yards,
       CAST(coalesce(sum(rushing_tds), 0) AS BIGINT) AS rushing_tds,
       CAST(coalesce(sum(receptions), 0) AS BIGINT) AS receptions,
       CAST(coalesce(sum(targets), 0) AS BIGINT) AS targets,
       CAST(coalesce(sum(receiving_yards), 0) AS BIGINT) AS receiving_yards,
       CAST(coalesce(sum(receiving_tds), 0) AS BIGINT) AS receiving_tds,
       coalesce(sum(passing_epa), 0.0) AS passing_epa,
       coalesce(sum(fantasy_points), 0.0) AS fantasy_points,
       coalesce(sum(fantasy_points_ppr), 0.0) AS fantasy_points_ppr
FROM player_weeks
WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND player_display_name IS NOT NULL
  AND position IS NOT NULL AND recent_team IS NOT NULL AND season IS NOT NULL
GROUP BY player_id, player_name, player_display_name, position, recent_team, season
"""

ROLE_EFFICIENCY = """
WITH r AS (
  SELECT season, 'passer' AS role, passer_player_id AS player_id, epa FROM play_events
   WHERE play_type IN ('pass', 'run') AND passer_player_id IS NOT NULL
  UNION ALL
  SELECT season, 'rusher', rusher_player_id, epa FROM play_events
   WHERE play_type IN ('pass', 'run') AND rusher_player_id IS NOT NULL
  UNION ALL
  SELECT season, 'receiver', receiver_player_id, epa FROM play_events
   WHERE play_type IN ('pass', 'run') AND receiver_player_id IS NOT NULL)
SELECT season, role, player_id, count(epa) AS plays, coalesce(sum(epa), 0.0) AS epa_total,
       count(*) FILTER (WHERE epa > 0) AS positive_plays,
       CASE WHEN count(epa) = 0 THEN NULL ELSE coalesce(sum(epa), 0.0) / count(epa) END AS epa_per_play,
       CASE WHEN count(epa) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE epa > 0) AS DOUBLE) / count(epa) END AS success_rate
FROM r GROUP BY season, role, player_id
"""

PRIMARY_ROLE = f"""
WITH e AS ({ROLE_EFFICIENCY}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY plays DESC,
      CASE role WHEN 'passer' THEN 0 WHEN 'rusher' THEN 1 ELSE 2 END) AS rn FROM e)
SELECT season, player_id, role, plays, epa_total, epa_per_play, success_rate FROM ranked WHERE rn = 1
"""

PLAY_LATEST_VERSION = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY ingested_at DESC) AS rn,
         count(DISTINCT ingested_at) OVER (PARTITION BY play_id) AS versions
  FROM play_events)
SELECT play_id, game_id, season, week, season_type, game_date, posteam, defteam, qtr, down, ydstogo,
       yardline_100, play_type, yards_gained, epa, passer_player_id, rusher_player_id,
       receiver_player_id, "desc", ingested_at, versions
FROM v WHERE rn = 1
"""

SOURCE_SEASON = "(SELECT max(season) FROM player_weeks WHERE season BETWEEN 1999 AND 2025)"

PLAYER_SEASON_STATS = f"""
WITH t AS ({SEASON_TOTALS.replace('WHERE player_id', f'WHERE season = {SOURCE_SEASON} AND player_id')}),
e AS ({PRIMARY_ROLE})
SELECT t.*, CAST({SOURCE_SEASON} AS INTEGER) AS weekly_source_season,
       e.plays, e.epa_total, e.epa_per_play, e.success_rate
FROM t LEFT JOIN (SELECT * FROM e WHERE season = 2025) e USING (player_id)
"""

SEASON_FALLBACK = """
WITH req AS (SELECT CAST(range AS INTEGER) AS requested_season FROM range(1999, 2031)),
present AS (SELECT DISTINCT season FROM player_weeks WHERE season >= 1999)
SELECT requested_season, CAST(max(season) AS INTEGER) AS source_season,
       CASE WHEN max(season) IS NULL THEN NULL ELSE max(season) <> requested_season END AS fell_back
FROM req LEFT JOIN present ON season <= requested_season GROUP BY requested_season
"""

FLATTEN_TRANSACTIONS = """
WITH e AS (
  SELECT doc_id, feed_date, fetched_at, unnest(players) AS p,
         CAST(generate_subscripts(players, 1) - 1 AS INTEGER) AS entry_pos
  FROM feed_documents),
t AS (
  SELECT doc_id, feed_date, fetched_at, entry_pos, p.name AS name, p.position AS position,
         unnest(p.transactions) AS tx,
         CAST(generate_subscripts(p.transactions, 1) - 1 AS INTEGER) AS tx_pos
  FROM e WHERE p IS NOT NULL AND p.transactions IS NOT NULL AND len(p.transactions) > 0)
SELECT doc_id, feed_date, fetched_at, entry_pos, tx_pos, coalesce(name, '') AS player_name,
       coalesce(position, '') AS position, tx.transaction_code AS transaction_code,
       coalesce(tx.from_team.alias, '') AS old_team, coalesce(tx.to_team.alias, '') AS new_team
FROM t
"""

DISTINCT_SIGNINGS = f"""
SELECT player_name, position, old_team, new_team, feed_date AS signed_date, count(*) AS copies,
       min(doc_id) AS first_doc_id
FROM ({FLATTEN_TRANSACTIONS}) f WHERE transaction_code IN ('SGN', 'RSGN')
GROUP BY player_name, position, old_team, new_team, feed_date
"""

FINANCIALS_SCAN = f"""
SELECT entry_id, {join_key('player_name')} AS join_key, contract_years, total_value_m, aav_m
FROM contract_terms
"""

MONTHLY_CONTRACTS = f"""
WITH s AS (
  SELECT player_name, position, old_team, new_team, feed_date AS signed_date
  FROM ({FLATTEN_TRANSACTIONS}) f
  WHERE transaction_code IN ('SGN', 'RSGN') AND feed_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
  GROUP BY ALL),
m AS ({FINANCIALS_SCAN})
SELECT s.player_name, s.position, s.old_team, s.new_team, s.signed_date, m.contract_years,
       m.total_value_m, m.aav_m
FROM s LEFT JOIN m ON {join_key('s.player_name')} = m.join_key
"""

FINANCIAL_COVERAGE = f"""
SELECT count(*) AS total, count(aav_m) AS with_aav, count(*) - count(aav_m) AS without_aav
FROM ({MONTHLY_CONTRACTS}) c
"""

TRANSACTION_CODE_PROFILE = f"""
SELECT transaction_code, count(*) AS n, count(DISTINCT doc_id) AS pages,
       coalesce(transaction_code IN ('SGN', 'RSGN'), false) AS is_signing
FROM ({FLATTEN_TRANSACTIONS}) f GROUP BY transaction_code
"""

TEAM_MOVEMENT_FLOWS = f"""
SELECT CAST(year(signed_date) AS INTEGER) AS year, old_team, new_team, count(*) AS signings,
       count(*) FILTER (WHERE old_team = new_team) AS resignings
FROM ({DISTINCT_SIGNINGS}) s GROUP BY ALL
"""

UNMATCHED_FINANCIALS = f"""
SELECT entry_id, player_name, {join_key('player_name')} AS join_key FROM contract_terms
WHERE {join_key('player_name')} IS NULL
   OR {join_key('player_name')} NOT IN (SELECT {join_key('player_name')} FROM ({DISTINCT_SIGNINGS}) s)
"""

SIGNING_ACTIVITY_BY_DAY = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM feed_documents),
p AS (SELECT feed_date AS day, count(*) AS pages FROM feed_documents GROUP BY 1),
s AS (SELECT signed_date AS day, count(*) AS signings,
             count(*) FILTER (WHERE old_team = new_team) AS resignings
      FROM ({DISTINCT_SIGNINGS}) d GROUP BY 1)
SELECT day, coalesce(pages, 0) AS pages, coalesce(signings, 0) AS signings,
       coalesce(resignings, 0) AS resignings
FROM days LEFT JOIN p USING (day) LEFT JOIN s USING (day)
"""

FEED_MONTH_COVERAGE = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
p AS (SELECT feed_date AS day, count(*) AS pages, sum(coalesce(len(players), 0)) AS entries
      FROM feed_documents GROUP BY 1),
s AS (SELECT feed_date AS day, count(*) AS signing_rows FROM ({FLATTEN_TRANSACTIONS}) f
      WHERE transaction_code IN ('SGN', 'RSGN') GROUP BY 1)
SELECT day, 'league/' || strftime(day, '%Y/%m/%d') || '/transactions.json' AS path,
       coalesce(pages, 0) AS pages, CAST(coalesce(entries, 0) AS BIGINT) AS entries,
       coalesce(signing_rows, 0) AS signing_rows, coalesce(pages, 0) > 0 AS present
FROM days LEFT JOIN p USING (day) LEFT JOIN s USING (day)
"""

CONTRACT_TERMS_VALIDATION = """
SELECT entry_id, reason FROM (
  SELECT entry_id, 'missing_name' AS reason, player_name IS NULL
         OR regexp_replace(player_name, '^\\s+|\\s+$', '', 'g') = '' AS bad FROM contract_terms
  UNION ALL SELECT entry_id, 'missing_years', contract_years IS NULL FROM contract_terms
  UNION ALL SELECT entry_id, 'missing_total', total_value_m IS NULL FROM contract_terms
  UNION ALL SELECT entry_id, 'missing_aav', aav_m IS NULL FROM contract_terms
  UNION ALL SELECT entry_id, 'bad_years', contract_years < 1 FROM contract_terms
  UNION ALL SELECT entry_id, 'negative_money', total_value_m < 0 OR aav_m < 0 FROM contract_terms
  UNION ALL SELECT entry_id, 'total_mismatch',
         abs(total_value_m - contract_years * aav_m) > 0.01 FROM contract_terms)
WHERE coalesce(bad, false)
"""

CAREER_TOTALS = """
SELECT player_id, count(DISTINCT season) AS seasons, count(DISTINCT (season, week)) AS weeks_played,
       min(season) AS first_season, max(season) AS last_season, count(DISTINCT recent_team) AS teams,
       CAST(sum(passing_yards) AS BIGINT) AS passing_yards, CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards,
       CAST(sum(receiving_yards) AS BIGINT) AS receiving_yards, sum(fantasy_points_ppr) AS fantasy_points_ppr,
       count(*) AS rows
FROM player_weeks WHERE player_id IS NOT NULL GROUP BY player_id
"""

FANTASY_LEADERS = f"""
WITH p AS (SELECT season, position, player_id, sum(fantasy_points_ppr) AS points
           FROM ({SEASON_TOTALS}) t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY season, position ORDER BY points DESC, player_id) AS rank
      FROM p)
SELECT season, position, CAST(rank AS INTEGER) AS rank, player_id, points FROM r WHERE rank <= 10
"""

TEAM_SEASON_OFFENSE = f"""
SELECT season, posteam, count(*) FILTER (WHERE play_type = 'pass') AS pass_plays,
       count(*) FILTER (WHERE play_type = 'run') AS run_plays, count(epa) AS epa_plays,
       avg(epa) AS epa_per_play,
       CASE WHEN count(epa) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE epa > 0) AS DOUBLE) / count(epa) END AS success_rate,
       avg(yards_gained) AS yards_per_play
FROM ({PLAY_LATEST_VERSION}) p WHERE play_type IN ('pass', 'run') GROUP BY season, posteam
"""

EPA_BY_DOWN_AND_TYPE = f"""
SELECT season, down, play_type, count(*) AS plays, count(epa) AS epa_plays, avg(epa) AS mean_epa,
       CASE WHEN count(epa) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE epa > 0) AS DOUBLE) / count(epa) END AS success_rate,
       avg(yards_gained) AS mean_yards
FROM ({PLAY_LATEST_VERSION}) p GROUP BY season, down, play_type
"""

GAME_TEAM_SUMMARY = f"""
SELECT game_id, posteam, min(season) AS season, min(week) AS week, min(game_date) AS game_date,
       count(*) AS plays, count(*) FILTER (WHERE play_type = 'pass') AS pass_plays,
       count(*) FILTER (WHERE play_type = 'run') AS run_plays,
       CAST(coalesce(sum(yards_gained) FILTER (WHERE play_type IN ('pass', 'run')), 0) AS BIGINT) AS yards,
       coalesce(sum(epa), 0.0) AS epa_total
FROM ({PLAY_LATEST_VERSION}) p GROUP BY game_id, posteam
"""

LATE_PLAY_ARRIVALS = """
WITH d AS (
  SELECT season, week, epoch_us(ingested_at) - epoch_us(CAST(game_date AS TIMESTAMP)) AS lag_us,
         ingested_at > min(ingested_at) OVER (PARTITION BY play_id) AS is_corr
  FROM play_events)
SELECT season, week, count(*) AS deliveries, count(*) FILTER (WHERE lag_us > 7 * 86400000000) AS late,
       count(*) FILTER (WHERE is_corr) AS corrections, max(lag_us) / 3.6e9 AS max_lag_hours
FROM d GROUP BY season, week
"""

ROLLING_PASSER_FORM = f"""
WITH w AS (
  SELECT passer_player_id, season, week, count(epa) AS week_plays, coalesce(sum(epa), 0.0) AS week_epa
  FROM ({PLAY_LATEST_VERSION}) p WHERE play_type = 'pass' AND passer_player_id IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT *, sum(week_plays) OVER win AS window_plays, sum(week_epa) OVER win AS window_epa
  FROM w WINDOW win AS (PARTITION BY passer_player_id, season ORDER BY week
                        RANGE BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT passer_player_id, season, week, week_plays, week_epa, CAST(window_plays AS BIGINT) AS window_plays,
       window_epa, CASE WHEN window_plays = 0 THEN NULL ELSE window_epa / window_plays END AS window_epa_per_play
FROM r
"""

SEASON_OVER_SEASON_CHANGE = f"""
WITH p AS ({PRIMARY_ROLE})
SELECT player_id, season, role, epa_per_play,
       lag(season) OVER w AS prev_season, lag(role) OVER w AS prev_role,
       lag(epa_per_play) OVER w AS prev_epa_per_play,
       epa_per_play - lag(epa_per_play) OVER w AS delta
FROM p WINDOW w AS (PARTITION BY player_id ORDER BY season)
"""

ALL_SEASONS_PLAYER_STATS = f"""
WITH t AS ({SEASON_TOTALS}), p AS ({PRIMARY_ROLE})
SELECT t.player_id, t.player_name_abbr, t.player_name, t.position, t.recent_team, t.season,
       t.passing_yards, t.rushing_yards, t.receiving_yards, t.fantasy_points, t.fantasy_points_ppr,
       p.role, p.plays, p.epa_total, p.epa_per_play, p.success_rate
FROM t LEFT JOIN p ON t.player_id = p.player_id AND t.season = p.season
"""

WEEKLY_DUPLICATE_DELIVERIES = """
SELECT player_id, player_name, season, week, recent_team, count(*) AS copies
FROM player_weeks GROUP BY ALL HAVING count(*) >= 2
"""

WEEKLY_DUPLICATE_DELIVERIES = """
SELECT player_id, player_name, season, week, recent_team, copies FROM (
  SELECT *, count(*) AS copies FROM player_weeks
  GROUP BY player_id, player_name, player_display_name, position, recent_team, season, week, season_type,
           completions, attempts, passing_yards, passing_tds, interceptions, carries, rushing_yards,
           rushing_tds, receptions, targets, receiving_yards, receiving_tds, passing_epa, fantasy_points,
           fantasy_points_ppr)
WHERE copies >= 2
"""

TABLE_ROW_COUNTS = """
SELECT 'dim_players' AS table_name, count(*) AS row_count FROM dim_players
UNION ALL SELECT 'fact_performance', count(*) FROM fact_performance
UNION ALL SELECT 'fact_contracts', count(*) FROM fact_contracts
"""

ROW_COUNT_BOUNDS = f"""
WITH c AS ({TABLE_ROW_COUNTS}),
b AS (SELECT * FROM (VALUES ('dim_players', 1500, 2000), ('fact_performance', 1500, 2000),
                            ('fact_contracts', 30, 60)) v(table_name, expected_low, expected_high))
SELECT table_name, row_count, CAST(expected_low AS BIGINT) AS expected_low,
       CAST(expected_high AS BIGINT) AS expected_high,
       row_count BETWEEN expected_low AND expected_high AS in_range
FROM c JOIN b USING (table_name)
"""

PLAYER_TRANSACTION_HISTORY = f"""
WITH f AS (SELECT * FROM ({FLATTEN_TRANSACTIONS}) x WHERE player_name <> ''),
g AS (
  SELECT player_name, feed_date, transaction_code, old_team, new_team, position,
         min((doc_id, entry_pos, tx_pos)) AS p
  FROM f GROUP BY player_name, feed_date, transaction_code, old_team, new_team, position),
r AS (
  SELECT *, row_number() OVER w AS seq, lag(new_team) OVER w AS prev_new_team
  FROM g WINDOW w AS (PARTITION BY player_name ORDER BY feed_date, p))
SELECT player_name, CAST(seq AS INTEGER) AS seq, feed_date, transaction_code, position, old_team, new_team,
       prev_new_team
FROM r
"""

NAME_DICTIONARY = f"""
WITH s AS ({PLAYER_SEASON_STATS})
SELECT {name_key('player_name')} AS name_key,
       arg_max(player_name, (player_id, player_name_abbr, player_name, position, recent_team, season))
         AS player_name,
       count(DISTINCT player_name) AS variants
FROM s WHERE player_name IS NOT NULL GROUP BY 1
"""

DUPLICATE_NAME_REPORT = f"""
SELECT player_name, count(*) AS rows, count(DISTINCT player_id) AS players
FROM ({PLAYER_SEASON_STATS}) s WHERE player_name IS NOT NULL GROUP BY player_name HAVING count(*) >= 2
"""

EXACT_NAME_MATCH = f"""
WITH c AS (SELECT DISTINCT player_name AS contract_name FROM ({MONTHLY_CONTRACTS}) m
           WHERE player_name IS NOT NULL),
d AS ({NAME_DICTIONARY})
SELECT contract_name, d.name_key, d.player_name AS stats_name, 100 AS score, 'exact' AS method
FROM c JOIN d ON {name_key('c.contract_name')} = d.name_key
"""

ID_BACKFILL = f"""
WITH l AS (
  SELECT player_name AS _name,
         arg_min(player_id, (player_id, player_name_abbr, player_name, position, recent_team, season))
           AS player_id
  FROM ({PLAYER_SEASON_STATS}) s WHERE player_name IS NOT NULL AND player_id IS NOT NULL GROUP BY 1)
SELECT m.*, l.player_id FROM ({MONTHLY_CONTRACTS}) m LEFT JOIN l ON m.player_name = l._name
"""

NORMALIZE_NAME = f"""
WITH raw AS (
  SELECT player_display_name AS raw_name FROM player_weeks
  UNION SELECT player_name FROM player_weeks
  UNION SELECT p.name FROM (SELECT unnest(players) AS p FROM feed_documents)
  UNION SELECT player_name FROM contract_terms),
k AS (SELECT raw_name, {name_key('raw_name')} AS name_key FROM raw WHERE raw_name IS NOT NULL)
SELECT raw_name, name_key,
       CASE WHEN name_key = '' THEN '' ELSE array_to_string(list_sort(string_split(name_key, ' ')), ' ') END
         AS token_key
FROM k
"""

PLAY_STREAM_EFFICIENCY = ROLE_EFFICIENCY.replace("FROM play_events", f"FROM ({PLAY_LATEST_VERSION}) lv")

STREAM_TEAM_WEEK_EPA = """
WITH a AS (SELECT * FROM play_events
           WHERE ingested_at <= CAST(game_date AS TIMESTAMPTZ) + INTERVAL 10 DAY),
l AS (SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY ingested_at DESC) AS rn FROM a)
SELECT season, week, posteam, count(*) AS plays, count(epa) AS epa_plays,
       coalesce(sum(epa), 0.0) AS epa_total
FROM l WHERE rn = 1 GROUP BY season, week, posteam
"""

FEED_BRONZE_INGEST = FLATTEN_TRANSACTIONS

FEED_STREAM_SIGNINGS = f"""
SELECT player_name, position, old_team, new_team, feed_date AS signed_date, count(*) AS copies
FROM ({FLATTEN_TRANSACTIONS.replace(
    "FROM feed_documents)",
    "FROM feed_documents WHERE fetched_at <= CAST(feed_date AS TIMESTAMPTZ) + INTERVAL 15 DAY)")}) f
WHERE transaction_code IN ('SGN', 'RSGN')
GROUP BY player_name, position, old_team, new_team, feed_date
"""

INCREMENTAL_SIGNING_UPSERT = f"""
WITH s AS (SELECT {join_key('player_name')} AS join_key, * FROM ({FLATTEN_TRANSACTIONS}) f
           WHERE transaction_code IN ('SGN', 'RSGN') AND player_name <> '')
SELECT join_key,
       arg_max(player_name, (feed_date, doc_id, entry_pos, tx_pos)) AS player_name,
       arg_max(position, (feed_date, doc_id, entry_pos, tx_pos)) AS position,
       arg_max(old_team, (feed_date, doc_id, entry_pos, tx_pos)) AS old_team,
       arg_max(new_team, (feed_date, doc_id, entry_pos, tx_pos)) AS new_team,
       max(feed_date) AS signed_date,
       arg_max(doc_id, (feed_date, doc_id, entry_pos, tx_pos)) AS doc_id,
       count(DISTINCT feed_date) AS times_signed
FROM s GROUP BY join_key
"""

FEED_REFETCH_DUPLICATES = """
WITH r AS (
  SELECT doc_id, feed_date, fetched_at,
         first_value(doc_id) OVER w AS original_doc_id, first_value(fetched_at) OVER w AS original_at,
         row_number() OVER w AS rn
  FROM feed_documents
  WINDOW w AS (PARTITION BY feed_date, players ORDER BY fetched_at, doc_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT doc_id, original_doc_id, feed_date,
       CAST(floor((epoch_us(fetched_at) - epoch_us(original_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM r WHERE rn > 1
"""

ALL_NULL_COLUMNS = """
WITH c AS (
  SELECT season, count(player_id) AS player_id, count(player_name) AS player_name,
         count(player_display_name) AS player_display_name, count(position) AS position,
         count(recent_team) AS recent_team, count(week) AS week, count(season_type) AS season_type,
         count(completions) AS completions, count(attempts) AS attempts,
         count(passing_yards) AS passing_yards, count(passing_tds) AS passing_tds,
         count(interceptions) AS interceptions, count(carries) AS carries,
         count(rushing_yards) AS rushing_yards, count(rushing_tds) AS rushing_tds,
         count(receptions) AS receptions, count(targets) AS targets,
         count(receiving_yards) AS receiving_yards, count(receiving_tds) AS receiving_tds,
         count(passing_epa) AS passing_epa, count(fantasy_points) AS fantasy_points,
         count(fantasy_points_ppr) AS fantasy_points_ppr
  FROM player_weeks GROUP BY season)
SELECT season, column_name FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (season)) INTO NAME column_name VALUE n)
WHERE n = 0
"""

COLLAPSE_DUPLICATES = f"""
WITH s AS ({PLAYER_SEASON_STATS})
SELECT player_name,
       arg_min(player_id, (player_id, player_name_abbr, player_name, position, recent_team, season))
         FILTER (WHERE player_id IS NOT NULL) AS player_id,
       arg_min(player_name_abbr, (player_id, player_name_abbr, player_name, position, recent_team, season))
         FILTER (WHERE player_name_abbr IS NOT NULL) AS player_name_abbr,
       arg_min(position, (player_id, player_name_abbr, player_name, position, recent_team, season))
         FILTER (WHERE position IS NOT NULL) AS position,
       arg_min(recent_team, (player_id, player_name_abbr, player_name, position, recent_team, season))
         FILTER (WHERE recent_team IS NOT NULL) AS recent_team,
       avg(season) AS season, avg(week) AS week, avg(passing_yards) AS passing_yards,
       avg(rushing_yards) AS rushing_yards, avg(receiving_yards) AS receiving_yards,
       avg(fantasy_points) AS fantasy_points, avg(fantasy_points_ppr) AS fantasy_points_ppr,
       avg(plays) AS plays, avg(epa_total) AS epa_total, avg(epa_per_play) AS epa_per_play,
       avg(success_rate) AS success_rate
FROM s WHERE player_name IS NOT NULL GROUP BY player_name
"""

KEY_CONSTRAINTS = """
SELECT * FROM (
  SELECT 'dim_players' AS table_name, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS player_id,
         CAST(NULL AS VARCHAR) AS column_name, count(*) AS n FROM dim_players WHERE player_id IS NULL
  UNION ALL SELECT 'fact_performance', 'null_key', NULL, NULL, count(*) FROM fact_performance WHERE player_id IS NULL
  UNION ALL SELECT 'fact_contracts', 'null_key', NULL, NULL, count(*) FROM fact_contracts WHERE player_id IS NULL)
WHERE n > 0
UNION ALL SELECT 'dim_players', 'duplicate_key', player_id, NULL, count(*) FROM dim_players
  WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 2
UNION ALL SELECT 'fact_performance', 'duplicate_key', player_id, NULL, count(*) FROM fact_performance
  WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 2
UNION ALL SELECT 'fact_contracts', 'duplicate_key', player_id, NULL, count(*) FROM fact_contracts
  WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 2
UNION ALL SELECT 'fact_performance', 'orphan', player_id, NULL, count(*) FROM fact_performance
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_players WHERE player_id IS NOT NULL)
  GROUP BY player_id
UNION ALL SELECT 'fact_contracts', 'orphan', player_id, NULL, count(*) FROM fact_contracts
  WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM dim_players WHERE player_id IS NOT NULL)
  GROUP BY player_id
UNION ALL SELECT 'dim_players', 'too_long', player_id, 'position', count(*) FROM dim_players
  WHERE length(position) > 10 GROUP BY player_id
UNION ALL SELECT 'dim_players', 'too_long', player_id, 'team_2025', count(*) FROM dim_players
  WHERE length(team_2025) > 10 GROUP BY player_id
UNION ALL SELECT 'fact_contracts', 'too_long', player_id, 'new_team', count(*) FROM fact_contracts
  WHERE length(new_team) > 10 GROUP BY player_id
UNION ALL SELECT 'fact_contracts', 'too_long', player_id, 'value_tier', count(*) FROM fact_contracts
  WHERE length(value_tier) > 20 GROUP BY player_id
"""

CONTRACTS_HEAD = f"""
WITH f AS (SELECT * FROM ({FLATTEN_TRANSACTIONS}) x
           WHERE transaction_code IN ('SGN', 'RSGN') AND feed_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
s AS (SELECT player_name, position, old_team, new_team, feed_date AS signed_date,
             min((doc_id, entry_pos, tx_pos)) AS first
      FROM f GROUP BY player_name, position, old_team, new_team, feed_date),
m AS (SELECT entry_id, {join_key('player_name')} AS join_key, contract_years, total_value_m, aav_m
      FROM contract_terms),
j AS (SELECT s.*, m.entry_id, m.contract_years, m.total_value_m, m.aav_m
      FROM s LEFT JOIN m ON {join_key('s.player_name')} = m.join_key),
r AS (SELECT *, row_number() OVER (ORDER BY signed_date, first, entry_id NULLS LAST) AS rank FROM j)
SELECT CAST(rank AS INTEGER) AS rank, player_name, position, old_team, new_team, signed_date,
       contract_years, total_value_m, aav_m
FROM r WHERE rank <= 10
"""

_BUSIEST = f"""
WITH s AS (SELECT * REPLACE (regexp_replace(player_id, '^\\s+|\\s+$', '', 'g') AS player_id)
           FROM ({PLAYER_SEASON_STATS}) x),
b AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY plays DESC NULLS LAST, player_id,
             player_name_abbr, player_name, position, recent_team, season) AS rn
      FROM s WHERE player_id IS NOT NULL AND player_id <> '')
SELECT * FROM b WHERE rn = 1
"""


def _blank_null(c: str) -> str:
    stripped = f"regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    return f"nullif({stripped}, '')"


LOAD_PLAYER_DIM = f"""
WITH inc AS (
  SELECT player_id, {_blank_null('player_name')} AS full_name, {_blank_null('position')} AS position,
         CAST(NULL AS SMALLINT) AS age, {_blank_null('recent_team')} AS team_2025
  FROM ({_BUSIEST}) b)
SELECT player_id, full_name, position, CAST(age AS SMALLINT) AS age, team_2025 FROM dim_players
WHERE player_id NOT IN (SELECT player_id FROM inc)
UNION ALL SELECT * FROM inc
"""

LOAD_PERFORMANCE_FACT = f"""
WITH inc AS (
  SELECT player_id, CAST(season AS SMALLINT) AS season, CAST(plays AS INTEGER) AS plays,
         round_even(epa_total, 6) AS epa_total, round_even(epa_per_play, 6) AS epa_per_play,
         round_even(success_rate, 6) AS success_rate, CAST(NULL AS INTEGER) AS touchdowns,
         round_even(fantasy_points, 2) AS fantasy_pts
  FROM ({_BUSIEST}) b)
SELECT player_id, CAST(season AS SMALLINT) AS season, CAST(plays AS INTEGER) AS plays, epa_total,
       epa_per_play, success_rate, CAST(touchdowns AS INTEGER) AS touchdowns, fantasy_pts
FROM fact_performance WHERE player_id NOT IN (SELECT player_id FROM inc)
UNION ALL SELECT * FROM inc
"""


# Linking, stated exhaustively: every contract key is scored against every
# dictionary key (a cross product, fine for a test) with the bit-parallel LCS
# written as list lambdas.
def token_key(k: str) -> str:
    return f"(CASE WHEN {k} = '' THEN '' ELSE array_to_string(list_sort(string_split({k}, ' ')), ' ') END)"


def lcs(a: str, b: str) -> str:
    masks = (f"list_transform(string_split({a}, ''), lambda c: coalesce(list_sum(list_transform("
             f"range(length({b})), lambda i: CASE WHEN substr({b}, i + 1, 1) = c "
             f"THEN (1::BIGINT << i) ELSE 0::BIGINT END)), 0::BIGINT))")
    full = f"((1::BIGINT << length({b})) - 1)"
    return f"(length({b}) - bit_count(list_reduce({masks}, lambda v, x: ((v + (v & x)) | (v & ~x)) & {full}, {full})))"


def similarity(ka: str, kb: str) -> str:
    ta, tb = token_key(ka), token_key(kb)
    return (f"(CASE WHEN length({ta}) + length({tb}) = 0 THEN 0.0 "
            f"ELSE 200.0 * {lcs(ta, tb)} / (length({ta}) + length({tb})) END)")


CONTRACT_KEYS = f"""
SELECT DISTINCT {name_key('player_name')} AS name_key FROM ({MONTHLY_CONTRACTS}) m WHERE player_name IS NOT NULL
"""

FUZZY_BEST_MATCH = f"""
WITH d AS ({NAME_DICTIONARY}),
l AS (SELECT name_key FROM ({CONTRACT_KEYS}) c WHERE name_key NOT IN (SELECT name_key FROM d)),
p AS (SELECT l.name_key, d.name_key AS best_key, d.player_name AS stats_name,
             {similarity('l.name_key', 'd.name_key')} AS raw_score FROM l CROSS JOIN d),
r AS (SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY raw_score DESC, best_key) AS rn FROM p)
SELECT name_key, best_key, stats_name, raw_score, CAST(round_even(raw_score, 0) AS INTEGER) AS score,
       round_even(raw_score, 0) >= 85 AS accepted,
       CASE WHEN round_even(raw_score, 0) >= 85 THEN 'fuzzy' END AS method
FROM r WHERE rn = 1
"""

NEAR_MISS_REPORT = f"""
WITH f AS ({FUZZY_BEST_MATCH}),
n AS (SELECT {name_key('player_name')} AS name_key, count(*) AS contract_rows
      FROM ({MONTHLY_CONTRACTS}) m WHERE player_name IS NOT NULL GROUP BY 1)
SELECT f.name_key, best_key AS candidate_key, stats_name AS candidate_name, score, 85 AS threshold,
       coalesce(n.contract_rows, 0) AS contract_rows
FROM f LEFT JOIN n USING (name_key) WHERE NOT accepted
"""

_STATS_MEANS = ", ".join(f"avg({c}) AS {c}" for c in (
    "season", "week", "completions", "attempts", "passing_yards", "passing_tds", "interceptions", "carries",
    "rushing_yards", "rushing_tds", "receptions", "targets", "receiving_yards", "receiving_tds", "passing_epa",
    "fantasy_points", "fantasy_points_ppr", "weekly_source_season", "plays", "epa_total", "epa_per_play",
    "success_rate"))
_ORDER = "(player_id, player_name_abbr, player_name, position, recent_team, season)"

LINKED_CONTRACTS = f"""
WITH d AS ({NAME_DICTIONARY}),
f AS ({FUZZY_BEST_MATCH}),
r AS (SELECT name_key, player_name AS stats_name, 100 AS match_score, 'exact' AS match_method FROM d
      UNION ALL
      SELECT name_key, CASE WHEN accepted THEN stats_name END, score, method FROM f),
c AS (SELECT player_name,
             arg_min(player_id, {_ORDER}) FILTER (WHERE player_id IS NOT NULL) AS player_id,
             arg_min(player_name_abbr, {_ORDER}) FILTER (WHERE player_name_abbr IS NOT NULL) AS player_name_abbr,
             arg_min(position, {_ORDER}) FILTER (WHERE position IS NOT NULL) AS position,
             arg_min(recent_team, {_ORDER}) FILTER (WHERE recent_team IS NOT NULL) AS recent_team,
             {_STATS_MEANS}
      FROM ({PLAYER_SEASON_STATS}) s WHERE player_name IS NOT NULL GROUP BY player_name),
m AS ({MONTHLY_CONTRACTS})
SELECT m.player_name, m.position AS position_x, m.old_team, m.new_team, m.signed_date, m.contract_years,
       m.total_value_m, m.aav_m, CAST(r.match_score AS INTEGER) AS match_score, r.match_method,
       c.player_id, c.player_name_abbr, c.position AS position_y, c.recent_team,
       c.season, c.week, c.completions, c.attempts, c.passing_yards, c.passing_tds, c.interceptions, c.carries,
       c.rushing_yards, c.rushing_tds, c.receptions, c.targets, c.receiving_yards, c.receiving_tds,
       c.passing_epa, c.fantasy_points, c.fantasy_points_ppr, c.weekly_source_season, c.plays, c.epa_total,
       c.epa_per_play, c.success_rate
FROM m LEFT JOIN r ON {name_key('m.player_name')} = r.name_key
       LEFT JOIN c ON r.stats_name = c.player_name
"""

_METRIC = "CASE WHEN aav_m = 0 THEN NULL ELSE epa_per_play / aav_m END"

VALUE_RANKING = f"""
WITH l AS ({LINKED_CONTRACTS}),
v AS (SELECT *, {_METRIC} AS value_metric FROM l)
SELECT player_name, position_x, old_team, new_team, signed_date, contract_years, total_value_m, aav_m,
       match_score, match_method, player_id, position_y, recent_team, plays, epa_total, epa_per_play,
       success_rate, value_metric,
       CASE WHEN value_metric IS NULL THEN NULL WHEN value_metric <= 0 THEN 'overpaid'
            WHEN value_metric <= 0.05 THEN 'fair' WHEN value_metric <= 0.15 THEN 'solid' ELSE 'elite' END
         AS value_tier
FROM v
"""

TOP_VALUE = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY value_metric DESC NULLS LAST, player_name, signed_date,
                                         old_team, aav_m NULLS LAST) AS rank
           FROM ({VALUE_RANKING}) v)
SELECT CAST(rank AS INTEGER) AS rank, player_name, aav_m, epa_per_play, value_metric, value_tier
FROM r WHERE rank <= 10
"""

TIER_HISTOGRAM = f"""
WITH v AS ({VALUE_RANKING})
SELECT * FROM (
  SELECT 1 AS tier_rank, 'overpaid' AS tier, count(*) FILTER (WHERE value_tier = 'overpaid') AS n FROM v
  UNION ALL SELECT 2, 'fair', count(*) FILTER (WHERE value_tier = 'fair') FROM v
  UNION ALL SELECT 3, 'solid', count(*) FILTER (WHERE value_tier = 'solid') FROM v
  UNION ALL SELECT 4, 'elite', count(*) FILTER (WHERE value_tier = 'elite') FROM v
  UNION ALL SELECT 5, NULL, count(*) FILTER (WHERE value_tier IS NULL) FROM v
  UNION ALL SELECT 6, 'total', count(*) FROM v)
"""

MATCH_SUMMARY = f"""
SELECT count(*) FILTER (WHERE match_method = 'exact') AS exact,
       count(*) FILTER (WHERE match_method = 'fuzzy') AS fuzzy,
       count(*) FILTER (WHERE match_method IS NULL) AS unmatched, count(*) AS total
FROM ({LINKED_CONTRACTS}) l
"""

BORDERLINE_MATCHES = f"""
SELECT player_name, match_score, match_method, new_team, aav_m FROM ({LINKED_CONTRACTS}) l
WHERE match_score BETWEEN 85 AND 92
"""

METRIC_INVARIANT = f"""
SELECT player_name, epa_per_play, aav_m, value_metric FROM ({VALUE_RANKING}) v
WHERE epa_per_play IS NOT NULL AND aav_m IS NOT NULL AND aav_m <> 0 AND value_metric IS NULL
"""

TEAM_SPENDING_VALUE = f"""
SELECT new_team, count(*) AS signings, count(aav_m) AS priced, coalesce(sum(aav_m), 0.0) AS total_aav,
       avg(value_metric) AS mean_metric, count(*) FILTER (WHERE value_tier = 'elite') AS elite,
       count(*) FILTER (WHERE value_tier = 'overpaid') AS overpaid
FROM ({VALUE_RANKING}) v GROUP BY new_team
"""

POSITION_VALUE_LEADERS = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY position_x ORDER BY value_metric DESC, player_name,
                                         signed_date, old_team, aav_m, new_team) AS rank
           FROM ({VALUE_RANKING}) v WHERE value_metric IS NOT NULL)
SELECT position_x AS position, CAST(rank AS INTEGER) AS rank, player_name, new_team, aav_m, value_metric,
       value_tier
FROM r WHERE rank <= 5
"""

DISPLAY_KEYS = f"""
SELECT DISTINCT {name_key('player_display_name')} AS k FROM player_weeks WHERE player_display_name IS NOT NULL
"""

NEAR_DUPLICATE_NAMES = f"""
WITH k AS ({DISPLAY_KEYS}),
p AS (SELECT a.k AS key_a, b.k AS key_b, {similarity('a.k', 'b.k')} AS raw_score
      FROM k a JOIN k b ON a.k < b.k)
SELECT key_a, key_b, raw_score, CAST(round_even(raw_score, 0) AS INTEGER) AS score FROM p
WHERE round_even(raw_score, 0) >= 85
"""

BLOCKED_FUZZY_MATCH = f"""
WITH r AS ({DISPLAY_KEYS}),
l AS (SELECT DISTINCT {name_key('player_name')} AS k FROM ({DISTINCT_SIGNINGS}) s
      WHERE {name_key('player_name')} NOT IN (SELECT k FROM r)),
p AS (SELECT l.k AS name_key, r.k AS best_key, {similarity('l.k', 'r.k')} AS raw_score FROM l CROSS JOIN r),
b AS (SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY raw_score DESC, best_key) AS rn FROM p)
SELECT name_key, best_key, raw_score, CAST(round_even(raw_score, 0) AS INTEGER) AS score FROM b
WHERE rn = 1 AND round_even(raw_score, 0) >= 85
"""

MONTHLY_CONTRACTS_ORDERED = f"""
WITH f AS (SELECT * FROM ({FLATTEN_TRANSACTIONS}) x
           WHERE transaction_code IN ('SGN', 'RSGN') AND feed_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
s AS (SELECT player_name, position, old_team, new_team, feed_date AS signed_date,
             min((doc_id, entry_pos, tx_pos)) AS first
      FROM f GROUP BY player_name, position, old_team, new_team, feed_date),
m AS ({FINANCIALS_SCAN})
SELECT s.player_name, s.position, s.old_team, s.new_team, s.signed_date, m.contract_years, m.total_value_m,
       m.aav_m, s.first, m.entry_id
FROM s LEFT JOIN m ON {join_key('s.player_name')} = m.join_key
"""

_LINKED_ORDERED = LINKED_CONTRACTS.replace(
    f"m AS ({MONTHLY_CONTRACTS})", f"m AS ({MONTHLY_CONTRACTS_ORDERED})").replace(
    "c.epa_per_play, c.success_rate\nFROM m", "c.epa_per_play, c.success_rate, m.first, m.entry_id\nFROM m")

LOAD_CONTRACT_FACT = f"""
WITH v AS (SELECT *, {_METRIC} AS value_metric FROM ({_LINKED_ORDERED}) l),
t AS (SELECT *, CASE WHEN value_metric IS NULL THEN NULL WHEN value_metric <= 0 THEN 'overpaid'
                     WHEN value_metric <= 0.05 THEN 'fair' WHEN value_metric <= 0.15 THEN 'solid'
                     ELSE 'elite' END AS value_tier,
             regexp_replace(player_id, '^\\s+|\\s+$', '', 'g') AS pid FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY signed_date, first, entry_id NULLS LAST) AS rn
      FROM t WHERE pid IS NOT NULL AND pid <> ''),
inc AS (SELECT pid AS player_id, {_blank_null('new_team')} AS new_team,
               CAST(contract_years AS SMALLINT) AS contract_years, round_even(total_value_m, 6) AS total_value,
               round_even(aav_m, 6) AS aav, round_even(value_metric, 6) AS value_metric, value_tier,
               CAST(month(signed_date) AS SMALLINT) AS signing_month
        FROM r WHERE rn = 1)
SELECT player_id, new_team, CAST(contract_years AS SMALLINT) AS contract_years, total_value, aav, value_metric,
       value_tier, CAST(signing_month AS SMALLINT) AS signing_month
FROM fact_contracts WHERE player_id NOT IN (SELECT player_id FROM inc)
UNION ALL SELECT * FROM inc
"""

WAREHOUSE_REFRESH = f"""
WITH c AS (
  SELECT 'dim_players' AS table_name, count(*) AS row_count FROM ({LOAD_PLAYER_DIM}) a
  UNION ALL SELECT 'fact_performance', count(*) FROM ({LOAD_PERFORMANCE_FACT}) b
  UNION ALL SELECT 'fact_contracts', count(*) FROM ({LOAD_CONTRACT_FACT}) d),
b AS (SELECT * FROM (VALUES ('dim_players', 1500, 2000), ('fact_performance', 1500, 2000),
                            ('fact_contracts', 30, 60)) v(table_name, expected_low, expected_high))
SELECT table_name, row_count, CAST(expected_low AS BIGINT) AS expected_low,
       CAST(expected_high AS BIGINT) AS expected_high,
       row_count BETWEEN expected_low AND expected_high AS in_range
FROM c JOIN b USING (table_name)
"""

NAME_CLUSTERS = f"""
WITH RECURSIVE k AS (SELECT DISTINCT name_key AS k FROM ({NORMALIZE_NAME}) n),
e AS (SELECT a.k AS src, b.k AS dst FROM k a JOIN k b ON a.k < b.k
      WHERE round_even({similarity('a.k', 'b.k')}, 0) >= 85),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
reach(node, comp) AS (SELECT k, k FROM k UNION SELECT u.dst, r.comp FROM reach r JOIN u ON r.node = u.src),
c AS (SELECT node AS name_key, min(comp) AS cluster_id FROM reach GROUP BY node)
SELECT name_key, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""

FREE_AGENCY_HISTORY = f"""
WITH years AS (SELECT CAST(y AS INTEGER) AS year, CAST(y - 1 AS INTEGER) AS season FROM range(2018, 2027) t(y)),
present AS (SELECT DISTINCT season AS s FROM player_weeks WHERE season >= 1999),
plan AS (SELECT year, season AS eff, (SELECT max(s) FROM present WHERE s <= years.season) AS src FROM years),
totals AS ({SEASON_TOTALS}),
prim AS ({PRIMARY_ROLE}),
stats AS (SELECT plan.year, t.*, p.epa_per_play AS eff_epa
          FROM plan JOIN totals t ON t.season = plan.src
          LEFT JOIN prim p ON p.season = plan.eff AND p.player_id = t.player_id),
f AS (SELECT * FROM ({FLATTEN_TRANSACTIONS}) x
      WHERE transaction_code IN ('SGN', 'RSGN') AND month(feed_date) = 3 AND year(feed_date) BETWEEN 2018 AND 2026),
s AS (SELECT player_name, position, old_team, new_team, feed_date AS signed_date FROM f GROUP BY ALL),
m AS ({FINANCIALS_SCAN}),
con AS (SELECT CAST(year(s.signed_date) AS INTEGER) AS year, s.*, m.aav_m
        FROM s LEFT JOIN m ON {join_key('s.player_name')} = m.join_key),
d AS (SELECT year, {name_key('player_name')} AS name_key,
             arg_max(player_name, {_ORDER}) AS player_name
      FROM stats WHERE player_name IS NOT NULL GROUP BY year, 2),
ck AS (SELECT DISTINCT year, {name_key('player_name')} AS name_key FROM con WHERE player_name IS NOT NULL),
miss AS (SELECT * FROM ck WHERE (year, name_key) NOT IN (SELECT (year, name_key) FROM d)),
pairs AS (SELECT miss.year, miss.name_key, d.name_key AS best_key, d.player_name AS stats_name,
                 {similarity('miss.name_key', 'd.name_key')} AS raw FROM miss JOIN d ON miss.year = d.year),
best AS (SELECT *, row_number() OVER (PARTITION BY year, name_key ORDER BY raw DESC, best_key) AS rn FROM pairs),
r AS (SELECT year, name_key, player_name AS stats_name, 100 AS match_score, 'exact' AS match_method FROM d
      UNION ALL
      SELECT year, name_key, CASE WHEN round_even(raw, 0) >= 85 THEN stats_name END,
             CAST(round_even(raw, 0) AS INTEGER), CASE WHEN round_even(raw, 0) >= 85 THEN 'fuzzy' END
      FROM best WHERE rn = 1),
c AS (SELECT year, player_name,
             arg_min(player_id, {_ORDER}) FILTER (WHERE player_id IS NOT NULL) AS player_id,
             avg(eff_epa) AS epa_per_play
      FROM stats WHERE player_name IS NOT NULL GROUP BY year, player_name),
v AS (SELECT con.year, con.player_name, con.old_team, con.new_team, con.signed_date, con.aav_m,
             CAST(r.match_score AS INTEGER) AS match_score, r.match_method, c.player_id, c.epa_per_play,
             CASE WHEN con.aav_m = 0 THEN NULL ELSE c.epa_per_play / con.aav_m END AS value_metric
      FROM con LEFT JOIN r ON con.year = r.year AND {name_key('con.player_name')} = r.name_key
               LEFT JOIN c ON c.year = con.year AND c.player_name = r.stats_name)
SELECT *, CASE WHEN value_metric IS NULL THEN NULL WHEN value_metric <= 0 THEN 'overpaid'
               WHEN value_metric <= 0.05 THEN 'fair' WHEN value_metric <= 0.15 THEN 'solid' ELSE 'elite' END
          AS value_tier
FROM v
"""

PLAYER_TEAM_HISTORY = """
WITH d AS (SELECT DISTINCT player_id, season, week, recent_team AS team FROM player_weeks
           WHERE player_id IS NOT NULL AND recent_team IS NOT NULL),
m AS (SELECT *, team IS DISTINCT FROM lag(team) OVER o AS moved FROM d WINDOW o AS (PARTITION BY player_id ORDER BY season, week, team)),
r AS (SELECT *, sum(CAST(moved AS INTEGER)) OVER (PARTITION BY player_id ORDER BY season, week, team) AS stint FROM m)
SELECT player_id, CAST(stint AS INTEGER) AS stint_no, team,
       arg_min(season, (season, week)) AS first_season, arg_min(week, (season, week)) AS first_week,
       arg_max(season, (season, week)) AS last_season, arg_max(week, (season, week)) AS last_week,
       count(*) AS weeks, stint = max(stint) OVER (PARTITION BY player_id) AS is_current
FROM r GROUP BY player_id, stint, team
"""

VALUE_METRIC_TREND = f"""
WITH h AS (SELECT DISTINCT ON (player_id, player_name, signed_date, old_team, new_team, aav_m) *
           FROM ({FREE_AGENCY_HISTORY}) v WHERE player_id IS NOT NULL),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY player_id ORDER BY signed_date, player_name, old_team, new_team, aav_m NULLS LAST)
                     AS INTEGER) AS signing_no FROM h),
p AS (SELECT n.*, (SELECT arg_max(e.value_metric, e.signing_no) FROM n e
                   WHERE e.player_id = n.player_id AND e.signed_date < n.signed_date AND e.value_metric IS NOT NULL) AS prev_value_metric
      FROM n)
SELECT player_id, signing_no, year, player_name, signed_date, old_team, new_team, aav_m, epa_per_play, value_metric,
       prev_value_metric, value_metric - prev_value_metric AS metric_change
FROM p
"""

_HISTORY_BY_POSITION = FREE_AGENCY_HISTORY.replace("con.player_name, con.old_team", "con.player_name, con.position, con.old_team")

COMPARABLE_SIGNINGS = f"""
WITH h AS (SELECT * FROM ({_HISTORY_BY_POSITION}) v WHERE epa_per_play IS NOT NULL),
t AS (SELECT DISTINCT player_name, position, old_team, new_team, signed_date, epa_per_play FROM h WHERE year = 2026),
e AS (SELECT DISTINCT player_name, position, old_team, new_team, signed_date, epa_per_play, aav_m FROM h WHERE year < 2026 AND aav_m > 0),
r AS (SELECT t.player_name, t.position, t.old_team, t.new_team, t.signed_date, e.player_name AS comp_player_name,
             e.new_team AS comp_new_team, e.signed_date AS comp_signed_date, e.aav_m AS comp_aav_m,
             abs(t.epa_per_play - e.epa_per_play) AS epa_gap,
             row_number() OVER (PARTITION BY t.player_name, t.position, t.old_team, t.new_team, t.signed_date
                                ORDER BY abs(t.epa_per_play - e.epa_per_play), e.signed_date DESC, e.player_name, e.old_team, e.new_team, e.aav_m) AS n
      FROM t JOIN e ON t.position = e.position)
SELECT player_name, position, old_team, new_team, signed_date, CAST(n AS INTEGER) AS rank, comp_player_name, comp_new_team,
       comp_signed_date, comp_aav_m, epa_gap
FROM r WHERE n <= 5
"""

REALISED_CONTRACT_VALUE = f"""
WITH r AS (SELECT v.*, p.epa_per_play AS next_epa_per_play,
                  CASE WHEN aav_m = 0 THEN NULL ELSE p.epa_per_play / aav_m END AS realised_metric
           FROM ({FREE_AGENCY_HISTORY}) v LEFT JOIN ({PRIMARY_ROLE}) p ON p.player_id = v.player_id AND p.season = v.year
           WHERE v.player_id IS NOT NULL)
SELECT year, player_name, new_team, signed_date, player_id, aav_m, epa_per_play, value_metric, value_tier, next_epa_per_play,
       realised_metric,
       CASE WHEN realised_metric IS NULL THEN NULL WHEN realised_metric <= 0 THEN 'overpaid' WHEN realised_metric <= 0.05 THEN 'fair'
            WHEN realised_metric <= 0.15 THEN 'solid' ELSE 'elite' END AS realised_tier,
       realised_metric - value_metric AS metric_change
FROM r
"""


def _preview(table: str, load: str, columns: str) -> str:
    """Differences between a stored table and the same table after its load."""
    return " UNION ALL ".join(
        [f"SELECT '{table}' AS table_name, n.player_id, NULL AS column_name, 'insert' AS change, NULL AS old_value, NULL AS new_value "
         f"FROM ({load}) n WHERE n.player_id NOT IN (SELECT player_id FROM {table})"]
        + [f"SELECT '{table}', n.player_id, '{c}', CASE WHEN n.{c} IS NULL THEN 'lost' ELSE 'update' END, CAST(o.{c} AS VARCHAR), CAST(n.{c} AS VARCHAR) "
           f"FROM ({load}) n JOIN {table} o USING (player_id) WHERE n.{c} IS DISTINCT FROM o.{c}" for c in columns.split()])


REFRESH_PREVIEW = " UNION ALL ".join([
    _preview("dim_players", LOAD_PLAYER_DIM, "full_name position age team_2025"),
    _preview("fact_performance", LOAD_PERFORMANCE_FACT, "season plays epa_total epa_per_play success_rate touchdowns fantasy_pts"),
    _preview("fact_contracts", LOAD_CONTRACT_FACT, "new_team contract_years total_value aav value_metric value_tier signing_month"),
])
