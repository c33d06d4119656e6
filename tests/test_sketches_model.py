import os

import pyspark.sql.functions as F

from capwise.plans import model, sketches
from capwise.plans.stats import play_latest_version
from capwise.sources.tables import Tables


def test_distinct_players_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plays = Tables(spark, root).play_events()
    ids = plays.select("season", "posteam", F.explode(F.array(
        "passer_player_id", "rusher_player_id", "receiver_player_id")).alias("p"))
    exact = {(r.season, r.posteam): r.n for r in ids.groupBy("season", "posteam")
             .agg(F.count_distinct("p").alias("n")).collect()}
    est = {(r.season, r.posteam): r.est_players for r in sketches.approx_distinct_players_job(spark, root).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 2)


def test_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    latest = play_latest_version(Tables(spark, root).play_events())
    vals = {}
    for r in latest.where(F.col("play_type").isin("pass", "run") & F.col("epa").isNotNull()) \
            .select("season", "play_type", "epa").collect():
        vals.setdefault((r.season, r.play_type), []).append(r.epa)
    for r in sketches.approx_epa_quantiles_job(spark, root).collect():
        v = sorted(vals[(r.season, r.play_type)])
        n = len(v)
        assert r.n == n
        for q, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_fair_aav_model_beats_the_mean_on_held_out_year(spark, data_dir):
    from capwise.plans.valuation import march_history
    from capwise.session import materialize
    root = os.path.join(data_dir, "sf0.1")
    history = materialize(march_history(spark, root, 2018, 2026), "test-history")
    history = model.with_games(history, spark.read.parquet(os.path.join(data_dir, "sf0.01", "player_weeks.parquet")))
    rows = model.model_rows(history)
    train, test = rows.where("year < 2025"), rows.where("year = 2025")
    fitted = model.fair_aav_pipeline().fit(train)
    pred = fitted.transform(test)
    mean = train.agg(F.avg("label")).first()[0]
    err = pred.agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("m"),
                   F.avg((F.lit(mean) - F.col("label")) ** 2).alias("b")).first()
    assert err.m <= err.b * 1.05
    flagged = model.fit_and_flag(history, 2026).collect()
    assert flagged and all(r.flag in ("bargain", "fair", "premium") for r in flagged)


def test_fair_aav_model_learns_from_the_first_year_of_the_feed(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.01")
    feed = Tables(spark, root).feed_documents()
    older = feed.where("year(feed_date) = 2018").withColumn("feed_date", F.add_months("feed_date", -24).cast(feed.schema["feed_date"].dataType))
    feed.unionByName(older).write.parquet(f"{scratch}/feed_documents.parquet")
    asked = []
    monkeypatch.setattr(model, "march_history", lambda spark, root, first, *rest: asked.append(first))
    monkeypatch.setattr(model, "materialize", lambda history, name: history)
    monkeypatch.setattr(model, "with_games", lambda history, weeks: history)
    monkeypatch.setattr(model, "fit_and_flag", lambda history, year: history)
    monkeypatch.setattr(Tables, "player_weeks", lambda tables: None)
    model.fair_aav_model_job(spark, scratch)
    assert asked == [2016]
