"""Laws and hand-worked results of jobs that report on whole tables."""

import os

from pyspark.sql import functions as F

from tessera.plans import logs, posts, solar, streams, titanic, topics
from tessera.storage import read_table
from tessera.streaming import sinks
from tessera.streaming.sources import table_stream


def test_author_ranks_match_a_hand_worked_round_and_sum_to_one(spark):
    # Made-up posts: c is retweeted by a and b, a also retweets b; one repeat, one self-retweet.
    rows = [(1, "RT @c: x", True, "a"), (1, "RT @c: x", True, "a"), (2, "RT @b: y", True, "a"), (3, "RT @c: z", True, "b"),
            (4, "RT @b: me", True, "b"), (5, "hello", False, "d"), (6, "RT @c no colon", True, "d"), (7, "RT @c: w", True, None)]
    feed = spark.createDataFrame(rows, "id long, text string, is_retweet boolean, name string").withColumn(
        "user", F.struct(F.col("name").alias("screen_name")))
    got = {r.screen_name: r for r in posts.rank_authors(feed, rounds=1).collect()}
    idle = 0.5  # c and d retweet nobody
    base = 0.15 / 4 + 0.85 * idle / 4
    want = {"a": base, "b": base + 0.85 * 0.125, "c": base + 0.85 * (0.125 + 0.25), "d": base}
    assert got.keys() == want.keys() and all(abs(got[k]["rank"] - v) < 1e-12 for k, v in want.items())
    assert (got["c"].n_retweets, got["c"].n_retweeters, got["a"].n_retweets) == (2, 2, 0)
    assert abs(posts.rank_authors(feed).agg(F.sum("rank")).first()[0] - 1) < 1e-9
    assert posts.rank_authors(feed.limit(0), rounds=1).count() == 0


def test_pay_history_opens_replaces_and_ends_versions(spark):
    # Made-up pay records: (offset, value); None deletes, the repeat at 2 changes nothing.
    told = [(0, None), (1, '{"Ann":"10"}'), (2, '{"Ann":"10"}'), (3, '{"Ann":"12"}'), (3, '{"Ann":"12"}'), (4, None), (6, '{"Ann":"12"}')]
    log = spark.createDataFrame([("staff-pay", 0, o, v) for o, v in told], "topic string, partition int, offset long, v string").select(
        "topic", "partition", "offset", F.lit(b"7").alias("key"), F.col("v").cast("binary").alias("value"),
        F.timestamp_seconds(100 - F.col("offset")).alias("timestamp"), F.lit(0).alias("timestampType"))
    for block in (1, 2, 3, 100):
        got = [(r.version, r.name, r.amount, r.from_offset, r.to_offset) for r in logs.pay_history(log, block).orderBy("version").collect()]
        assert got == [(1, "Ann", 10, 1, 3), (2, "Ann", 12, 3, 4), (3, "Ann", 12, 6, None)]


def test_pay_history_does_not_depend_on_the_size_of_blocks(spark, sf001):
    pay = read_table(spark, sf001, "log_records").where("topic = 'staff-pay'")
    whole = sorted(logs.pay_history(pay).collect())
    assert len(whole) > 100
    for block in (7, 64):
        assert sorted(logs.pay_history(pay, block).collect()) == whole


def test_station_clustering_never_gets_worse(spark, sf001):
    costs = [r.cost for r in solar.station_kmeans_history(spark, sf001).orderBy("round").collect()]
    assert 1 <= len(costs) <= 50 and all(b <= a * (1 + 1e-9) for a, b in zip(costs, costs[1:]))
    assert abs(costs[0] - solar.kmeans_cost(spark, sf001).first().cost) < 1e-6 * costs[0]
    final = solar.station_final_clusters(spark, sf001).collect()
    placed = read_table(spark, sf001, "grid_points").where("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert sum(r.n_points for r in final) == placed and {r.n_nonempty for r in final} == {sum(r.n_points > 0 for r in final)}


def test_daily_topic_shares_sum_to_one(spark, sf001):
    rows = topics.post_topic_trends(spark, sf001).collect()
    days = {r.day for r in rows}
    assert days and len(rows) == 5 * len(days)
    assert all(abs(sum(r.share for r in rows if r.day == day) - 1) < 1e-6 for day in days)


def test_one_survival_model_is_chosen_by_cross_validation(spark, sf001):
    rows = titanic.survival_model_comparison(spark, sf001).collect()
    best = min(rows, key=lambda r: (-r.cv_accuracy, r.model))
    assert len(rows) == 4 and [r.model for r in rows if r.chosen] == [best.model]
    assert all(0.5 < r.auc <= 1 and 0.5 < r.accuracy <= 1 for r in rows)


def test_traffic_alerts_are_written_once_over_restarts(spark, tmp_folder):
    # Made-up records of one topic: offset o arrives in hour o // 4; some are delivered again.
    def arrive(offsets):
        rows = spark.createDataFrame([(o,) for o in offsets], "offset long")
        rows.select(F.lit(b"k").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                    "offset", F.timestamp_seconds(F.floor(F.col("offset") / 4) * 3600).alias("timestamp")).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/log")

    def run():
        stream = table_stream(spark, f"{tmp_folder}/log")
        got = streams.watch_traffic(stream, f"{tmp_folder}/out", f"{tmp_folder}/checkpoint", limit=3)
        return sorted((r.n_records, r.n_bytes, r.alert) for r in got.collect())

    arrive([0, 1, 2, 2, 4])
    assert run() == [(1, 1, False), (3, 3, True)]
    arrive([3, 1, 5, 6])
    assert run() == [(3, 3, True), (4, 4, True)]
    alerts = sinks.read_appended(spark, f"{tmp_folder}/out/alerts", streams.TRAFFIC_SCHEMA)
    assert alerts.count() == alerts.select("window_start").distinct().count() == 2
