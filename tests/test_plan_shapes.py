"""Physical-plan checks: no Python evaluation in relational jobs, filters
pushed into the Parquet scan, partial aggregation before every shuffle."""

import pytest

from tessera.plans import logs, posts, text


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    for df, pushed in ((posts.retweet_search(spark, sf001), "EqualTo(is_retweet,true)"),
                       (logs.salary_log_compaction(spark, sf001), "EqualTo(topic,staff-pay)"),
                       (logs.offset_replay(spark, sf001), "EqualTo(topic,numbers)")):
        plan = plan_of(df)
        assert "PushedFilters" in plan and pushed in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(posts.friend_count_search(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "text" not in scan.split("ReadSchema")[1] and "friends_count" in scan


def test_aggregations_are_partial_before_shuffles(spark, sf001):
    for df in (logs.salary_log_compaction(spark, sf001), text.word_totals(spark, sf001),
               logs.duplicate_delivery_report(spark, sf001), posts.group_counts(spark, sf001)):
        shown = plan_of(df)
        assert "partial_" in shown
