import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import aggregates, columns, sampling


def test_prefix_columns_renames_all_at_once(spark):
    df = spark.createDataFrame([(1, 2)], "a int, p_a int")
    assert columns.prefix_columns(df, "p_").columns == ["p_a", "p_p_a"]


def test_cast_column_keeps_position_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("1", "x", "a"), ("2", "y", "b")], "a string, b string, c string")
    out = columns.cast_column(df, "b", "int")
    assert out.columns == ["a", "b", "c"]
    assert [r.b for r in out.collect()] == [None, None]


def test_apply_schema_casts_by_name_and_rejects_missing(spark):
    df = spark.createDataFrame([(True, 2.345, "z")], "e boolean, g double, s string")
    out = columns.apply_schema(df, {"e": "int", "g": "decimal(3,2)"})
    row = out.first()
    assert out.columns == ["e", "g", "s"] and row.e == 1 and str(row.g) == "2.35"
    with pytest.raises(ValueError):
        columns.apply_schema(df, {"missing": "int"})


def test_fill_constants_replaces_null_and_nan_only(spark):
    df = spark.createDataFrame([(None, "x"), (float("nan"), None), (3.0, "y")], "d double, s string")
    out = columns.fill_constants(df, {"d": 1.5, "s": ""}).collect()
    assert [(r.d, r.s) for r in out] == [(1.5, "x"), (1.5, ""), (3.0, "y")]


def test_impute_mean_ignores_nan_and_null(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan")), (4, 4.0)], "k int, v double")
    assert [r.v for r in columns.impute_mean(df, ["v"]).orderBy("k").collect()] == [2.0, 3.0, 3.0, 4.0]


def test_bucket_by_ranges_first_match_wins(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.99,), (5.0,), (22.0,), (22.5,), (None,)], "age double")
    ranges = [(5.0, 22.0, True, "young"), (2.0, 5.0, False, "active")]
    got = [r.bucket for r in columns.bucket_by_ranges(df, "age", ranges, "elder").collect()]
    assert got == ["elder", "active", "active", "young", "young", "elder", "elder"]


def test_recode_values_exact_match_with_default(spark):
    df = spark.createDataFrame([("S",), ("s",), (None,), ("Q",)], "c string")
    got = [r.o for r in columns.recode_values(df, "c", {"S": "south", "Q": "quay"}, "unknown", "o").collect()]
    assert got == ["south", "unknown", "unknown", "quay"]


def test_keyed_split_is_deterministic_disjoint_and_keeps_copies_together(spark):
    df = spark.range(2000).select((F.col("id") % 1000).alias("k"))
    train, test = sampling.train_test_split(df, (0.7, 0.3), seed=42, key="k")
    tk = {r.k for r in train.collect()}
    sk = {r.k for r in test.collect()}
    assert not tk & sk and len(tk | sk) == 1000
    assert 600 < len(tk) < 800
    again, _ = sampling.train_test_split(df.repartition(7), (0.7, 0.3), seed=42, key="k")
    assert {r.k for r in again.collect()} == tk


def test_fold_adds_start_value_once(spark):
    df = spark.createDataFrame([(3,)], "x int").repartition(4)
    row = df.agg(F.sum("x").alias("t"), aggregates.fold_sum("x", 10).alias("f")).first()
    assert row.t == 3 and row.f == 13
    empty = df.where("x > 5").agg(F.sum("x").alias("t"), aggregates.fold_sum("x", 10).alias("f")).first()
    assert empty.t is None and empty.f == 10


def test_describe_columns_numbers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (6.0,)], "a double")
    row = aggregates.describe_columns(df, ["a"]).first()
    assert row.n == 3 and row.mean == 3.0 and row.min == 1.0 and row.max == 6.0
    assert math.isclose(row.stddev, math.sqrt(((1 - 3) ** 2 + (2 - 3) ** 2 + (6 - 3) ** 2) / 2))


def test_count_distinct_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (None, None), (1.0, 2.0)], "a double, b double")
    row = aggregates.count_distinct(df, ["a", "b"]).first()
    assert (row.n_rows, row.n_distinct) == (4, 3)


def test_top_k_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "w string, n int")
    got = [(r.rank, r.w) for r in aggregates.top_k(df, "n", 3, tiebreak=["w"]).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_top_memberships_heaviest_first_lowest_index_on_ties(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.3],), ([0.4, 0.2, 0.4],)], "p array<double>")
    rows = df.select(aggregates.top_memberships("p", 2).alias("t")).collect()
    assert [(m["index"], m["weight"]) for m in rows[0].t] == [(1, 0.5), (2, 0.3)]
    assert [m["index"] for m in rows[1].t] == [0, 2]


def test_row_multiplicity_sums_to_row_count(spark):
    df = spark.createDataFrame([(b"a", 1), (b"a", 1), (None, 1), (None, 1), (b"b", 2)], "k binary, v int")
    rows = aggregates.row_multiplicity(df).collect()
    assert sum(r.n for r in rows) == 5 and len(rows) == 3


def test_approx_quantiles_stay_within_rank_bound(spark):
    values = [float(i % 97) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").withColumn("g", F.lit(1))
    rows = aggregates.approx_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).orderBy("q").collect()
    n = len(values)
    for r in rows:
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n


def test_filter_any_of_uses_typed_literals_for_long_ids(spark):
    ids = [630000000000000004, 630000000000000037]
    df = spark.createDataFrame([(i,) for i in ids + [630000000000000005]], "id long")
    assert sorted(r.id for r in columns.filter_any_of(df, "id", ids).collect()) == ids


def test_consecutive_ids_follow_the_order_across_partitions(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    rows = aggregates.consecutive_ids(df, [F.desc("k")], "rid").collect()
    assert sorted(r.rid for r in rows) == list(range(5000))
    assert all(r.k == 4999 - r.rid for r in rows)
