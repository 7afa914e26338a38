import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing


def plain_raking(cells, targets, rounds=500):
    weights = dict(cells)
    for _ in range(rounds):
        for i, wanted in enumerate(targets):
            for value, share in wanted.items():
                own = [c for c in weights if c[i] == value]
                total = sum(weights[c] for c in own)
                for c in own:
                    weights[c] *= share / total
    return weights


def test_margins_reach_their_targets(spark):
    made = random.Random(8)
    cells = {(a, b, c): made.randrange(1, 900) for a in ("s", "t", None) for b in ("en", "de") for c in ("x", "y", "z")}
    targets = [{"s": 0.2, "t": 0.5, None: 0.3}, {"en": 0.6, "de": 0.4}, {"x": 0.1, "y": 0.1, "z": 0.8}]
    table = spark.createDataFrame([(*k, v) for k, v in cells.items()], "source string, lang string, topic string, tokens long")
    wanted = {n: spark.createDataFrame(list(t.items()), "value string, target double") for n, t in zip(("source", "lang", "topic"), targets)}
    got = {(r["source"], r["lang"], r["topic"]): r["weight"] for r in mixing.rake(table, wanted, 1e-9).collect()}
    for cell, weight in plain_raking(cells, targets).items():
        assert got[cell] == pytest.approx(weight, abs=1e-7)


def test_drawn_documents_follow_the_targets(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").otherwise("small").alias("source"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise("en").alias("lang"), F.lit("a b c").alias("text"), F.lit(1).alias("tokens"))
    half = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "value string, target double")
    same = spark.createDataFrame([(None, 1 / 3), ("en", 2 / 3)], "value string, target double")
    out = mixing.mix_documents(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(3), {"source": half, "lang": same})
    assert out.columns[:5] == docs.columns and out.count() == 40_000
    drawn = {r["source"]: r["count"] for r in out.filter("drawn").groupBy("source").count().collect()}
    assert drawn["small"] >= 11_900 and abs(drawn["big"] / drawn["small"] - 1) < 0.05
    assert out.filter("drawn").filter("lang IS NULL").count() / sum(drawn.values()) == pytest.approx(1 / 3, abs=0.02)


def test_a_stray_document_does_not_shrink_the_sample(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").otherwise("small").alias("source"), F.lit("en").alias("lang"))
    stray = spark.createDataFrame([(-1, "stray", None)], "doc_id long, source string, lang string")

    def drawn(table):
        return mixing.mix_documents(table, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(300)).filter("drawn")

    with_stray = drawn(docs.union(stray))
    assert with_stray.count() > 0.98 * drawn(docs).count() > 0.9 * 20_000
    assert with_stray.filter("source = 'stray'").count() == 1


def test_cells_that_run_out_are_made_up_for(spark):
    raked = spark.createDataFrame([("a", 10, 0.4), ("b", 500, 0.3), ("c", 900, 0.3), ("d", 50, 0.0)], "source string, tokens long, weight double")

    def supplied(budget):
        return {r["source"]: r["tokens"] * r["chance"] for r in mixing.cell_chances(raked, budget).collect()}

    assert supplied(20) == pytest.approx({"a": 8, "b": 6, "c": 6, "d": 0})
    assert supplied(610) == pytest.approx({"a": 10, "b": 300, "c": 300, "d": 0})
    assert supplied(1210) == pytest.approx({"a": 10, "b": 500, "c": 700, "d": 0})
    assert supplied(5000) == pytest.approx({"a": 10, "b": 500, "c": 900, "d": 0})


def test_documents_without_words_are_never_drawn(spark):
    docs = spark.createDataFrame([(1, None, "s"), (2, "", None), (3, "word", "s"), (3, "word", "s")], "doc_id long, text string, source string")
    out = mixing.mix_documents(docs, {"source": F.col("source"), "topic": mixing.topic_of(F.col("text"))}, F.regexp_count("text", F.lit(r"\S+")))
    assert sorted((r["doc_id"], r["drawn"]) for r in out.collect()) == [(1, False), (2, False), (3, True), (3, True)]
    assert mixing.mix_documents(docs.limit(0), {"source": F.col("source")}, F.lit(1)).collect() == []


def test_topics_go_by_the_first_mark(spark):
    rows = spark.createDataFrame([("a @ b",), ("MIT License | @",), ("x = 1",), ("a | b",), ("plain",)], "t string")
    assert [r[0] for r in rows.select(mixing.topic_of(F.col("t"))).collect()] == ["contact", "licence", "code", "table", "general"]
