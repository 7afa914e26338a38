import random
from collections import Counter

import numpy as np
import pytest

from tessera.operators import embeddings


def lists(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id long, tokens array<string>")


def test_neighbours_are_counted_by_nearness(spark):
    rows = [["a", "b", "a", "c"], ["a", "a"], ["x"], [], None]
    want = Counter()
    for t in rows:
        for i, left in enumerate(t or []):
            for j in range(i + 1, min(len(t), i + 3)):
                want[left, t[j]] += 1 / (j - i)
                if left != t[j]:
                    want[t[j], left] += 1 / (j - i)
    got = {(r.a, r.b): r.weight for r in embeddings.neighbour_counts(lists(spark, rows), "tokens", window=2).collect()}
    assert got == pytest.approx(dict(want))


def test_words_that_share_neighbours_are_alike(spark):
    made = random.Random(0)
    themes = ["river stone bridge water bank".split(), "violin choir organ drum flute".split()]
    rows = [[made.choice(theme) for _ in range(12)] for theme in themes for _ in range(40)] + [["alone"]]
    words = {r.word: np.array(r.vector) for r in embeddings.word_vectors(lists(spark, rows), "tokens").collect()}
    assert set(words) == {*themes[0], *themes[1], "alone"} and not words["alone"].any()

    def likeness(a, b):
        return words[a] @ words[b] / np.linalg.norm(words[a]) / np.linalg.norm(words[b])

    for own, other in (themes, themes[::-1]):
        assert min(likeness(own[0], w) for w in own) > 0.8 > 0.5 > max(likeness(own[0], w) for w in other)


def test_means_count_repeats_and_do_not_depend_on_order(spark):
    words = spark.createDataFrame([("a", [0.1, 1.0]), ("b", [0.7, -3.0]), ("c", [1e-9, 0.0])], "word string, vector array<double>")
    rows = [["a", "b", "a"], ["a", "b", "a"], ["c"], [], None]
    got = {r.id: r.vector for r in embeddings.mean_vectors(lists(spark, rows).repartition(3), "tokens", words, size=2).collect()}
    assert got[0] == got[1] == pytest.approx([0.3, -1 / 3], abs=1e-12) and got[2] == pytest.approx([1e-9, 0.0], abs=1e-12)
    assert got[3] == got[4] == [0.0, 0.0]


def test_lists_without_neighbours_have_zero_vectors(spark):
    assert [tuple(r) for r in embeddings.word_vectors(lists(spark, [["a"], []]), "tokens").collect()] == [("a", [0.0] * 3)]


def test_neighbours_are_counted_once(spark):
    counts = embeddings.neighbour_counts(lists(spark, [["a", "b", "a"]]), "tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Aggregate" not in plan


def test_words_are_counted_where_their_rows_lie(spark):
    rows = [["a", "b", "a"], ["a"], [], None, ["b"] * 3]
    counts = embeddings.word_counts(lists(spark, rows).repartition(2), "id", "tokens", rows=2)
    assert sorted(map(tuple, counts.collect())) == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (4, "b", 3)]
    means = embeddings.mean_vectors(lists(spark, rows), "tokens", spark.createDataFrame([("a", [1.0])], "word string, vector array<double>"), size=1)
    plan = means._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Generate" not in plan
    assert "strategy=shuffle_hash" in plan
