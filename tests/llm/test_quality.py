import math
import random
from collections import Counter

import pytest

from tessera.llm import quality


def plain_perplexity(texts):
    """Modified Kneser-Ney written out over dictionaries: the perplexity of any
    text under a model of ``texts``."""
    n = quality.ORDER

    def grams(text):
        padded = " " * (n - 1) + text + " "
        return [padded[i:i + n] for i in range(len(text) + 1)]

    counts = {n: Counter(gram for text in texts for gram in grams(text))}
    for level in range(n - 1, 0, -1):
        counts[level] = Counter(gram[1:] for gram in counts[level + 1])
    cuts = {level: quality.discounts(*(sum(v == c for v in own.values()) for c in (1, 2, 3, 4))) for level, own in counts.items()}
    around = {}
    for level, own in counts.items():
        for gram, count in own.items():
            total, freed = around.get(gram[:-1], (0, 0))
            around[gram[:-1]] = (total + count, freed + cuts[level][min(count, 3) - 1])

    def chance(gram, less):
        """``less`` takes away one occurrence, and with the last one the n-gram."""
        if not gram:
            return 1 / (1 + len(counts[1]))
        level, count = len(gram), counts[len(gram)][gram]
        lower = chance(gram[1:], less and count == 1)
        if gram[:-1] not in around:
            return lower
        total, freed = around[gram[:-1]]
        if less:
            freed += (cuts[level][min(count - 1, 3) - 1] if count > 1 else 0) - cuts[level][min(count, 3) - 1]
            total, count = total - 1, count - 1
        return ((count - cuts[level][min(count, 3) - 1] if count else 0) + freed * lower) / total if total else lower

    def perplexity(text, trained):
        return math.exp(-sum(math.log(chance(gram, trained)) for gram in grams(text)) / (len(text) + 1)) if text else None

    return perplexity


def test_perplexities_equal_the_formula(spark):
    made = random.Random(1)
    letters = "abcde fgh.É1 \n日本語"
    texts = ["".join(made.choice(letters) for _ in range(made.randrange(60))) for _ in range(60)]
    texts += ["Привет мир", "😀 x", "never seen: ŽŽŽ", None, "", texts[0]]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = {r["doc_id"]: r["perplexity"] for r in quality.judge_quality(docs, docs.filter("doc_id % 2 = 0")).collect()}
    want = plain_perplexity([t or "" for t in texts[::2]])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == (pytest.approx(want(text, i % 2 == 0), rel=1e-9) if text else None)


def test_limits_follow_each_language(spark):
    made = random.Random(7)
    rows = [(i, " ".join(made.choice(words) for _ in range(made.randrange(3, 40))), lang)
            for lang, words in (("de", ["und", "der", "Fluss"]), ("ru", ["река", "камень", "мост", "вода"]), (None, ["a", "b"])) for i in range(60)]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)] + [(500, "der und der Fluss und", "xx"), (501, "qq zz", "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2)
    trusted = docs.filter("doc_id % 3 = 0")
    perplexity = plain_perplexity([text for i, text, _ in rows if i % 3 == 0])
    scores = {i: (math.log(perplexity(text, i % 3 == 0)), math.sqrt(len(text)), lang) for i, text, lang in rows}

    def limits(names):
        # Percentiles as Spark takes them: the smallest value with that share at or below it.
        def percentile(values, share):
            return sorted(values)[max(0, math.ceil(share * len(values)) - 1)]

        known = [scores[i] for i in scores if i % 3 == 0 and scores[i][2] in names]
        medians = {lang: percentile([v for v, _, l in known if l == lang], 0.5) for lang in {l for _, _, l in known}}
        middle = percentile([v for v, _, _ in known], 0.5)
        return middle, percentile([(v - medians[lang]) * size for v, size, lang in known], 0.9)

    got = {r["doc_id"]: r["accepted"] for r in quality.judge_quality(docs, trusted, quantile=0.9).collect()}
    for i, (value, size, lang) in scores.items():
        middle, most = limits([lang] if lang != "xx" else ["de", "ru", None])
        assert got[i] == ((value - middle) * size <= most + 1e-9), i
    assert not got[501] and 0 < sum(not ok for ok in got.values()) < 40


def test_each_row_is_judged_by_itself(spark):
    good = "the river runs over the stone and down the river "
    rows = [(None, good * 3, "en"), (None, "@@## XX" * 9, "en"), (7, good, "en"), (7, "ZZ99$$" * 9, "en"), (None, None, "en")]
    rows += [(i, good * (i % 5 + 1), "en") for i in range(10, 60)]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, _n int, perplexity string")
    kept = quality.drop_poor(docs, docs.filter("doc_id >= 10"))
    assert kept.columns == docs.columns
    assert sorted(r["_n"] for r in kept.collect()) == [0, 2, *range(5, 55)]


def test_odd_text_is_rejected_and_plain_text_kept(spark):
    made = random.Random(4)

    def prose(n):
        return " ".join(made.choice(["the", "river", "runs", "down", "stone", "and", "over"]) for _ in range(n))

    rows = [(i, prose(made.randrange(5, 80)), "en" if i % 3 else None) for i in range(200)]
    odd = [(900, "XQ## " * 50, "en"), (901, "$$$ ZZ9 " * 40, None), (902, "@@@@ " * 40, "xx"), (903, None, "en"), (904, "", "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, lang string, perplexity int")
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 2)] + [(0,), (None,)], "doc_id long")
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, trusted).collect()}
    assert len(got) == 205 and not any(got[i]["accepted"] for i, _, _ in odd)
    assert all(got[i]["accepted"] for i in range(0, 200, 2))
    assert sum(got[i]["accepted"] for i in range(200)) > 185
    assert got[903]["perplexity"] is None and got[904]["perplexity"] is None
    assert quality.judge_quality(docs.limit(0), trusted).collect() == []
    assert all(r["accepted"] for r in quality.judge_quality(docs, trusted.limit(0)).collect() if r["perplexity"])
