import itertools
import random
import re
from collections import Counter

from tessera.llm import spelling


def one_edit(word, letters):
    """All words that one edit makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(texts, min_length=5, min_count=3, ratio=2):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    letters = sorted(set("".join(words)))
    near = {w: [x for x in one_edit(w, letters) if x in words] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= ratio * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_equal_a_search_over_all_edits(spark):
    made = random.Random(5)
    texts = []
    for _ in range(300):
        base = "".join(made.choice("abé") for _ in range(made.randrange(4, 9)))
        for word in (base, *made.sample(sorted(one_edit(base, "abÉ")), 3)):
            texts.append(f"{word} " * made.randrange(1, 30) + made.choice(["", "ÀB1cd", "x-Y"]))
    # A chain: each word is one edit from the next, which is twice as frequent.
    for i in range(7):
        texts.append(" ".join(["Q" * i + "w" * (12 - i)] * 3 * 2 ** i))
    texts += [None, "", "...", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = brute_force(texts)
    assert set(got) == want and len(got) == len(want)
    assert ("w" * 12, "q" + "w" * 11, "q" * 6 + "w" * 6, 3, 1, 6) in want


def test_each_pair_comes_once_without_a_search_for_repeats(spark):
    made = {"".join(letters) for size in range(2, 8) for letters in itertools.product("aé", repeat=size)}
    words = spark.createDataFrame([(word, len(word)) for word in sorted(made)], "word string, n long")
    pairs = spelling.words_one_edit_apart(words)
    got = [tuple(row) for row in pairs.collect()]
    want = {(a, len(a), b, len(b)) for a in made for b in one_edit(a, "aé") & made if (len(a), a) < (len(b), b)}
    assert set(got) == want and len(got) == len(want)
    assert "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("ab cd",), ("lonely",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_counts_are_passed_on_before_they_grow(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    docs = spark.createDataFrame([("Apple pear apple",), ("apple melon",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs, 5).collect()} == {("apple", 3), ("melon", 1)}
