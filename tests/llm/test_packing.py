import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tessera.llm import packing, tokens
from tessera.llm.tokens import Encoder, encoder, words_of

PARTS = [*"ab1'.,é漢\u0301 \t\n\r\x0b\x1c\x85\xa0\u2028\u3000", "  ", " s", "'s", "ß", "É", "ª", "words", " the", ".\n"]
SPACING = st.lists(st.sampled_from(PARTS), max_size=30).map("".join)


def one_by_one(lengths, capacity):
    """Best-fit decreasing, one piece after the other."""
    bins = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(bins) if room >= length]
        if fitting:
            bins[min(fitting)[1]] -= length
        else:
            bins.append(capacity - length)
    return sorted(bins)


def filled(runs, capacity):
    used = defaultdict(list)
    for run in runs:
        for k in range(run.count):
            used[run.sequence + k].append((run.offset, run.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return sorted(capacity - sum(n for _, n in places) for places in used.values())


def test_plan_equals_placing_pieces_one_by_one():
    made = random.Random(5)
    for capacity in (1, 7, 16, 64):
        for _ in range(40):
            lengths = [made.randint(1, capacity) for _ in range(made.randint(0, 90))]
            runs = packing.plan_packing(Counter(lengths), capacity)
            assert filled(runs, capacity) == one_by_one(lengths, capacity)


def test_only_long_documents_are_cut():
    assert packing.cut_points(8, 8) == [(0, 8)]
    assert packing.cut_points(16, 8) == [(0, 8), (8, 8)]
    assert packing.cut_points(19, 8) == [(0, 3), (3, 8), (11, 8)]


@settings(max_examples=400, deadline=None)
@given(text=SPACING)
def test_ids_equal_those_of_the_whole_text(tokenizer, plain_ids, text):
    with open(tokenizer, encoding="utf-8") as file:
        encode = encoder(file.read()).encode
    assert "".join(words_of(text)) == text
    assert np.frombuffer(encode([text])[0], dtype="<u4").tolist() == plain_ids(text)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.none() | st.lists(st.sampled_from([*PARTS, *"_$7²ªµſ×Ж\ufeff", "\n\n", "...", "Été", "<|endoftext|>"]), max_size=12)
                      .map("".join), max_size=6))
def test_texts_of_a_batch_do_not_mix(tokenizer, plain_ids, texts):
    with open(tokenizer, encoding="utf-8") as file:
        encode = encoder(file.read()).encode
    column = pa.array(["before", *texts], pa.string())[1:]
    for packed in (encode(texts), encode(column)):
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in packed] == [plain_ids(text) for text in texts]


def test_words_are_remembered_apart_from_marks_and_line_breaks(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        words = Encoder(file.read())
    words.encode(["a house and a ship\nhouse"])
    known = len(words)
    words.encode([f"a {word}{mark}\nhouse{mark} and" for word in ("house", "ship") for mark in (",", ".", "!", "***")])
    assert len(words) == known + 4


def test_ids_stay_the_same_when_words_are_forgotten(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    with open(tokenizer, encoding="utf-8") as file:
        words = Encoder(file.read())
    for text in ["one two three four", "two five", "six seven, eight nine", "one two", "two  six"]:
        assert np.frombuffer(words.encode([text])[0], dtype="<u4").tolist() == plain_ids(text)
        assert len(words) <= 3 + 6


def test_packed_documents_hold_every_id_once(spark, tokenizer, plain_ids):
    texts = [None, "", "one", "one", "two words  here\n\nand more ", "<|endoftext|> is text", "x y " * 70, "long " * 33]
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)] + [(2, "one", "extra", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int").repartition(3)
    packed = packing.pack_documents(docs, tokenizer, capacity=16)
    pieces = defaultdict(list)
    for r in packed.collect():
        assert r["length"] == len(r["ids"]) <= 16
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
    assert sorted(pieces.pop(2)) == [(0, 0, [*plain_ids("one"), 2])] * 2
    for doc, own in pieces.items():
        ids = [x for _, start, part in sorted(own) for x in part]
        assert ids == [*plain_ids(texts[doc]), 2]
        assert [start for _, start, _ in sorted(own)] == [s for s, _ in packing.cut_points(len(ids), 16)]
    made = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    lengths = [n for t in [*texts, "one"] for _, n in packing.cut_points(len(plain_ids(t)) + 1, 16)]
    assert sorted(16 - len(ids) for ids in made.values()) == one_by_one(lengths, 16)
    for r in packed.collect():
        assert made[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["ids"]


def test_index_tells_of_the_ids_that_are_stored(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two three " * 9), (2, None)], "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer, capacity=16)
    assert sorted(packing.packed_index(packed).collect()) == sorted(packed.drop("ids").collect())
    other = packed.withColumn("ids", F.array(F.lit(7), F.lit(8)))
    crc = zlib.crc32(np.array([7, 8], dtype="<u4").tobytes())
    assert {(r["length"], r["ids_crc32"]) for r in packing.packed_index(other).collect()} == {(2, crc)}


def test_ids_can_be_kept_as_bytes(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two three " * 9), (2, None)], "doc_id long, text string")
    arrays = packing.pack_documents(docs, tokenizer, capacity=16)
    packed = packing.pack_documents(docs, tokenizer, capacity=16, id_type="<u2")
    assert sorted(packing.packed_index(packed, "<u2").collect()) == sorted(arrays.drop("ids").collect())
    ids = {(r["doc_id"], r["piece"]): np.frombuffer(r["ids"], dtype="<u2").tolist() for r in packed.collect()}
    assert ids == {(r["doc_id"], r["piece"]): r["ids"] for r in arrays.collect()}
    with pytest.raises(PythonException, match="does not fit"):
        packing.pack_documents(docs, tokenizer, capacity=16, id_type="u1")


def test_no_documents_give_no_sequences(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer).collect() == []
