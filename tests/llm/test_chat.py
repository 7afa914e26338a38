import hashlib
import random

from pyspark.sql import functions as F

from tessera.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def window_texts(turns, budget, history_tokens, history_turns):
    """Windows of ``(role, text, tokens)`` turns, span by span: the turns that
    are repeated, and those that are new."""
    system = turns[0][2] if turns[0][0] == "system" else 0
    spans, room = [], budget
    for turn in turns:
        if not spans or sum(t[2] for t in spans[-1]) + turn[2] > room:
            room = budget if not spans else budget - history_tokens - system
            spans.append([])
        spans[-1].append(turn)
    start, out = 0, []
    for span in spans:
        lead = turns[:1] if system and start else []
        earlier = turns[max(start - history_turns, len(lead)):start]
        while sum(t[2] for t in earlier) > history_tokens:
            earlier = earlier[1:]
        out.append((lead + earlier, span))
        start += len(span)
    return out


def written(turn):
    return f"<|turn|>{turn[0]}<|text|>{turn[1]}<|end|>"


def test_windows_repeat_the_system_turn_and_a_limited_history(spark):
    # Made-up turns.
    made = random.Random(4)
    talks = {}
    for conv in range(40):
        roles = (["system"] if conv % 2 else []) + ["user", "assistant"] * made.randrange(1, 12)
        talks[conv] = [(role, "x" * made.choice([4, 10, 30, 120]), 0) for role in roles]
        talks[conv] = [(role, text, -(-len(text) // 4) + chat.MARK_TOKENS) for role, text, _ in talks[conv]]
    rows = [(conv, i, role, text) for conv, turns in talks.items() for i, (role, text, _) in enumerate(turns)]
    made.shuffle(rows)
    got = {}
    for r in chat.chat_windows(spark.createDataFrame(rows, SCHEMA), 80, 20, 3).orderBy("conv_id", "block", "window").collect():
        got.setdefault(r["conv_id"], []).append(r)
    for conv, turns in talks.items():
        want = window_texts(turns, 80, 20, 3)
        assert [r["text"] for r in got[conv]] == ["".join(map(written, again + span)) for again, span in want]
        assert [r["repeated"] for r in got[conv]] == [len(again) for again, _ in want]
        for r, (_, span) in zip(got[conv], want):
            assert [r["text"][t["start"]:t["start"] + t["length"]] for t in r["targets"]] == [t[1] for t in span if t[0] == "assistant"]
            assert r["tokens"] <= 80 or len(span) == 1


def test_control_strings_survive_in_texts(spark):
    made = random.Random(1)
    texts = ["", "plain", "</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "a<", "|>", "<<s>", "[[INST]\\", "<\\\\\\s>"]
    texts += ["".join(made.choice(["<", "|", "\\", "s>", "/", "[", "INST]", "é\n", "😀"]) for _ in range(12)) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for r in rows.select("t", "e", chat.unescape(F.col("e")).alias("back")).collect():
        assert r["back"] == r["t"] and not any(c in r["e"] for c in chat.CONTROL)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_all_turns_can_be_read_back_from_the_windows(spark):
    # Made-up turns, with odd rows: nulls, repeated rows and turn numbers, and
    # a conversation of many blocks.
    rows = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
            (2, None, None, None), (2, 3, "assistant", None), (2, 3, "assistant", "é😀" * 3000), (2, 3, "system", "odd"), (3, 5, "<|text|>", ""),
            (None, 1, "assistant", "b"), (None, 0, "user", "a")]
    rows += [(9, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"turn {i} " * (i % 7)) for i in range(100)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", tokens int, block string").repartition(5)
    windows = chat.chat_windows(table, 60, 20, 3, block_turns=8).persist()
    got = {r["conv_id"]: r for r in chat.conversation_digests(windows).collect()}
    assert set(got) == {1, 2, 3, 9, None}
    for conv, r in got.items():
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv)
        answers = "".join(text for _, _, role, text in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for _, _, role, text in own))
        assert r["loss_chars"] == len(answers) and r["loss_sha256"] == digest(answers)
    for r in windows.filter("conv_id = 9").collect():
        assert r["text"].count("<|turn|>system<|text|>") == 1
        assert (r["repeated"] > 0) == (r["block"] + r["window"] > 0)
    assert chat.chat_windows(table.limit(0)).collect() == []


def test_token_counts_of_the_caller(spark):
    table = spark.createDataFrame([(1, i, "user", "x", 50) for i in range(4)], SCHEMA + ", mine int")
    assert chat.chat_windows(table, 120, 0, tokens=F.col("mine")).count() == 2
