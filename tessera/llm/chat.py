"""Chat conversations formatted into training windows of a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes one window: it keeps the system turn, repeats a limited
history before the span, and only answers that no earlier window trained on
count towards the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer a chat model.  None of them is part of another one
#: beyond its start, so marking each one's first character is enough.
CONTROL = ["<|", "<s>", "</s>", "[INST]", "[/INST]"]
#: Tokens of a turn's three marks and its role.
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, also
    where backslashes follow it already, so that ``unescape`` is exact."""
    starts = "|".join(rf"\Q{c[0]}\E(?=\\*\Q{c[1:]}\E)" for c in CONTROL)
    return F.regexp_replace(text, starts, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    marks = "|".join(rf"(?<=\Q{c[0]}\E)\\(?=\\*\Q{c[1:]}\E)" for c in CONTROL)
    return F.regexp_replace(text, marks, "")


def estimated_tokens(text: Column) -> Column:
    """A token per four bytes, about what byte-pair vocabularies need."""
    return F.ceil(F.octet_length(text) / 4)


def _rows(conversations: DataFrame, tokens: Column | None) -> DataFrame:
    """Turns in their written form, with their tokens."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    count = estimated_tokens(text) if tokens is None else tokens
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), escape(text).alias("text"),
        F.coalesce(count, F.lit(0)).cast("long").alias("tokens"))


def _with_earlier_blocks(rows: DataFrame, block_turns: int, history_turns: int) -> DataFrame:
    """Deal turns to blocks, and copy into each further block of a conversation
    what its windows repeat: the system turn and the last turns before it.
    ``place`` tells apart the system turn's copy (0), other copies (1) and a
    block's own turns (2)."""
    number = F.coalesce(F.greatest("turn", F.lit(0)), F.lit(0))
    own = rows.withColumns({"block": F.floor(number / block_turns), "place": F.lit(2)})
    copied = own.filter((number % block_turns >= block_turns - history_turns) & F.col("turn").isNotNull()).withColumns(
        {"block": F.col("block") + 1, "place": F.lit(1)})
    # Only conversations of several blocks look for their first turn.
    long = own.groupBy("conv_id").agg(F.max("block").alias("blocks"), F.min(F.struct("turn", "role")).alias("first"))
    long = long.filter((F.col("blocks") > 0) & (F.col("first.role") == "system")).select(
        F.col("conv_id").alias("long_id"), "blocks", F.col("first.turn").alias("first_turn"))
    leading = own.filter("role = 'system'").join(
        long, F.col("conv_id").eqNullSafe(F.col("long_id")) & F.col("turn").eqNullSafe(F.col("first_turn")))
    leading = leading.groupBy("conv_id", "turn", "role", "blocks").agg(F.min(F.struct("text", "tokens")).alias("said"))
    leading = leading.select("conv_id", "turn", "role", "said.text", "said.tokens",
                             F.explode(F.sequence(F.lit(1).cast("long"), "blocks")).alias("block"), F.lit(0).alias("place"))
    return own.unionByName(copied).unionByName(leading)


def _starts(turns: Column, room: Column, later_room: Column) -> Column:
    """Places in ``turns`` where spans start.  ``upto`` sums the tokens of all
    turns as far as each one; a span ends before the turn that would take the
    sum since its start beyond the room."""
    def step(state: Column, turn: Column) -> Column:
        space = F.when(F.size(state["starts"]) == 1, room).otherwise(later_room)
        opens = (F.size(state["starts"]) == 0) | (turn["upto"] - state["before"] > space)
        return F.when((turn["place"] == 2) & opens, F.struct(
            F.concat(state["starts"], F.array(turn["at"])).alias("starts"), (turn["upto"] - turn["tokens"]).alias("before"))).otherwise(state)

    none = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).cast("long").alias("before"))
    return F.aggregate(turns, none, step, lambda state: state["starts"])


def chat_windows(conversations: DataFrame, budget: int = 1024, history_tokens: int = 256, history_turns: int = 4,
                 tokens: Column | None = None, block_turns: int = 256) -> DataFrame:
    """Format conversations into windows of whole turns within ``budget`` tokens.

    ``conversations`` holds ``conv_id, turn, role, text``; other columns are
    ignored.  Turns go by ``turn``, then role and text; rows without a turn
    number come first, null roles and texts are empty, and repeated rows are
    turns of their own.  A null ``conv_id`` is a conversation like any other.
    ``tokens`` counts the tokens of a row's text (by default an estimate from
    its bytes).

    Each window holds the conversation's leading system turn, then at most
    ``history_turns`` turns from before its span that have ``history_tokens``
    tokens together, then the span.  No turn is cut: one that is too long for the
    budget has a window to itself, which then exceeds it.  Blocks of
    ``block_turns`` turn numbers are formatted apart, so a conversation of any
    length is spread over tasks.

    Returns ``conv_id, block, window, text, repeated, tokens, targets``: the
    formatted text, how many turns at its start are repeated from earlier
    windows, and the answers that count towards the loss, as ``start`` (from 0)
    and ``length`` in characters.
    """
    rows = _with_earlier_blocks(_rows(conversations, tokens), block_turns, history_turns)
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    said = rows.withColumns({
        "tokens": F.col("tokens") + MARK_TOKENS, "said": F.concat(head, "text", F.lit(END)),
        "head": F.length(head), "target": F.when(F.col("role") == "assistant", F.length("text"))})
    order = Window.partitionBy("conv_id", "block").orderBy("place", "turn", "role", "text", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    summed = said.select(
        "conv_id", "block", F.struct(
            (F.count("*").over(order) - 1).cast("int").alias("at"), "place", "role", "tokens",
            F.sum("tokens").over(order).alias("upto"), F.sum(F.length("said")).over(order).alias("chars_upto"),
            "said", "head", "target").alias("turn"))
    blocks = summed.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    leads = (F.col("turns")[0]["role"] == "system") & ((F.col("block") == 0) | (F.col("turns")[0]["place"] == 0))
    system = F.when(leads, F.col("turns")[0]["tokens"]).otherwise(0)
    # In a conversation's first span the system turn is one of the turns.
    first_room = F.when(F.col("block") == 0, F.lit(budget)).otherwise(budget - history_tokens - system)
    cut = blocks.withColumn("leads", leads.cast("int")).withColumn(
        "starts", _starts(F.col("turns"), first_room, budget - history_tokens - system))
    spans = cut.select("conv_id", "block", "turns", "leads", "starts", F.posexplode("starts").alias("window", "start"))
    end = F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns"))
    before = F.get("turns", F.col("start") - 1)["upto"]
    earlier = F.filter(F.slice("turns", F.greatest(F.col("start") - history_turns, F.col("leads")) + 1,
                               F.least(F.lit(history_turns), F.greatest(F.col("start") - F.col("leads"), F.lit(0)))),
                       lambda turn: F.col("before") - turn["upto"] + turn["tokens"] <= history_tokens)
    # The system turn is repeated wherever it is not part of the span.
    lead = F.slice("turns", 1, F.least("leads", "start"))
    parts = (spans.withColumns({"before": before, "end": end})
             .select("conv_id", "block", "window", F.concat(lead, earlier).alias("again"),
                     F.slice("turns", F.col("start") + 1, F.col("end") - F.col("start")).alias("span")))

    def length(turns: str) -> Column:
        return F.aggregate(turns, F.lit(0).cast("long"), lambda total, turn: total + F.length(turn["said"]))

    shift = F.col("shift") - F.col("span")[0]["chars_upto"] + F.length(F.col("span")[0]["said"])
    answers = F.filter("span", lambda turn: turn["target"].isNotNull())
    targets = F.transform(answers, lambda turn: F.struct(
        (shift + turn["chars_upto"] - F.length(turn["said"]) + turn["head"]).alias("start"), turn["target"].cast("long").alias("length")))
    everything = F.concat("again", "span")
    return parts.withColumn("shift", length("again")).select(
        "conv_id", "block", "window", F.array_join(F.transform(everything, lambda turn: turn["said"]), "").alias("text"),
        F.size("again").alias("repeated"),
        F.aggregate(everything, F.lit(0).cast("long"), lambda total, turn: total + turn["tokens"]).alias("tokens"), targets.alias("targets"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back from their texts: adds ``turns``, the
    ``role`` and ``text`` of each turn that a window adds to those before it, and
    ``answers``, the texts under its loss mask."""
    pieces = F.split("text", rf"\Q{END}\E")
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        return F.struct(unescape(F.substring(role, F.lit(len(TURN) + 1), F.length(role))).alias("role"),
                        unescape(F.substring_index(piece, TEXT, -1)).alias("text"))

    def answer(place: Column) -> Column:
        return unescape(F.substring(F.col("text"), (place["start"] + 1).cast("int"), place["length"].cast("int")))

    return windows.withColumns({"turns": F.transform(new, turn), "answers": F.transform("targets", answer)})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What formatted windows hold of each conversation, read back from them:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  The digests cover role and text of each turn, a line
    each, and all text that counts towards the loss."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    answers = F.array_join("answers", "")
    parts = read_windows(windows).select(
        "conv_id", F.size("turns").alias("turns"), F.length("text").alias("chars"), F.length(answers).alias("loss"),
        F.struct("block", "window", spoken.alias("spoken"), answers.alias("answers")).alias("part"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("loss").alias("loss_chars"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.spoken", ""), 256).alias("turns_sha256"),
                        "loss_chars", F.sha2(F.array_join("parts.answers", ""), 256).alias("loss_sha256"), "formatted_chars")
