"""Mixing sources to target weights.

Iterative proportional fitting rakes the tokens of each cell (say a source, a
language and a topic) until every margin has its target share.  The raked
weights are scaled to a budget of tokens.  Cells that hold less than their part
of it are drawn whole, and the others make up for them in proportion to their
weights, so a cell's size bounds what it gives but not what the others give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: What a document is about, by the first mark that its text contains.
TOPICS = {"licence": ["icense"], "contact": ["@"], "table": [" | "], "code": [" = ", "=="]}


def topic_of(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """The first topic of which ``text`` contains a mark, else ``general``."""
    found = F.lit("general")
    for name, marks in reversed(topics.items()):
        held = F.lit(False)
        for mark in marks:
            held = held | text.contains(mark)
        found = F.when(held, name).otherwise(found)
    return found


def smoothed_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """``value, target``: the margin's own shares raised to ``power`` and
    scaled to one.  Powers below 1 raise what is rare."""
    shares = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("tokens"))
    raised = F.pow(F.col("tokens"), F.lit(power))
    return shares.select("value", (raised / F.sum(raised).over(Window.partitionBy())).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-6, rounds: int = 100) -> DataFrame:
    """Scale ``tokens`` of ``cells`` to ``weight`` until the shares of each
    margin lie within ``tolerance`` of its targets (tables of ``value,
    target``), in ``rounds`` passes at most.  Cells whose value has no target
    weigh nothing."""
    margins = list(targets)
    state = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, wanted in targets.items():
        state = state.join(wanted.select(F.col("value").alias("_v"), F.col("target").alias(f"_{margin}")),
                           F.col(margin).eqNullSafe(F.col("_v")), "left").drop("_v").fillna(0.0, [f"_{margin}"])
    state = stored(state, "cells")
    for _ in range(0, rounds, 5):
        # One row per cell: few, however many documents there are.
        state = state.coalesce(1)
        for _ in range(5):
            for margin in margins:
                total = F.sum("weight").over(Window.partitionBy(margin))
                state = state.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"_{margin}") / total).otherwise(0.0))
        state = stored(state, "cells")
        off = 0.0
        for margin in margins:
            shares = state.groupBy(margin, f"_{margin}").agg(F.sum("weight").alias("share"))
            off = max(off, shares.agg(F.max(F.abs(F.col("share") - F.col(f"_{margin}")))).first()[0] or 0.0)
        if off <= tolerance:
            break
    return state.select(*cells.columns, "weight")


def cell_chances(raked: DataFrame, budget: float | None = None, missing: float = 0.01) -> DataFrame:
    """``raked`` with ``chance``, the part of each cell's ``tokens`` to draw so
    that ``budget`` tokens come together in proportion to ``weight``.

    Cells that run out are drawn whole and the others supply the rest.  Without
    a budget it is the largest for which the whole cells lack at most the share
    ``missing`` of it; cells of less weight together than that never bound it.
    """
    # One row per cell: few, however many documents there are.
    every = Window.partitionBy()
    names = [c for c in raked.columns if c not in ("tokens", "weight")]
    scarcest = every.orderBy(F.desc("_factor"), *names)
    upto = scarcest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = scarcest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cells = (raked.withColumn("_share", F.col("weight") / F.sum("weight").over(every))
             .withColumn("_factor", F.col("_share") / F.col("tokens"))
             .withColumns({"_held": F.sum("tokens").over(upto), "_wanted": F.sum("_share").over(upto), "_left": F.sum("_share").over(onward)}))
    if budget is None:
        bound = F.when(F.col("_wanted") > missing, F.col("_held") / (F.col("_wanted") - missing))
        total = F.least(F.min(bound).over(every), F.sum("tokens").over(every))
    else:
        total = F.lit(float(budget))
    # Tokens per share if all scarcer cells are drawn whole and this one is not.
    scale = (F.col("_total") - F.col("_held") + F.col("tokens")) / F.col("_left")
    cells = cells.withColumn("_total", total).withColumn("_scale", F.when(F.col("_left") > 0, scale))
    open_scale = F.max(F.when(F.col("_scale") * F.col("_factor") < 1, F.col("_scale"))).over(every)
    chance = F.when(F.col("_factor") > 0, F.least(F.lit(1.0), F.coalesce(F.col("_factor") * open_scale, F.lit(1.0)))).otherwise(0.0)
    return cells.select(*raked.columns, chance.alias("chance"))


def _drawn(docs: DataFrame, margins: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None,
           power: float, budget: float | None, seed: int) -> DataFrame:
    """``document`` (a struct of all columns), ``mix``, ``probability, drawn``."""
    own = docs.select(F.struct("*").alias("document"), F.struct(
        *(c.cast("string").alias(n) for n, c in margins.items()), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")).alias("mix"))
    names = [F.col("mix")[name].alias(name) for name in margins]
    cells = stored(own.groupBy(*names).agg(F.sum("mix.tokens").alias("tokens")), "mix-cells").filter("tokens > 0")
    if targets is None:
        targets = {name: smoothed_targets(cells, name, power) for name in margins}
    raked = rake(cells, targets)
    chances = stored(cell_chances(raked, budget).select(F.struct(*margins).alias("cell"), "chance"), "mix-chances")
    chance = F.when(F.col("mix.tokens") > 0, F.coalesce("chance", F.lit(0.0))).otherwise(0.0)
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("document.doc_id")), F.lit(1 << 40)) / float(1 << 40) < chance
    return own.join(chances, F.struct(*names).eqNullSafe(F.col("cell")), "left").select(
        "document", "mix", chance.alias("probability"), drawn.alias("drawn"))


def mix_documents(docs: DataFrame, margins: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None = None,
                  power: float = 0.9, budget: float | None = None, seed: int = 1) -> DataFrame:
    """Draw documents so that their tokens have the target share in every
    margin.

    ``margins`` names the expressions to balance and ``tokens`` gives a
    document's size.  ``targets`` holds a table of ``value, target`` per
    margin; without it the margins' own shares are smoothed by ``power``.
    ``budget`` is the number of tokens to draw; see ``cell_chances`` for what
    happens without it and for cells that hold too little.
    A null value is a value of its own; documents without tokens have
    probability 0; whether a document is drawn depends on its ``doc_id`` and
    ``seed`` alone, so repeated rows stay or go together; an empty table
    gives an empty result.

    Returns ``docs`` with the columns ``mix``, a struct of the margins and
    ``tokens``, and ``probability`` and ``drawn``, which take the place of
    columns of the same names.
    """
    kept = [F.col("document")[name].alias(name) for name in docs.columns if name not in ("mix", "probability", "drawn")]
    return _drawn(docs, margins, tokens, targets, power, budget, seed).select(*kept, "mix", "probability", "drawn")


def draw_documents(docs: DataFrame, margins: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None = None,
                   power: float = 0.9, budget: float | None = None, seed: int = 1) -> DataFrame:
    """The documents that :func:`mix_documents` draws, with all their columns."""
    return _drawn(docs, margins, tokens, targets, power, budget, seed).filter("drawn").select("document.*")
