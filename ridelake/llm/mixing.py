"""Mixing of sources to temperature weights.

Each source gets a weight proportional to its share of tokens, raised to an exponent. An exponent of 1
keeps the natural mix and 0 gives every source the same weight. The exponent is bisected to the lowest value
that keeps the mix's entropy, or the number of times a source is repeated, within a limit. Documents
are then drawn in blocks of a random permutation of their source until its token budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.session import fixed, join_checked

#: No source is repeated more often than this on average.
MOST_EPOCHS = 2.0
#: Exponents tried in one pass over the table of sources, and passes; each pass narrows the range by their number.
TRIED = 16
PASSES = 5
#: Blocks of a source's permutation. The block in which the budget ends is cut at a document.
BLOCKS = 1 << 16


def _mix_at(shares: DataFrame, exponents: list[float]) -> DataFrame:
    """Entropy and largest repetition of the mix at each exponent."""
    power = F.pow("share", "exponent")
    tried = shares.where("share > 0").withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
    return tried.groupBy("exponent").agg(
        (F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)).alias("entropy"),
        (F.max(power / F.col("share")) / F.sum(power)).alias("epochs"),
    )


def fit_exponent(shares: DataFrame, entropy: float | None = None, most_epochs: float | None = MOST_EPOCHS, budget: float = 1.0) -> float:
    """The lowest exponent from 0 to 1 at which the mix meets the limit.

    With ``entropy`` (nats), the flattest mix of at most that entropy; else the flattest mix
    that repeats no source more than ``most_epochs`` times for a ``budget`` in multiples of all tokens.
    A limit that even the natural mix exceeds gives exponent 1.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        exponents = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        rows = {r["exponent"]: r for r in _mix_at(shares, exponents).collect()}
        fits = lambda r: r["entropy"] <= entropy + 1e-9 if entropy is not None else r["epochs"] * budget <= most_epochs + 1e-9
        good = [x for x in exponents if x in rows and fits(rows[x])]
        if not good or good[0] == low:
            return low if good else 1.0
        low, high = exponents[exponents.index(good[0]) - 1], good[0]
    return high


def token_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.coalesce(F.regexp_count(spaced, F.lit(r"[^ ]++")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", entropy: float | None = None,
    most_epochs: float = MOST_EPOCHS, budget: float = 1.0, seed: int = 17,
) -> DataFrame:
    """``docs`` drawn so that sources have their temperature weights; adds ``epoch``, from 0.

    ``budget`` is the number of tokens to draw, in multiples of all tokens. A source whose budget exceeds its
    tokens is repeated whole, then drawn in part; each repetition has its own ``epoch``. Documents
    without a source form a source of their own. Documents without tokens cost nothing and are drawn as
    the others of their block. Rows that repeat a key are drawn together. An existing column ``epoch`` is
    replaced.
    """
    place = F.xxhash64(F.lit(seed), F.col(key))
    block = F.shiftrightunsigned(place, 64 - BLOCKS.bit_length() + 1)
    named = docs.select(F.struct(F.col(source)).alias("_source"), block.alias("block"), place.alias("place"), token_count(F.col(text)).alias("tokens"))
    placed = fixed(named)
    blocks = fixed(placed.groupBy("_source", "block").agg(F.sum("tokens").alias("tokens")))
    shares = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    total = shares.agg(F.sum("tokens")).first()[0] or 0
    shares = fixed(shares.withColumn("share", F.col("tokens") / F.lit(max(total, 1))))
    exponent = fit_exponent(shares, entropy, most_epochs, budget)
    norm = shares.where("share > 0").agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    drawn = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / norm * budget * total).otherwise(0)
    plan = shares.withColumn("drawn", F.round(drawn).cast("long")).select(
        "_source", F.when(F.col("tokens") > 0, F.floor(F.col("drawn") / F.col("tokens"))).otherwise(1).alias("whole"),
        F.when(F.col("tokens") > 0, F.col("drawn") % F.col("tokens")).otherwise(0).alias("rest"),
    )
    ends = fixed(plan.join(_cuts(placed, blocks, plan), "_source", "left"))
    epochs = F.col("whole") + F.coalesce((F.col("_block") < F.col("cut")) | ((F.col("_block") == F.col("cut")) & (F.col("_place") <= F.col("last"))), F.lit(False)).cast("int")
    rows = join_checked(docs.withColumns({"_source": F.struct(F.col(source)), "_place": place, "_block": block}), ends, "_source")
    repeated = rows.withColumn("_epochs", epochs.cast("int")).where("_epochs > 0")
    kept = [c for c in docs.columns if c != "epoch"]
    return repeated.select(*kept, F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch"))


def _cuts(placed: DataFrame, blocks: DataFrame, plan: DataFrame) -> DataFrame:
    """Where the last, partial repetition of each source ends: the block ``cut`` and the place of its ``last`` document."""
    by_block = Window.partitionBy("_source").orderBy("block")
    summed = blocks.withColumn("until", F.sum("tokens").over(by_block)).join(plan.select("_source", "rest"), "_source").where("rest > 0")
    cut = summed.where("until >= rest").groupBy("_source").agg(F.min(F.struct("block", "until", "tokens", "rest")).alias("c"))
    cut = cut.select("_source", "c.block", (F.col("c.rest") - F.col("c.until") + F.col("c.tokens")).alias("left"))
    inside = placed.join(fixed(cut), ["_source", "block"])
    by_place = Window.partitionBy("_source", "block").orderBy("place")
    last = inside.withColumn("before", F.sum("tokens").over(by_place) - F.col("tokens")).where("before < left")
    return last.groupBy("_source").agg(F.max("block").alias("cut"), F.max("place").alias("last"))
