"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Each source's documents are shuffled and laid end to end; the stream is cut into blocks of equal
word count. A slot k of the schedule goes to the source whose share of the cumulative weights holds
the fractional part of k times the golden ratio, so every stretch of the schedule is close to the
target mix. The j-th slot of a source takes its j-th block; after the last block it starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.session import materialize

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
MAX_SLOTS = 1_000_000
SHUFFLE_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has (source, size). Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ...
    and share the sum of all sizes by weight. No source gives more than ``max_repeats`` times its
    size; what it can't give is shared by the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = by_source.withColumn("weight", ((F.row_number().over(ordered) - 1) % 3 + 1).cast("double"))
    limit = F.col("source_size") * max_repeats
    # Raise one water level: a source is full once level * weight reaches its limit. With sources in
    # the order in which they fill up, the level is the first that no later source is too small for.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = (weighed.withColumn("full_at", limit / F.col("weight"))
              .withColumn("before", F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.col("before")) / F.col("open"))
              .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)))
    return levels.select("source", "source_size", F.least(limit, F.coalesce("level", limit / F.col("weight")) * F.col("weight")).alias("target"))


def shuffled_positions(sizes: DataFrame, seed: int) -> DataFrame:
    """``sizes`` (row_key, source, size) with ``begin``: words of its source that come before it, in seeded random order.

    Running sums go over hash buckets first and within each bucket second, so no task sorts a whole source.
    """
    keyed = sizes.withColumn("order", F.xxhash64("row_key", F.lit(seed))).withColumn(
        "bucket", F.pmod("order", F.lit(SHUFFLE_BUCKETS)))
    earlier = (keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("base", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
               .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "base"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("size").over(within))
    return (placed.join(earlier, placed["source"].eqNullSafe(earlier["s"]) & (placed["bucket"] == earlier["b"]))
            .select("row_key", "source", "size", (F.col("base") + F.col("upto") - F.col("size")).alias("begin")))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: (slot, source, turn, first, last), the words of the source's endless stream it takes.

    Slots of a source follow each other without gaps and stop exactly at its rounded target. Each source
    has a closing slot, numbered null, for what the sequence leaves over.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.where("target > 0").withColumn("to", F.sum("target").over(upto) / F.lit(float(total or 1)))
    table = shares.agg(F.array_sort(F.collect_list(F.struct("to", "source", "target"))).alias("shares"))
    slots = targets.sparkSession.range(int(total // block_words)).select(
        F.col("id").alias("slot"), F.expr(f"pmod((id + 1) * {GOLDEN}D, 1D)").alias("point"))
    served = slots.withColumn("shares", table.scalar()).withColumn("hit", F.coalesce(
        F.get(F.filter("shares", lambda s: s["to"] > F.col("point")), F.lit(0)), F.element_at("shares", -1)))
    served = served.select("slot", "hit.source", "hit.target").union(
        shares.select(F.lit(None).cast("long").alias("slot"), "source", "target"))
    turn = Window.partitionBy("source").orderBy(F.col("slot").asc_nulls_last())
    wanted = F.round("target").cast("long")
    return (served.withColumn("turn", F.row_number().over(turn) - 1)
            .withColumn("first", F.col("turn") * F.lit(block_words).cast("long"))
            .withColumn("last", F.when(F.col("slot").isNull(), wanted).otherwise(
                F.least(F.col("first") + block_words, wanted)))
            .where("first < last").select("slot", "source", "turn", "first", "last"))


def mix_sources(docs: DataFrame, row_key: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """How often each document is used: (row_key, source, size, source_size, target, taken).

    ``taken`` is the number of the document's words in the mix, repeats counted. Empty and null texts
    have size 0 and give nothing; a null source is a source of its own. Rows that repeat a key count
    as one document with their sizes added. The same rows and seed give the same mix. Blocks hold
    ``block_words`` words, or more in a very large corpus, so that the schedule stays under a million slots.
    """
    sizes = (docs.select(F.col(row_key).alias("row_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
             .groupBy("row_key", "source").agg(F.sum("size").alias("size")))
    sizes = materialize(sizes, "mix-sizes")
    targets = materialize(source_targets(sizes), "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(block_words, -(-total // MAX_SLOTS))
    placed = shuffled_positions(sizes, seed)
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    # A slot that crosses the end of its source's stream continues at the start of the next pass.
    plan = schedule(targets, block_words)
    plan = plan.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    size = F.col("source_size")
    passes = F.sequence((F.col("first") / size).cast("long"), ((F.col("last") - 1) / size).cast("long"))
    cut = plan.withColumn("pass", F.explode(passes)).select(
        F.col("source").alias("from_source"),
        F.greatest(F.col("first") - F.col("pass") * size, F.lit(0)).alias("lo"),
        F.least(F.col("last") - F.col("pass") * size, size).alias("hi"))
    block = lambda c: (c / block_words).cast("long")
    cut = cut.withColumn("block", F.explode(F.sequence(block(F.col("lo")), block(F.col("hi") - 1))))
    cut = (cut.withColumn("lo", F.greatest("lo", F.col("block") * block_words))
           .withColumn("hi", F.least("hi", (F.col("block") + 1) * block_words))
           .groupBy("from_source", "block").agg(F.collect_list(F.struct("lo", "hi")).alias("uses")))
    pieces = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(block(F.col("begin")), block(F.col("begin") + F.col("size") - 1))))
    begin, end = F.greatest(F.col("begin"), F.col("block") * block_words), F.least(
        F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.withColumns({"begin": begin, "end": end})
    overlap = F.aggregate("uses", F.lit(0).cast("long"), lambda sum_, use: sum_ + F.greatest(
        F.least(use["hi"], F.col("end")) - F.greatest(use["lo"], F.col("begin")), F.lit(0)))
    used = (pieces.join(cut, F.col("source").eqNullSafe(F.col("from_source")) & (pieces["block"] == cut["block"]))
            .groupBy("row_key", "source").agg(F.sum(overlap).alias("taken"))
            .select(F.col("row_key").alias("k"), F.col("source").alias("s"), "taken"))
    return (placed.join(used, F.col("row_key").eqNullSafe(F.col("k")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("row_key").alias(row_key), F.col("source").alias(source), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def apply_mix(docs: DataFrame, row_key: str = "doc_id", text: str = "text", source: str = "source",
              block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it, in whole documents.

    A document that the mix takes once comes once, one taken twice twice; one of which less than half
    is taken is left out. Columns stay as they are.
    """
    uses = mix_sources(docs, row_key, text, source, block_words, seed)
    uses = uses.where("size > 0").select(F.col(row_key).alias("key"), F.col(source).alias("of"),
                                        F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"))  # keeps the documents' own columns apart from those of the mix
    kept = rows.join(uses, F.col("row")[row_key].eqNullSafe(F.col("key")) & F.col("row")[source].eqNullSafe(F.col("of")))
    return kept.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
