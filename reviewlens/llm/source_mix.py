"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of shuffled documents that may be served more than
once.  A document's virtual finish time is the number of words its source has
served up to it, over the source's target, so all queues reach time 1 together,
when their targets are spent.  The document itself counts by half, which rounds
the last one of each source to the nearer side of its target.  All documents are sorted by finish time and
served until the budget, the sum of all targets, is used up: that is the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged

RANK_SLOTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to a table ``source, source_size`` with a row per source.

    Sources in code point order, null last, take the weights in turn.  They
    share ``share`` of all words by weight, but none more than ``repeats``
    times its own size: what a full source can't take goes to the others by
    weight.  With sources sorted by size over weight, the full ones come
    first; the level offered to the rest rises with each full source before
    them and falls with each further one, so its peak is where it settles.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    everything = Window.partitionBy()
    return (
        sizes.select("source", "source_size", F.get(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"),
                     (F.col("source_size") * float(repeats)).alias("most"))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) * float(share)
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("offered", F.col("rest") / F.sum("weight").over(onwards))
        .withColumn("served", F.max("offered").over(everything))
        .select("source", "source_size", F.least("most", F.col("served") * F.col("weight")).alias("target"))
    )


def serving_end(served: DataFrame, budget: float) -> float:
    """The last finish time served, if rows ``finish, size`` are served in order until ``budget`` is used up.

    A row is served if at least half of it fits.  The rows are range-sorted
    over all partitions; only the range in which the budget ends is summed row by row.
    """
    ranges = staged(served.repartitionByRange("finish").withColumn("range", F.spark_partition_id()), "mix_order")
    in_order = Window.orderBy("range")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last = (ranges.groupBy("range").agg(F.sum("size").alias("words"), F.max("finish").alias("latest"))
            .select("range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
                    F.lag("latest").over(in_order).alias("before"))
            .where(F.col("start") < budget).orderBy(F.desc("range")).first())
    if last is None:
        return 0.0
    running = F.sum("size").over(Window.partitionBy("range").orderBy("finish"))
    found = (ranges.where(F.col("range") == last["range"]).withColumn("end", running + last["start"])
             .where(F.col("end") - F.col("size") / 2 <= budget).agg(F.max("finish")).first()[0])
    return next((time for time in (found, last["before"]) if time is not None), 0.0)


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 17,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: how often the mix takes it, and when.

    Columns: ``id, source, size`` (words), ``source_size, target`` (of its source),
    ``copies`` (0 to ``repeats``) and ``finish``, the virtual time at which
    its first copy has been served.  Copies are taken in order of finish time
    over all sources until the budget is used up, so a source misses its
    target by about half a document.

    The running sums split each source into slots of a hashed rank, so no
    source, however large, is summed in one task.  The order depends on id,
    size and seed only; repeated rows follow each other and count each.
    """
    rows = staged(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                    word_count(F.col(text_col)).alias("size"))
        .withColumn("rank", F.xxhash64(F.lit(seed), "id", "size"))
        .withColumn("slot", F.pmod("rank", F.lit(RANK_SLOTS))), "mix")
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select(F.col("source").alias("of"), F.col("slot").alias("at"),
                          F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    queue = Window.partitionBy("source", "slot").orderBy("rank", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = rows.withColumn("within", F.sum("size").over(queue))
    queued = served.join(starts, served.source.eqNullSafe(starts.of) & (served.slot == starts.at)).select(
        "id", "source", "size", (F.col("slot_start") + F.col("within")).alias("end"))
    targets = staged(targets.withColumnRenamed("source", "of"), "mix_targets")
    timed = staged(queued.join(targets, queued.source.eqNullSafe(targets.of)).select(
        "id", "source", "size", "source_size", "target",
        *[F.try_divide(F.col("end") - F.col("size") / 2 + turn * F.col("source_size"), F.col("target")).alias(f"finish_{turn}")
          for turn in range(repeats)]), "mix_times")
    times = [F.col(f"finish_{turn}") for turn in range(repeats)]
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    end = serving_end(timed.where("size > 0").select(F.explode(F.array(*times)).alias("finish"), "size"), budget)
    copies = sum((F.when((F.col("size") > 0) & (time <= end), 1).otherwise(0) for time in times), F.lit(0))
    return timed.select("id", "source", "size", "source_size", "target", copies.alias("copies"),
                        times[0].alias("finish"))


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 17,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: whole documents, repeated as often as taken, in serving order.

    The result is range-sorted by finish time across its partitions.  Rows
    that agree in id, source and size are served alike.
    """
    plan = mixed(docs, weights, share, repeats, seed, id_col, text_col, source_col)
    fate = plan.where("copies > 0").groupBy("id", "source", "size").agg(
        F.min("copies").alias("copies"), F.min("finish").alias("first_finish"),
        F.min(F.try_divide("source_size", "target")).alias("round"))
    keys = (docs[id_col].eqNullSafe(fate.id) & docs[source_col].eqNullSafe(fate.source)
            & (word_count(docs[text_col]) == fate.size))
    served = docs.join(fate, keys).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), fate["first_finish"], fate["round"],
        F.explode(F.sequence(F.lit(0), fate["copies"] - 1)).alias("turn"))
    return (served.select("row", (F.col("first_finish") + F.col("turn") * F.col("round")).alias("finish"))
            .orderBy("finish", f"row.{id_col}").select("row.*"))
