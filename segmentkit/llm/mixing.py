"""Mixing sources to target shares of words, by pivotal dependent rounding.

Each source is to give a set number of words, which asks for a fractional
number of copies of each of its documents. The fractions are rounded in pairs
that keep the words: a document meets the pool of shorter ones in its block,
and words move from one side to the other, which way by a fair random rule,
until one side is whole. This runs as a reduction tree: small blocks of a
source are rounded side by side, and the one document that each leaves with a
fraction meets the others' in the next level. Random numbers are hashes of
document ids, so reruns agree. Everything is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.session import durable

WEIGHTS = (1, 2, 3)  # given to the sources in turn, in order of their names
MOST_COPIES = 3
BLOCK = 2_000        # documents that one task rounds in a row; enough that few outweigh the rest of their block and are left over
FEW_SOURCES = 100_000  # up to here a table of two numbers per source (under 2 MB) goes to every executor
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source_no, source, source_size, target) from ``sizes`` (source, source_size).

    All sizes are shared by weight; no target exceeds ``most`` times its
    source's size, and what that leaves is shared among the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_order)
    weight = F.element_at(F.array(*map(F.lit, weights)), (number - 1) % len(weights) + 1)
    table = sizes.select("source", "source_size", number.alias("source_no"), weight.alias("weight"))
    table = table.withColumn("cap", F.lit(most) * F.col("source_size"))
    # Sources reach their cap in the order of cap per weight as all shares rise together.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    whole, before = Window.partitionBy(), rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    share = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    table = table.withColumn("capped", F.col("cap") <= share * F.col("weight"))
    free = ~F.col("capped")
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(whole), F.lit(0))
    share = left / F.sum(F.when(free, F.col("weight"))).over(whole)
    return table.select("source_no", "source", "source_size", F.when(free, share * F.col("weight")).otherwise(F.col("cap")).cast("double").alias("target"))


def _round_block(items: Column, level: int) -> Column:
    """Fold a block's items (size, doc_id, part), longest first: the ids rounded up, and the item left with a fraction.

    Each item meets the pool of those after it. Words move one way or the
    other, by chances that keep everyone's expected fraction, until the item is
    whole or the pool is. The pool's fractions are scaled together, so
    ``shift`` + ``scale`` * part is what each of them has become. A document
    that comes again at a later ``level`` draws anew.
    """
    item = "struct<size:bigint,doc_id:bigint,part:double>"
    zero = F.lit(0.0)

    def total(value) -> Column:
        return F.aggregate(items, zero, lambda n, x: n + value(x))

    def meet(s: Column, x: Column) -> Column:
        mass, words = s["mass"] - x["size"], s["words"] - x["size"] * x["part"]
        part = s["shift"] + s["scale"] * x["part"]
        held = F.greatest(s["shift"] * mass + s["scale"] * words, zero)  # words that the pool is to give
        spare = F.greatest(mass - held, zero)
        gain, loss = F.least(x["size"] * (1 - part), held), F.least(x["size"] * part, spare)
        chance = F.xxhash64(x["doc_id"], F.lit("mix"), F.lit(level)) / F.lit(2.0 ** 64) + 0.5
        up = chance * (gain + loss) < loss
        now = part + F.when(up, gain).otherwise(-loss) / x["size"]
        keeps = F.when(up, 1 - F.coalesce(F.try_divide(gain, held), zero)).otherwise(1 - F.coalesce(F.try_divide(loss, spare), zero))
        open_ = (now > 1e-9) & (now < 1 - 1e-9)
        return F.struct(
            mass.alias("mass"), words.alias("words"),
            F.when(up, s["shift"] * keeps).otherwise(1 - keeps + s["shift"] * keeps).alias("shift"), (s["scale"] * keeps).alias("scale"),
            F.when(open_, F.struct(x["size"].alias("size"), x["doc_id"].alias("doc_id"), now.alias("part")).cast(item)).otherwise(s["left"]).alias("left"),
            F.when(now >= 1 - 1e-9, F.concat(s["taken"], F.array(x["doc_id"]))).otherwise(s["taken"]).alias("taken"))

    start = F.struct(total(lambda x: x["size"]).alias("mass"), total(lambda x: x["size"] * x["part"]).alias("words"), zero.alias("shift"),
                     F.lit(1.0).alias("scale"), F.lit(None).cast(item).alias("left"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(items, start, meet)


def pivotal_rounding(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Source and id (source_no, doc_id) of what is rounded up, from ``items`` with source_no, doc_id, size (above 0) and part (between 0 and 1).

    The words of each source's ids come to the sum of size * part, but for
    half of one short document at most.
    """
    taken = []
    while True:
        counts = items.groupBy("source_no").agg(F.count("*").alias("n"))
        most, sources = counts.agg(F.max("n"), F.count("*")).first()
        if (most or 0) <= 1:
            return reduce(DataFrame.union, taken, items.where("part >= 0.5").select("source_no", "doc_id"))
        # A shuffle on the source would put a large source's documents into one task.
        dealt = items.join(F.broadcast(counts) if sources <= FEW_SOURCES else counts, "source_no").groupBy(
            "source_no", F.pmod(F.xxhash64("doc_id", F.lit(len(taken))), F.ceil(F.col("n") / block)).alias("block"))
        in_order = F.sort_array(F.collect_list(F.struct("size", "doc_id", "part")), asc=False)
        rounded = durable(dealt.agg(in_order.alias("items")).select("source_no", _round_block(F.col("items"), len(taken)).alias("r")))
        taken.append(rounded.select("source_no", F.explode("r.taken").alias("doc_id")))
        items = rounded.where("r.left is not null").select("source_no", "r.left.*")


def _planned_copies(documents: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row; rows of one source and doc_id have the same copies."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = durable(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")))
    targets = durable(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    planned = planned.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    open_items = planned.where("part > 0 and size > 0 and doc_id is not null").groupBy("source_no", "doc_id").agg(
        F.max("size").alias("size"), F.max("part").alias("part"))
    chosen = pivotal_rounding(open_items).select(F.col("source_no").alias("_no"), F.col("doc_id").alias("_up"))
    mixed = planned.join(chosen, (F.col("doc_id") == F.col("_up")) & (F.col("source_no") == F.col("_no")), "left")
    copies = (F.col("whole") + F.col("_up").isNotNull().cast("long")).alias("copies")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every row of ``documents`` (doc_id, text, source).

    ``size`` is the text's words, ``copies`` how often the mix takes the
    document, ``taken`` the words that gives. A null source is a source of its
    own, the last in order. Null and empty texts have size 0 and are taken as
    no words. Rows without doc_id are taken as often as is whole; rows that
    repeat a doc_id within a source share its rounding. An empty table gives an empty result.
    """
    return _planned_copies(documents, weights, most).drop("source").withColumn("taken", F.col("size") * F.col("copies"))


def document_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(spark.read.parquet(f"{tables_root}/documents.parquet"))


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, none included.

    Null and empty texts are repeated as their source asks in whole copies; an empty table gives an empty result.
    """
    copies = _planned_copies(documents, WEIGHTS, MOST_COPIES).where("copies > 0").select(
        F.col("doc_id").alias("_mixed"), F.col("source").alias("_from"), F.col("copies").alias("_times")).dropDuplicates(["_mixed", "_from"])
    taken = documents.join(copies, documents["doc_id"].eqNullSafe(copies["_mixed"]) & documents["source"].eqNullSafe(copies["_from"]))
    return taken.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*(documents[c] for c in documents.columns))
