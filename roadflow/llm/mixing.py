"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. Its documents are then due a
number of copies that is rarely whole: the fraction is settled by pairing
documents, first each with all smaller ones of its group, and moving word mass
from one side to the other at random until one has whole numbers of copies. Each move keeps the source's total and
every document's expected number of copies. Groups of documents are settled
side by side; what each group leaves open, one document, goes on to the next
level of the tree, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import read_table
from roadflow.session import checkpoint_dir

# Sources in code-point order weigh these, over and over.
WEIGHTS = (5, 2, 1)
# The mix's words as a share of all words, and the most copies of a source.
TOTAL_SHARE = 1.5
MOST_COPIES = 2
# Documents settled together, on average, at each level of the tree.
GROUP_SIZE = 128
# Fractions nearer to a whole number than this are rounding noise.
TINY = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_weights(sources: DataFrame) -> DataFrame:
    """``weight`` by each source's place in code-point order, null last.

    The order spans partitions: a source's place is its place in its own
    partition plus the sizes of the partitions before.
    """
    placed = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    return placed.withColumn("place", place).join(offsets, "part").select(
        "source", "source_size", "units",
        F.get(weights, ((F.col("place") + F.col("offset")) % len(WEIGHTS)).cast("int")).alias("weight"))


def with_targets(sources: DataFrame) -> DataFrame:
    """``target`` words of each source: the mix shared by weight, where a
    source that would pass its limit stops there and leaves the excess to the
    others, again and again until none is above."""
    limit = F.lit(float(MOST_COPIES)) * F.col("source_size")
    sources = with_weights(sources).checkpoint()
    total = TOTAL_SHARE * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:
        is_full = (F.col("weight") * per_weight >= limit) if full >= 0 else F.lit(False)
        row = sources.agg(
            F.count(F.when(is_full, 1)).alias("full"), F.sum(F.when(is_full, limit)).alias("used"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, per_weight = row["full"], (total - (row["used"] or 0.0)) / row["open"]
    return sources.withColumn("target", F.least(limit, F.col("weight") * per_weight))


def _chance(level: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys and the level alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"mix {level}"), *keys), 11) * F.lit(2.0**-53)


def _whole_if_near(share: Column) -> Column:
    return F.when(share < TINY, 0.0).when(share > 1 - TINY, 1.0).otherwise(share)


def _move(chance: Column, mass: Column, share: Column, other_mass: Column, other_share: Column) -> Column:
    """Mass that the first of a pair gains from the other (negative: gives).

    It is as much as makes one of the two whole. Gain and loss happen with
    the chances that leave both expected values as they are.
    """
    up = F.least(mass * (1 - share), other_mass * other_share)
    down = F.least(mass * share, other_mass * (1 - other_share))
    return F.when(chance * (up + down) < down, up).otherwise(-down)


def _settle_source_group(state: Column, item: Column) -> Column:
    """Pair a document with all smaller ones of its group, which share one
    fraction, so that the document left open in the end is a small one."""
    rest, share = state["rest"] - item["mass"], state["share"]
    moved = _move(item["chance"], item["mass"], share, rest, share)
    settled = share.isin(0.0, 1.0)
    own = F.when(settled | (rest <= 0), share).otherwise(_whole_if_near(share + moved / item["mass"]))
    left = F.when(settled | (rest <= 0), share).otherwise(_whole_if_near(share - moved / rest))
    item = item.withField("share", own)
    return F.struct(
        rest.alias("rest"), left.alias("share"),
        F.when(own.isin(0.0, 1.0), state["open"]).otherwise(item).alias("open"),
        F.when(own.isin(0.0, 1.0), F.concat(state["done"], F.array(item))).otherwise(state["done"]).alias("done"))


def _settle_pair(state: Column, item: Column) -> Column:
    """Pair the document still open with the next one."""
    held = state["open"]
    moved = _move(item["chance"], held["mass"], held["share"], item["mass"], item["share"])
    new_held = held.withField("share", _whole_if_near(held["share"] + moved / held["mass"]))
    new_item = item.withField("share", _whole_if_near(item["share"] - moved / item["mass"]))
    held_is_whole = new_held["share"].isin(0.0, 1.0)
    return F.when(held.isNull(), F.struct(
        F.lit(0.0).alias("rest"), F.lit(0.0).alias("share"), item.alias("open"), state["done"].alias("done"),
    )).otherwise(F.struct(
        F.lit(0.0).alias("rest"), F.lit(0.0).alias("share"),
        F.when(held_is_whole, new_item).otherwise(new_held).alias("open"),
        F.concat(state["done"], F.array(F.when(held_is_whole, new_held).otherwise(new_item))).alias("done")))


def copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns one row per
    distinct (``doc_id``, ``source``, ``size``) with its number of rows
    ``repeats``, ``source_size``, ``target`` and ``copies`` (0 to 2). Repeated
    rows are taken equally often. Null is a source of its own, a null text has
    no words, and documents without words are not taken. The outcome depends
    on the rows alone, so a rerun takes the same documents.
    """
    checkpoint_dir(docs.sparkSession)
    units = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")) \
        .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("repeats")).checkpoint()
    mass = F.col("size") * F.col("repeats")
    sources = with_targets(units.groupBy("source").agg(
        F.sum(mass).cast("long").alias("source_size"), F.count(F.lit(1)).alias("units"))).checkpoint()
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(due + TINY)
    share = F.when((F.col("size") == 0) | (due - whole < TINY), 0.0).otherwise(due - whole)
    items = units.withColumnRenamed("source", "name").join(sources, F.col("name").eqNullSafe(F.col("source"))).select(
        "doc_id", "source", "size", "repeats", "source_size", "target", "units",
        F.when(F.col("size") == 0, 0).otherwise(whole).cast("int").alias("whole"),
        share.alias("share"), mass.cast("double").alias("mass"))
    names = items.columns
    settled = items.where("share = 0")
    waiting = items.where("share > 0")
    most = sources.agg(F.max("units")).first()[0] or 0
    level, reach = 0, 1
    while most > reach:
        level, reach = level + 1, reach * GROUP_SIZE
        groups = F.ceil(F.col("units") / F.lit(float(reach)))
        item = F.struct((-F.col("mass")).alias("order"), _chance(level, F.col("doc_id"), F.col("source"), F.col("size")).alias("chance"), *names)
        kind = waiting.select(item.alias("x")).schema["x"].dataType.simpleString()
        start = F.struct(F.col("mass").alias("rest"), F.col("share"), F.lit(None).cast(kind).alias("open"),
                         F.array().cast(f"array<{kind}>").alias("done"))
        result = waiting.withColumn("item", item).groupBy(
            "source", F.pmod(F.xxhash64(F.lit(level), "doc_id", "size"), groups).alias("group"),
        ).agg(F.array_sort(F.collect_list("item")).alias("list"), F.sum("mass").alias("mass"),
              F.first("share").alias("share")).select(
            F.aggregate("list", start, _settle_source_group if level == 1 else _settle_pair).alias("end")).select(
            F.explode(F.concat(
                F.transform("end.done", lambda x: F.struct(x.alias("x"), F.lit(False).alias("open"))),
                F.array(F.struct(F.col("end.open").alias("x"), F.lit(True).alias("open"))))).alias("row"),
        ).select("row.open", *[F.col(f"row.x.{n}").alias(n) for n in names]).where("source_size is not null").checkpoint()
        settled = settled.unionByName(result.where("not open").drop("open"))
        waiting = result.where("open").drop("open")
    last = F.when(_chance(0, F.col("doc_id"), F.col("source")) < F.col("share"), 1.0).otherwise(0.0)
    rounded = settled.unionByName(waiting.withColumn("share", last))
    return rounded.select("doc_id", "source", "size", "repeats", "source_size", "target",
                          (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    taken = copies(docs).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("copies").alias("_copies"))
    matched = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                        & (word_count(F.col("text")) == F.col("_size")))
    return matched.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words that a mix of all sources takes of it."""
    return copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("repeat")).drop("repeat")
