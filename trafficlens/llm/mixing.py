"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Golden-ratio points, one per slot, are spread so evenly
over [0, 1) that mapping them through the cumulative target shares gives each source its
share of every stretch of the mix, not only of the whole. The slots of a source are
ranked; the r-th slot takes the r-th of equal blocks of the source's words, whose
documents stand in a fixed random order. A source with a target above its size starts
over when its words run out.

Everything is DataFrame expressions. A source may hold any share of all rows: running
totals are taken in two steps, over hash buckets of a source and then inside a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import new_table_path

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
MAX_REPEATS = 3
BUCKETS = 1024
#: Golden-ratio steps in units of 2**-31: the odd integer nearest to 2**31 / 1.618...
GOLDEN_STEP, GOLDEN_RANGE = 1327217885, 1 << 31
SHARE_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes``: source, size. Sources in code-point order, null last, weigh 1, 2, 3, 1, ...
    No target passes ``max_repeats`` times its source's size; what is cut goes to the
    others by weight until none is above. That is one level for all: the target is
    ``min(max_repeats * size, weight * level)``, and with the sources in order of
    ``size / weight`` those at their limit come first, so running sums give the level.
    The table has one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (per_source
              .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
              .withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              # the first source that stays under its limit has the level of all that follow
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                          .over(everything)))
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def _running_total(rows: DataFrame, value: str, group: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's earlier rows.

    Earlier means a smaller ``bucket``, or the same one and earlier in ``order``.
    """
    joined = [rows[c] for c in rows.columns]
    totals = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in (*group, bucket)],
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = [rows[c].eqNullSafe(totals[f"_{c}"]) for c in (*group, bucket)]
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(totals, same).select(*joined, "_before")
            .withColumn("before", F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_before"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, source, ``first`` and ``last`` word of the source's stream.

    A source whose share no golden-ratio point hits gets the slot nearest to the middle
    of its share, so that small sources are in the mix too.
    """
    spark = targets.sparkSession
    live = targets.where("target > 0")
    cumulative = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("target").over(Window.partitionBy())
    shares = (live.withColumn("low", F.coalesce(F.sum("target").over(cumulative), F.lit(0.0)) / whole)
              .withColumn("high", F.col("low") + F.col("target") / whole))
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    slots = int(total // block_words) + 1
    points = spark.range(slots).select(
        F.col("id").alias("slot"),
        (F.col("id") % GOLDEN_RANGE * GOLDEN_STEP % GOLDEN_RANGE / float(GOLDEN_RANGE)).alias("point"))
    points = points.withColumn("bin", F.floor(F.col("point") * SHARE_BINS))
    bins = shares.withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("low") * SHARE_BINS), F.floor(F.col("high") * SHARE_BINS))))
    hit = (points.join(bins, "bin").where("point >= low and point < high")
           .select("slot", "source"))
    missed = (live.join(hit.select("source").distinct().withColumnRenamed("source", "_hit"),
                        F.col("source").eqNullSafe(F.col("_hit")), "left_anti")
              .join(shares.select(F.col("source").alias("_source"), "low", "high"),
                    F.col("source").eqNullSafe(F.col("_source")))
              .select(F.floor((F.col("low") + F.col("high")) / 2 * slots).alias("slot"), "source"))
    ranked = _running_total(hit.unionByName(missed).withColumn("one", F.lit(1).cast("long"))
                            .withColumn("chunk", F.floor(F.col("slot") / 65536)),
                            "one", ["source"], "chunk", ["slot"])
    counts = ranked.groupBy("source").agg(F.count("*").alias("slots"))
    joined = ranked.join(targets.select(F.col("source").alias("_s"), "target"),
                         F.col("source").eqNullSafe(F.col("_s")))
    joined = joined.join(counts.select(F.col("source").alias("_c"), "slots"), F.col("source").eqNullSafe(F.col("_c")))
    words = F.round("target").cast("long")
    edge = lambda rank: F.floor(rank * words / F.col("slots"))
    return joined.select("slot", "source", edge(F.col("before")).alias("first"),
                         edge(F.col("before") + 1).alias("last"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS,
                max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text). Returns (pieces, documents).

    ``pieces``: slot, doc_id, doc_key, source, from_word, to_word: what each slot takes.
    ``documents``: doc_id, doc_key, size, source, source_size, target, and ``taken``, the
    words that the mix takes of the document, repeats counted (0 if none). ``first_slot`` is
    the slot that takes it first: documents in its order keep every stretch of the mix near
    the target weights.

    A null source is a source of its own. Documents without words have size 0 and give
    nothing. Repeated rows count one by one. ``doc_key`` tells rows with one doc_id apart
    by their text. Input columns beyond the three are ignored. The order of documents
    depends on their ids and texts alone, so a repeated run gives the same mix.
    """
    spark = docs.sparkSession
    path = new_table_path(spark, "mix-sizes")
    # Word counts are read several times below, so they are counted once and stored.
    (docs.select(F.col("doc_id"), F.xxhash64("text").alias("doc_key"), F.col("source"),
                 word_count(F.col("text")).alias("size"))
     .groupBy("doc_id", "doc_key", "source", "size").agg(F.count("*").alias("rows"))
     .write.parquet(path))
    sizes = spark.read.parquet(path).withColumn("words", F.col("size") * F.col("rows"))
    targets_path = new_table_path(spark, "mix-targets")
    source_targets(sizes.select("source", F.col("words").alias("size")), max_repeats).write.parquet(targets_path)
    targets = spark.read.parquet(targets_path)

    order = F.xxhash64(F.lit("mix"), "doc_id", "doc_key")
    stream = _running_total(sizes.where("words > 0").withColumn("order", order)
                            .withColumn("bucket", F.pmod("order", F.lit(BUCKETS))),
                            "words", ["source"], "bucket", ["order", "doc_id", "doc_key"])
    stream = stream.join(targets.select(F.col("source").alias("_source"), "source_size", "target"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Every pass over the source repeats the document at a later place of the stream.
    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    placed = (stream.withColumn("pass", F.explode(passes))
              .withColumn("begin", F.col("before") + F.col("pass") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("words"), F.round("target").cast("long")))
              .where("begin < end"))
    slots_path = new_table_path(spark, "mix-slots")
    slot_schedule(targets, block_words).write.parquet(slots_path)
    slots = spark.read.parquet(slots_path)
    # A document meets the slots whose word range overlaps its own: both sides are cut
    # at multiples of the block length and joined on the cut's number.
    grid = lambda begin, end: F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words)))
    left = placed.withColumn("cell", grid(F.col("begin"), F.col("end")))
    right = (slots.where("first < last").withColumn("_cell", grid(F.col("first"), F.col("last")))
             .withColumnRenamed("source", "_source"))
    low, high = F.greatest("begin", "first"), F.least("end", "last")
    meets = (F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell"))
             & (low < high) & (F.floor(low / block_words) == F.col("cell")))
    pieces = (left.join(right, meets)
              .select("slot", "doc_id", "doc_key", "source", (low - F.col("begin")).alias("from_word"),
                      (high - F.col("begin")).alias("to_word")))
    taken = (pieces.groupBy(F.col("doc_id").alias("_id"), F.col("doc_key").alias("_key"), F.col("source").alias("_from"))
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("_taken"), F.min("slot").alias("first_slot")))
    documents = (sizes.join(targets.withColumnRenamed("source", "_source"),
                            F.col("source").eqNullSafe(F.col("_source")))
                 .join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("doc_key") == F.col("_key"))
                       & F.col("source").eqNullSafe(F.col("_from")), "left")
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
                 .select("doc_id", "doc_key", "size", "source", "source_size", "target",
                         F.floor(F.coalesce("_taken", F.lit(0)) / F.col("rows")
                                 + F.when(F.col("copy") <= F.coalesce("_taken", F.lit(0)) % F.col("rows"), 1)
                                 .otherwise(0)).alias("taken"), "first_slot"))
    return pieces, documents
