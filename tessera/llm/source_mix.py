"""Interleave sources so that every stretch of the output has the wanted mixture.

Each source is cut into blocks of equal length.  A source with the weight ``w`` must have
emitted its block ``i`` between the slots ``i / w`` and ``(i + 1) / w``: these are the
block's release time and deadline.  Taking, slot by slot, the released block with the
earliest deadline meets all of them, so no source is ever a whole block ahead or behind.
The weights are used as they are, never rounded, so this holds however long the output is.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

#: Characters that one task puts in order.
_CHUNK = 4_000_000


def flattened_weights(docs: DataFrame, source: str = "source", text: str = "text", exponent: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source's length in characters to the power ``exponent``,
    which lifts small sources.  Documents without a source count as one, named null."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).alias("size"))
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def block_slots(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """The slot of every block of each stream, given its positive weight and its number of blocks.

    Time runs so that a stream of weight ``w`` is due ``w`` blocks in each unit.  When a
    stream has run out, time runs faster for the others, which stay in proportion.
    """
    slots: list[list[int]] = [[] for _ in weights]
    ends = sorted((n / w, w) for w, n in zip(weights, blocks, strict=True) if n)[::-1]
    rates = [0.0]  # the summed weight of the streams that end last, by how many they are
    for _, weight in ends:
        rates.append(rates[-1] + weight)
    waiting = [(0.0, i) for i, n in enumerate(blocks) if n]  # by release time
    heapify(waiting)
    released: list[tuple[float, int]] = []  # by deadline
    now = 0.0
    for slot in range(sum(blocks)):
        left = 1.0
        while len(ends) > 1 and (ends[-1][0] - now) * rates[len(ends)] <= left:
            left -= (ends[-1][0] - now) * rates[len(ends)]
            now = ends.pop()[0]
        now += left / rates[len(ends)]
        while waiting and (not released or waiting[0][0] < now * (1 - 1e-12)):
            _, i = heappop(waiting)
            heappush(released, ((len(slots[i]) + 1) / weights[i], i))
        deadline, i = heappop(released)
        slots[i].append(slot)
        if len(slots[i]) < blocks[i]:
            heappush(waiting, (deadline, i))
    return slots


def mix_sources(
    docs: DataFrame, weights: DataFrame, block: int = 100_000, id: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """Give every document a place in the mixture: ``id``, ``source``, ``block`` (number
    within its stream), ``slot`` and ``place`` (characters before it within its stream).
    Sorted by ``slot`` and ``place``, the documents follow the weights.

    A block is ``block`` characters; a document belongs to the block in which it starts.
    Sources without a weight, and documents without a source, form the stream whose
    weight has the source null, or, if there is none, come last (their slot is null).  No
    document is dropped: when a source has run out, the others stay in proportion to each
    other.  Documents are shuffled within their source by a
    hash of the id and the text, which also orders repeated ids; exact copies of a row
    share a place's neighbourhood.  A null text has no length.  An empty table or empty
    ``weights`` are fine.

    Lengths are summed within chunks of a source, then over chunks, so even a source with
    a third of all documents is spread over many tasks.  The driver orders the blocks; it
    holds a number for each block and a row for each source.
    """
    spark = docs.sparkSession
    streams = write_table(weights.where("weight > 0").select(F.col("source").alias("stream"), "weight"), fresh_dir(spark, "weights"))
    rows = docs.select(
        F.col(id).alias("doc"),
        F.col(source).alias("source"),
        (F.coalesce(F.length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64(id, text).alias("shuffled"),
    )
    rows = rows.join(streams.select("stream"), F.col("source") == F.col("stream"), "left")
    sizes = rows.groupBy(F.col("stream").alias("of")).agg(F.sum("size").alias("total"))  # a row for each stream
    sizes = write_table(sizes.withColumn("chunks", F.ceil(F.col("total") / _CHUNK)), fresh_dir(spark, "sizes"))
    rows = rows.join(sizes, F.expr("stream <=> of")).drop("of")
    # Chunks take equal ranges of the hash, so their order is the order of the hash.
    chunk = F.floor((F.shiftrightunsigned("shuffled", 32) * F.col("chunks")) / F.lit(float(1 << 32))).alias("chunk")
    rows = rows.select("doc", "source", "stream", "size", F.shiftrightunsigned("shuffled", 32).alias("high"), "shuffled", chunk)
    earlier = Window.partitionBy("stream", "chunk").orderBy("high", "shuffled", "doc").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    totals = rows.groupBy("stream", "chunk").agg(F.sum("size").alias("size"))  # a row for each chunk
    before = Window.partitionBy("stream").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("stream").alias("of"), F.col("chunk").alias("at"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = rows.join(totals, F.expr("stream <=> of and chunk = at")).withColumn("place", F.col("before") + F.col("within"))
    rows = rows.withColumn("block", F.expr(f"place div {block}"))
    lengths = sizes.join(streams, F.expr("of <=> stream")).select("of", "weight", F.expr(f"(total - 1) div {block} + 1 as blocks"))
    lengths = lengths.orderBy("of").collect()
    slots = block_slots([r["weight"] for r in lengths], [r["blocks"] for r in lengths])
    slots = spark.createDataFrame([(r["of"], own) for r, own in zip(lengths, slots, strict=True)], "of string, slots array<long>")
    slots = write_table(slots.select("of", F.posexplode("slots").alias("turn", "slot")), fresh_dir(spark, "slots"))
    rows = rows.drop("of", "at").join(slots, F.expr("stream <=> of and block = turn"), "left")
    return rows.select(F.col("doc").alias(id), F.col("source").alias(source), "block", "slot", "place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place when sources are mixed by the square root of their length."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, flattened_weights(docs))
