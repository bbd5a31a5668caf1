"""Exact Jaccard join of documents on word shingles, by a token-group matrix.

Similar documents form groups, and the matrix lists which groups hold which tokens.  A
query document can only reach the wanted overlap with a group that holds at least one of
its ``size - overlap + 1`` rarest shingles (for large sets, one of its parts), so only
such groups are opened, and only members that pass the size and bitmap bounds are compared
in full.  Pairs inside a group need no comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import hash_words, mix
from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

#: Counters by which shingles are ranked from rare to common.
_COUNTERS = 1 << 16
#: Columns of 64 bits each that hold the bitmap by which two sets' overlap is bounded.
_BITS = [f"b{i}" for i in range(8)]
#: Up to this size, sets meet by their rare shingles; larger ones, whose small bitmaps say
#: little, by the parts that they have in common.
_SMALL = 512
_STEPS = [pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(64)]


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash for each run of ``words`` neighbouring word hashes."""
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words if len(runs) else 0):
        runs += hashes[i : i + len(runs)] * np.uint64(_STEPS[i])
    return mix(runs)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one
    shingle, and one without words has none."""
    for _, hashes, bounds in hash_words(texts):
        runs = _runs(hashes, words)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(runs[start : end - words + 1])
            elif end > start:
                yield mix(np.array([(hashes[start:end] * np.array(_STEPS[: end - start], np.uint64)).sum(dtype=np.uint64)]))
            else:
                yield np.zeros(0, np.uint64)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is built for each stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _set_name(shingles: np.ndarray) -> np.int64:
    """One 64-bit name for a whole set."""
    return mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)])).view(np.int64)[0]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def _shingle_loads(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall on each counter.  Common shingles stand
    out from the even load of the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, hashes, _ in hash_words(batch.column(0)):
                loads += np.bincount(_counter(_runs(hashes, words)), minlength=_COUNTERS)
        hit = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(loads[hit])], ["counter", "load"])

    found = docs.select("body").mapInArrow(count, "counter long, load long").groupBy("counter").agg(F.sum("load").alias("load"))
    loads = np.zeros(_COUNTERS, np.int64)
    for row in found.toLocalIterator():  # at most one row for each counter
        loads[row["counter"]] = row["load"]
    return loads


def _possible(x: Callable[[str], Column], y: Callable[[str], Column], percent: int) -> Column:
    """Whether two sets' sizes and bitmaps leave room for enough shared shingles.  Each
    shingle flips one bit of its set's bitmap, so sets differ by at least as many
    shingles as their bitmaps differ by bits."""
    both = x("size") + y("size")
    apart = reduce(add, [F.bit_count(x(b).bitwiseXOR(y(b))) for b in _BITS])
    sizes = 100 * F.least(x("size"), y("size")) >= percent * F.greatest(x("size"), y("size"))
    return sizes & ((both - apart) * (100 + percent) >= 2 * percent * both)


def _bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bit for each of ``bits`` buckets: whether an odd number of shingles fall on it."""
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


def _size_bands(percent: int) -> np.ndarray:
    """The smallest size of each band; similar sets lie in one band or in neighbours."""
    bands = [1]
    while bands[-1] < 1 << 40:
        bands.append(bands[-1] * 100 // percent + 1)
    return np.array(bands)


def _meeting_tokens(shingles: np.ndarray, load: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set, at least one of which any similar set has as well.

    A small set gives its rarest shingles.  A larger one is cut into one part more than
    the shingles by which similar sets of that size may differ, so that some part is the
    same in both; a token names a whole part.  Sets of neighbouring bands meet in the
    upper one.  Empty parts give no token: a pair is lost only if its differences fall on
    every other part alike, for sets of this size a chance below 1e-20.
    """
    size = len(shingles)
    if not size:
        return shingles
    found, band = [], int(np.searchsorted(bands, size, "right")) - 1
    for level in (band, band + 1):
        largest = int(bands[level + 1]) - 1
        if largest <= _SMALL:
            keep = size - (percent * size + 99) // 100 + 1
            found = [shingles[np.argsort(load, kind="stable")[:keep]]]
            continue
        parts = 2 * largest * (100 - percent) // (100 + percent) + 1
        part = (shingles % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mix(shingles))
        filled = np.flatnonzero(np.bincount(part, minlength=parts))
        found.append(mix(sums[filled] + mix(filled.astype(np.uint64) + np.uint64(level << 40))))
    return np.concatenate(found)


def _profiles(docs: DataFrame, words: int, percent: int, loads: np.ndarray) -> DataFrame:
    """One row per document: a hash that names its shingle set, the set's size, bitmaps and
    commonness, and the tokens by which it meets similar sets."""
    bands = _size_bands(percent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, wide, meeting, ends = [], [], [], [0]
            for found in shingle_sets(batch.column(1), words):
                size, load = len(found), loads[_counter(found)]
                first = _meeting_tokens(found, load, bands, percent)
                common = int(load.mean()) if size else 0
                rows.append(np.concatenate([[_set_name(found), size, common], _bitmap(found, 64 * len(_BITS)).view(np.int64)]))
                wide.append(_bitmap(found, max(512, 1 << size.bit_length())).tobytes())
                meeting.append(first.view(np.int64))
                ends.append(ends[-1] + len(first))
            if rows:
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(meeting)))
                columns = [batch.column(0), *map(pa.array, np.stack(rows).T), pa.array(wide, pa.binary()), tokens]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "set_id", "size", "common", *_BITS, "bitmap", "tokens"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(profile, f"doc {kind}, set_id long, size long, common long, {', '.join(b + ' long' for b in _BITS)}, bitmap binary, tokens array<long>")


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``(token, set_id)`` rows sorted by both, keep those whose token another set
    holds too.  A token's run may go on in a neighbouring partition, so the rows of the
    first and the last token always stay."""
    opening, held, held_open = None, None, False
    names = ["token", "set_id"]
    for batch in batches:
        token, owner = (batch.column(i).to_numpy() for i in (0, 1))
        if held is not None:
            token, owner = np.append(held[0], token), np.append(held[1], owner)
        fresh = np.ones(len(token), bool)
        fresh[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
        token, owner = token[fresh], owner[fresh]
        if not len(token):
            continue
        opening = token[0] if opening is None else opening
        same = token[1:] == token[:-1]
        keep = token == opening
        keep[1:] |= same
        keep[:-1] |= same
        keep[0] |= held_open
        held, held_open = (token[-1], owner[-1]), bool(keep[-1])
        yield pa.RecordBatch.from_arrays([pa.array(token[:-1][keep[:-1]]), pa.array(owner[:-1][keep[:-1]])], names)
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in held], names)


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """From ``(set_id, body)`` rows the full sets, without neighbouring repeats and without
    texts that merely share their id with the wanted one."""
    last = None
    for batch in _slices(batches):
        rows = []
        for wanted, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words), strict=True):
            if wanted != last and _set_name(found) == wanted:
                last = wanted
                rows.append((wanted, found.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in ((0, pa.int64()), (1, pa.binary()))], ["set_id", "shingles"])


def _close_bitmaps(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``(a, b)`` whose bitmaps, which grow with the sets, leave room for enough
    shared shingles.  The longer bitmap is folded to the shorter one's length."""
    for batch in batches:
        keep = []
        for both, *maps in zip(batch.column(2).to_pylist(), *(batch.column(i).to_pylist() for i in (3, 4)), strict=True):
            x, y = sorted((np.frombuffer(m, np.uint8) for m in maps), key=len)
            apart = int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())
            keep.append((both - apart) * (100 + percent) >= 2 * percent * both)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    for batch in _slices(batches):
        keep = []
        for sets in zip(batch.column(2), batch.column(3), strict=True):
            both = np.sort(np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in sets]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more, and name each document's component.

    Words end at ASCII white space, and A-Z count as a-z.  Returns a row for each row of
    ``docs``: ``id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach from it.  Rows without words have 0 shingles and are linked with nothing, and
    so are rows whose id is null; their component is their own id.  Rows that repeat an
    id with other texts link by each text.  Other columns of ``docs`` are not read.

    Work by stage: shingles are counted on 65,536 counters to rank them from rare to
    common; equal sets become one row; the tokens of all sets meet in a range-partitioned
    sort that splits even the most common one; two rounds compare each
    set with the most central set that shares a token, which gives the groups; the
    matrix of tokens and groups then finds what is left between groups.  Only sets whose
    bitmaps agree with another's are built in full.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).alias("doc"), F.col(text).cast("string").alias("body"))

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, fresh_dir(spark, "similar"))

    profiles = stored(_profiles(docs, words, percent, _shingle_loads(docs, words)))
    sets = stored(profiles.where("size > 0 and doc is not null").groupBy("set_id", "size", "common", *_BITS, "bitmap").agg(F.min("doc").alias("doc")))
    held = profiles.join(sets.select("set_id", "doc"), ["set_id", "doc"]).select(F.explode("tokens").alias("token"), "set_id")
    tokens = stored(
        held.repartitionByRange("token", "set_id").sortWithinPartitions("token", "set_id").mapInArrow(_shared_tokens, "token long, set_id long")
    )
    bounds = sets.drop("doc", "bitmap")

    def possible(x: str, y: str) -> Column:
        return _possible(lambda c: F.col(f"{x}.{c}"), lambda c: F.col(f"{y}.{c}"), percent)

    def linked(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("size").alias(f"n_{side}"), F.col("bitmap").alias(f"of_{side}")), side)
        pairs = pairs.select("a", "b", F.expr("n_a + n_b"), "of_a", "of_b")
        pairs = stored(pairs.mapInArrow(lambda b: _close_bitmaps(b, percent), "a long, b long"))
        # Written first, so that Spark knows how few texts are wanted before it reads them.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = stored(wanted.join(sets.select("set_id", "doc"), "set_id"))
        full = stored(docs.join(wanted, "doc").select("set_id", "body").mapInArrow(lambda b: _full_sets(b, words), "set_id long, shingles binary"))
        for side in ("a", "b"):
            pairs = pairs.join(full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
        return stored(pairs.select("a", "b", "of_a", "of_b").mapInArrow(lambda b: _similar(b, percent), "a long, b long"))

    links, grouped = None, tokens.withColumn("group", F.col("set_id"))
    for turn in range(2):
        # Of the sets of like size that hold a token, the most central stands for the rest.
        like = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + turn / 2).alias("like")
        sized = grouped.join(bounds.select("set_id", "common", like), "set_id")
        heads = sized.groupBy("token", "like").agg(
            F.max(F.struct("common", "set_id", "group")).alias("head"), F.min("group").alias("low"), F.max("group").alias("high")
        )
        pairs = sized.join(heads.where("low < high"), ["token", "like"]).where("group != head.group").select(F.col("head.set_id").alias("a"), F.col("set_id").alias("b"))
        x, y = (bounds.select(F.col("set_id").alias(side), F.struct("size", *_BITS).alias(f"of_{side}")) for side in ("a", "b"))
        pairs = pairs.distinct().join(x, "a").join(y, "b").where(possible("of_a", "of_b"))
        found = linked(pairs.select("a", "b"))
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links).withColumnRenamed("node", "set_id")
        grouped = stored(tokens.join(groups, "set_id", "left").select("token", "set_id", F.coalesce("component", "set_id").alias("group")))

    # The matrix: tokens that several groups hold, and those groups' members to open.
    matrix = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    members = grouped.join(matrix, "token").join(bounds.drop("common"), "set_id")
    across = members.alias("x").join(members.alias("y"), F.expr("x.token = y.token and x.group < y.group") & possible("x", "y"))
    rest = linked(across.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    groups = connected_components(links.unionByName(rest)).withColumnRenamed("node", "set_id")

    named = sets.select("set_id", "doc").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = named.join(named.groupBy("component").agg(F.min("doc").alias("component_id")), "component").select("set_id", "component_id")
    component = F.when((F.col("size") > 0) & F.col("doc").isNotNull(), F.col("component_id")).otherwise(F.col("doc"))
    found = profiles.select("doc", "set_id", "size").join(named, "set_id", "left")
    return found.select(F.col("doc").alias(id), F.col("size").alias("n_shingles"), component.alias("component_id"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and component of every document, by 4-word shingles at a similarity of 0.85."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
