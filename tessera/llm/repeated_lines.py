"""Find lines that recur across documents, and drop them by keep bitmaps.

Lines are hashed and range-partitioned by hash, document and position, so that a task
streams each line's occurrences in document order.  The result is a small compressed
bitmap for each document; its text moves only when the bitmap is applied.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.words import text_bytes
from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

_BLANKS = b" \t\n\x0b\x0c\r"


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """``(high, low, doc, line)`` for every line that is long enough: the two halves of
    its key's hash, its document and its position."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        digests, docs, lines = [], [], []
        for doc, start, end in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            for line, key in enumerate(data[start:end].tobytes().split(b"\n")):
                key = key.strip(_BLANKS).lower()
                if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars):
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
                    docs.append(doc)
                    lines.append(line)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()), pa.array(lines, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["high", "low", "doc", "line"])


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a sorted batch, where each key's run starts, and where a document's lines
    with that key start."""
    keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
    doc = batch.column(2).to_numpy()
    new_key = np.ones(len(keys), bool)
    new_key[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    new_doc = new_key.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    return keys, np.flatnonzero(new_key), new_doc


def _frequent_keys(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """``(high, low, docs)`` from sorted occurrences: keys found in enough documents, and
    the first and the last key in any case, as they may go on in neighbouring partitions."""
    first, key, docs, last_doc = None, None, 0, None

    def rows(found: list[tuple[tuple[int, int], int]]) -> pa.RecordBatch:
        columns = [[k[0] for k, _ in found], [k[1] for k, _ in found], [n for _, n in found]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["high", "low", "docs"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, starts, new_doc = _runs(batch)
        counts = np.add.reduceat(new_doc.astype(np.int64), starts)
        found = []
        opening = tuple(keys[0].tolist())
        first = first or opening
        if key == opening:  # goes on from the last batch
            counts[0] += docs - (batch.column(2)[0].as_py() == last_doc)
        elif key is not None and (docs >= min_docs or key == first):
            found.append((key, docs))
        picked = np.flatnonzero(counts[:-1] >= min_docs).tolist()
        if opening == first and len(starts) > 1 and 0 not in picked:
            picked.insert(0, 0)
        found += [(tuple(keys[starts[i]].tolist()), int(counts[i])) for i in picked]
        key, docs, last_doc = tuple(keys[starts[-1]].tolist()), int(counts[-1]), batch.column(2)[-1].as_py()
        yield rows(found)
    if key is not None:
        yield rows([(key, docs)])


def repeated_line_bitmaps(docs: DataFrame, min_docs: int, min_chars: int = 1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document that holds repeated lines: ``id``, ``n_dropped`` and
    ``keep``, a compressed bitmap with a bit for each line up to the last dropped one's byte.

    Lines end at line feeds.  A line's key is the line without ASCII white space at its
    ends, with A-Z as a-z.  A key of ``min_chars`` characters or more that is found in
    ``min_docs`` documents or more loses all its lines.  Null and empty texts have no
    such line.  Ids must be integers; rows with a null id are ignored, and rows that
    repeat an id count as one document, whose bitmap holds for each of them.

    A line that a third of all documents share is split over many tasks: ranges are cut
    by document too, and the counts of a line that crosses a cut are added up.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc"), F.col(text).cast("string"))
    lines = rows.mapInArrow(lambda b: _line_keys(b, min_chars), "high long, low long, doc long, line int")
    lines = write_table(lines, fresh_dir(spark, "lines"))
    order = ["high", "low", "doc", "line"]
    ranged = lines.repartitionByRange("high", "low", "doc").sortWithinPartitions(*order)
    counts = ranged.mapInArrow(lambda b: _frequent_keys(b, min_docs), "high long, low long, docs long")
    frequent = counts.groupBy("high", "low").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    frequent = write_table(frequent.select("high", "low"), fresh_dir(spark, "frequent_lines"))
    dropped = lines.join(frequent, ["high", "low"]).groupBy("doc").agg(F.collect_set("line").alias("lines"))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for found in batch.column(1):
                found = found.values.to_numpy()
                keep = np.ones((int(found.max()) // 8 + 1) * 8, np.uint8)
                keep[found] = 0
                maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            sizes = pa.array([len(x) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(maps, pa.binary())], [id, "n_dropped", "keep"])

    return dropped.mapInArrow(bitmaps, f"`{id}` long, n_dropped long, keep binary")


def kept_lines(docs: DataFrame, bitmaps: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply bitmaps: ``id``, ``n_lines`` (before dropping), ``n_dropped``, and ``kept``,
    the other lines joined by line feeds.  Documents without a bitmap keep all lines; a
    null text is one empty line."""
    rows = docs.select(F.col(id).alias("doc"), F.col(text).cast("string").alias("body"))
    rows = rows.join(bitmaps.select(F.col(id).alias("of"), "keep"), F.expr("doc = of"), "left").select("doc", "body", "keep")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            total, dropped, kept = [], [], []
            for keep, start, end in zip(batch.column(2).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                body = data[start:end].tobytes()
                total.append(body.count(b"\n") + 1)
                if keep is None:
                    left, rest = total[-1], body
                else:
                    lines = body.split(b"\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
                    bits += [1] * (len(lines) - len(bits))
                    lines = [line for line, bit in zip(lines, bits, strict=False) if bit]
                    left, rest = len(lines), b"\n".join(lines)
                dropped.append(total[-1] - left)
                kept.append(rest)
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id, "n_lines", "n_dropped", "kept"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(apply, f"`{id}` {kind}, n_lines long, n_dropped long, kept string")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten documents or more share, and digest what each one keeps."""
    docs = read_table(spark, tables_dir, "documents")
    kept = kept_lines(docs, repeated_line_bitmaps(docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
