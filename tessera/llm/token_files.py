"""Token ids of whole documents as Parquet files made for selective reads."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tessera.llm.words import WHITE_SPACE, span_hashes, text_bytes, word_spans
from tessera.session import fresh_dir, read_table

#: Ids of known words that a worker keeps between batches, 4 bytes each.
_REMEMBERED = 1 << 22
#: Documents that Spark hands to a worker at a time.  Both hold them in memory.
_RECEIVED = 1000
#: Documents encoded at a time, which make one batch of written rows.
_ROWS = 250
#: Stands between words that are encoded together; texts that hold it are encoded whole.
_BETWEEN = "\x01"
_GAP = f" {_BETWEEN} ".encode()
_MARKS = b".,;:!?"


class _WordEncoder:
    """Encodes texts word by word, remembering each word's ids.

    This holds for tokenizers that drop white space and case and start a token at a mark
    that follows a letter: the ids of a text are those of its words in a row.  A probe
    tells whether the tokenizer is one; others, and texts that hold a special token's name,
    encode whole texts, as if each were one word.

    All words of a batch are found, hashed and replaced by their ids with array operations;
    only words not seen before go through the tokenizer.  Known words are arrays too: their
    sorted 64-bit hashes, and where the ids of each begin and end.
    """

    _PROBE = "One  TWO, three.\nIt's 4.5% (five) Extraordinarily vqzjx a"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special.append(_BETWEEN.encode())
        self.forget()
        self.between = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self.by_word = len(self.between) == 1
        self.plain = all(self._letters(w) == self._encode([w.decode()])[0] for w in self._PROBE.encode().split() if w.isalpha())
        probe = np.frombuffer(self._PROBE.encode(), np.uint8)
        self.by_word = self.by_word and self.encode(probe, np.array([0, len(probe)]))[0].tobytes() == self._encode([self._PROBE])[0]

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _letters(self, word: bytes) -> bytes:
        """The ids of a word of ASCII letters, which needs no more than lower case."""
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word.decode().lower())]).tobytes()

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The ids of words without specials.  Marks at a word's end are encoded apart, which
        leaves fewer words."""
        new, parts = set(), []
        for word in words:
            stem = word.rstrip(_MARKS)
            if len(stem) in (0, len(word)) or not stem.decode(errors="replace")[-1].isalpha():
                new.add(word)
            else:
                parts.append((word, stem, word[len(stem) :]))
                new.update(parts[-1][1:])
        ids = {w: self._letters(w) for w in new if w.isalpha()} if self.plain else {}
        new = [w for w in new if w not in ids]
        # A call for each word would cost more than the word, so some go together.
        lines = [b"".join(w + _GAP for w in new[i : i + 16]).decode(errors="replace") for i in range(0, len(new), 16)]
        found = b"".join(self._encode(lines))
        ends = 4 * np.flatnonzero(np.frombuffer(found, np.uint32) == self.between[0])
        starts = np.concatenate([[0], ends + 4])
        ids.update(zip(new, [found[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=False)], strict=True))
        for word, stem, mark in parts:
            ids[word] = ids[stem] + ids[mark]
        return [ids[w] for w in words]

    def _learn(self, hashes: np.ndarray, words: list[bytes], whole: bool) -> None:
        """Add words with new hashes, which are sorted, to the known ones.  ``whole`` tells
        whether some may be whole texts."""
        texts = {w for w in words if not self.by_word or any(s in w.lower() for s in self.special)} if whole else set()
        short = iter(self._words([w for w in words if w not in texts] if texts else words))
        found = [self._encode([w.decode(errors="replace")])[0] if w in texts else next(short) for w in words] if texts else list(short)
        ends = len(self.ids) + np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, np.append(len(self.ids), ends[:-1]))
        self.ends = np.insert(self.ends, at, ends)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), np.uint32))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many stand before each bound."""
        if len(self.ids) > _REMEMBERED:
            self.forget()
        gaps, lower = WHITE_SPACE[data], data.tobytes().lower()
        whole = not self.by_word or any(s in lower for s in self.special)
        if whole:
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if not self.by_word or any(s in lower[start:end] for s in self.special):
                    gaps[start:end] = False
        starts, ends = word_spans(gaps, bounds)
        distinct, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            self._learn(distinct[new], [data[a:b].tobytes() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)], whole)
        place = np.searchsorted(self.hashes, distinct)[word]
        start, length = self.starts[place], (self.ends - self.starts)[place]
        before = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _WordEncoder:
    return _WordEncoder(path)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id: str = "doc_id",
    text: str = "text",
    order: Sequence[str | Column] | None = None,
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Write the token ids of every document to new Parquet files under ``folder`` and
    return them read back.

    Files follow ``order`` (by default the id), then the text, from one to the next.  Each
    row holds ``doc_id``, ``shard`` and ``offset`` (its place among all ids is the sum of
    the earlier shards' ids plus its offset), ``n_tokens``, ``tokens`` ending with
    ``end_id``, and the chosen ``metadata`` columns in a struct, so names cannot clash.
    Ids use dictionary encoding and the rising numbers delta encoding; row groups hold
    32 MB and pages carry indexes, so reading some columns or documents skips the rest.

    A null or empty text has only the end id.  Rows with a null or repeated id are kept,
    nulls first.  An empty table writes no rows.  ``tokenizer`` is a tokenizer file that
    all machines can open.
    """
    keys = list(order) if order is not None else [id]
    rows = docs.select(
        F.col(id).alias("doc_id"),
        F.col(text).cast("string").alias("body"),
        F.struct(F.lit(True).alias("kept"), *[F.col(m) for m in metadata]).alias("metadata"),
        *[(F.col(k) if isinstance(k, str) else k).alias(f"key{i}") for i, k in enumerate(keys)],
    )
    keys = [f"key{i}" for i in range(len(keys))]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "body").select("doc_id", "body", "metadata")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, offset = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for all_rows in batches:
            for at in range(0, all_rows.num_rows, _ROWS):
                batch = all_rows.slice(at, _ROWS)
                data, bounds = text_bytes(batch.column(1))
                ids, ends = encoder.encode(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                columns = [batch.column(0), pa.array(np.full(batch.num_rows, shard, np.int32)), pa.array(offset + ends[:-1]), pa.array(np.diff(ends)), tokens, batch.column(2)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "offset", "n_tokens", "tokens", "metadata"])
                offset += int(ends[-1])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = rows.mapInArrow(encode, f"doc_id {kinds['doc_id']}, shard int, offset long, n_tokens long, tokens array<int>, metadata {kinds['metadata']}")
    options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true",
        "parquet.block.size": str(32 << 20),
    }
    conf, size = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(size)
    conf.set(size, str(_RECEIVED))
    try:
        found.write.options(**options).parquet(folder)
    finally:
        conf.set(size, usual)
    return docs.sparkSession.read.schema(found.schema).parquet(folder)


def token_digests(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of every document, from written token files."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ids, ends = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [*(batch.column(i) for i in range(3)), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "offset", "n_tokens", "ids_crc32"])

    kind = files.schema["doc_id"].dataType.simpleString()
    found = files.select("doc_id", "shard", "offset", "tokens").mapInArrow(
        digest, f"doc_id {kind}, shard int, offset long, n_tokens long, ids_crc32 long"
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))  # one row for each file
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents in order of their ids, and describe each from the files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents")
    return token_digests(write_token_files(docs, fresh_dir(spark, "tokens"), path, end_id=2, metadata=["lang", "source"]))
