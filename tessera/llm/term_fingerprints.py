"""Fingerprints of documents from terms that are neither common nor rare.

The terms in a band of document frequencies form the lexicon.  Random subsets of it give a
document one hash each, of its sorted distinct terms in that subset.  Documents that share
many terms agree on many subsets, also if parts of them differ.  Everything is DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import write_table

#: Share of all documents in which a term of the lexicon occurs, at least and at most.
BAND = (1e-5, 0.1)
#: The lexicon is cut at random into so many subsets, of which the first 32 are used: the large
#: subsets tell short documents apart, the small ones long documents.
CUTS = (32, 512)
USED = 32
#: Terms that are sent to every executor at most, about 100 MB; a larger lexicon is joined by a shuffle.
MAX_BROADCAST = 4_000_000

_WHOLE = 16  # hex digits for all terms of a text, then 4 for each subset
_PARTS = USED * len(CUTS)


def _terms(text: Column) -> Column:
    """The hashes of the distinct runs of letters and digits of a text in lower case."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def term_lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """``term`` and ``subsets`` for each term whose share of documents lies in ``band``, and
    that at least two documents hold.  Counts cover all documents; an empty table gives an
    empty lexicon."""
    low, high = band
    size = docs.count()
    counts = docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    chosen = counts.where((F.col("documents") >= max(2.0, low * size)) & (F.col("documents") <= max(2.0, high * size)))
    places = []
    for level, parts in enumerate(CUTS):
        part = F.pmod(F.xxhash64("term", F.lit(level)), F.lit(parts))
        places.append(F.when(part < USED, part + level * USED).cast("int"))
    return write_table(chosen.select("term", F.array_compact(F.array(*places)).alias("subsets")), fresh_dir(docs.sparkSession, "lexicon"))


def term_fingerprints(docs: DataFrame, lexicon: DataFrame, key: Sequence[str] = ("doc_id",), texts: Sequence[str] = ("text",), keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``key`` and ``keep``, and for each of ``texts`` a column ``<text>_fingerprint``.

    ``key`` must tell rows apart; rows that share it become one, with the terms of all.  If
    ``docs`` is already partitioned by some of its columns, no text or term is shuffled.  Equal
    texts have equal fingerprints, and so have texts with the same terms in another order.  Null
    texts count as empty, and a text without any term of the lexicon is told apart by the hash
    of all its terms alone.  An empty table gives no rows.
    """
    found = docs.select(*[F.col(k).alias(f"key{i}") for i, k in enumerate(key)], F.struct(F.lit(0), *keep).alias("kept"), F.array(*[_terms(F.col(t)) for t in texts]).alias("found"))
    wholes = F.transform("found", lambda terms: F.lpad(F.lower(F.hex(F.xxhash64(F.array_sort(terms)))), _WHOLE, "0"))
    tagged = F.flatten(F.transform("found", lambda terms, i: F.transform(terms, lambda t: F.struct(i.alias("of"), t.alias("term")))))
    # Worked out before the rows are multiplied, not for each of them.
    found = found.withColumns({"kept": F.struct("kept.*", wholes.alias("wholes")), "terms": tagged}).drop("found")
    rows = found.select("*", F.posexplode_outer("terms").alias("at", "x"))
    keys = [f"key{i}" for i in range(len(key))]
    # What a row keeps stays with its first term, so the other rows are small.
    first = F.when(F.coalesce("at", F.lit(0)) == 0, F.col("kept")).alias("kept")
    rows = rows.select(*keys, first, F.col("x.of").alias("of"), F.col("x.term").alias("term"))
    lexicon = F.broadcast(lexicon) if lexicon.count() <= MAX_BROADCAST else lexicon
    rows = rows.join(lexicon, "term", "left").select(*keys, "kept", "of", "term", F.explode_outer("subsets").alias("subset"))
    rows = rows.where("subset is not null or kept is not null")
    chosen = F.array_sort(F.array_distinct(F.collect_list("term")))
    parts = rows.groupBy(*keys, "of", "subset").agg(chosen.alias("terms"), F.first("kept", ignorenulls=True).alias("kept"))
    part = F.struct("of", "subset", F.right(F.hex(F.xxhash64("terms")), F.lit(4)).alias("hash"))
    parts = parts.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("subset").isNotNull(), part)).alias("parts"), F.first("kept", ignorenulls=True).alias("kept")
    )

    def fingerprint(i: int) -> Column:
        own = F.map_from_entries(F.transform(F.filter("parts", lambda p: p["of"] == i), lambda p: F.struct(p["subset"], p["hash"])))
        places = F.sequence(F.lit(0), F.lit(_PARTS - 1))
        # As an element of an array, the map is built once, not once for each place.
        hashes = F.transform(F.array(own), lambda m: F.array_join(F.transform(places, lambda s: F.coalesce(F.try_element_at(m, s), F.lit("----"))), ""))
        return F.concat(F.col("kept.wholes")[i], hashes[0])

    named = [F.col(k).alias(name) for k, name in zip(keys, key, strict=True)]
    return parts.select(*named, *[F.col(f"kept.{c}").alias(c) for c in keep], *[fingerprint(i).alias(f"{t}_fingerprint") for i, t in enumerate(texts)])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 if they are equal, otherwise the share of subsets on
    which they agree, among those from which either text has terms."""

    def hash_at(of: Column, place: Column) -> Column:
        return F.substring(of, place, F.lit(4))

    starts = F.sequence(F.lit(_WHOLE + 1), F.lit(_WHOLE + 4 * _PARTS), F.lit(4))
    held = F.filter(starts, lambda i: (hash_at(a, i) != "----") | (hash_at(b, i) != "----"))
    same = F.size(F.filter(held, lambda i: hash_at(a, i) == hash_at(b, i)))
    return F.when(a == b, F.lit(1.0)).when(F.size(held) > 0, same / F.size(held)).otherwise(F.lit(0.0))
