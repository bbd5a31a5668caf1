"""Find documents that contain benchmark items, also with other numbers, names or units.

Texts become templates in which numbers, names and units are placeholders.  Windows of a
document's template are looked up among those of the items.  In some occurrence of the item,
each value in its placeholders must stand for one value of the document.  Everything is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

#: Template words in a window, and how many of them must be words rather than placeholders.
WINDOW = 8
MIN_WORDS = 4
#: Windows of all items that are sent to every executor at most, about 30 MB; more are joined by a shuffle.
MAX_BROADCAST = 1_000_000

NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
_UNITS = (
    "mm|cm|dm|km|m|mi|miles?|ft|feet|foot|inch|inches|yards?|mg|kg|g|grams?|tons?|lbs?|pounds?|ounces?|oz|ml|cl|l|liters?|litres?|gallons?"
    "|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|kmh|percent|dollars?|cents?|euros?|usd|eur|degrees?|watts?|volts?"
)


def _marked(text: Column) -> Column:
    """The words of a text in lower case; placeholders' values follow their marker."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x01-\x03]", " ")
    # A capitalised word that does not open a sentence is a name.
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:] )(\p{Lu}\p{Ll}+)", NAME + "$1")
    text = F.regexp_replace(text, r"(\p{N}+(?:[.,]\p{N}+)*)", " " + NUMBER + "$1 ")
    text = F.regexp_replace(F.lower(text), rf"(\x01[^ ]+  ?)({_UNITS})(?![\p{{L}}\p{{N}}])", "$1" + UNIT + "$2")
    return F.filter(F.split(text, r"(?:(?<!\p{N})[.,]|[.,](?!\p{N})|[^\p{L}\p{N}.,\x01-\x03])+"), lambda w: w != "")


def _template(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(w < "\x04", F.substring(w, 1, 1)).otherwise(w))


def _windows(template: Column) -> Column:
    """The hash of each window, by position; none if the text is shorter."""

    def hashes(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    # As an element of an array, the template is worked out once, not once for each window.
    return F.transform(F.array(template), hashes)[0]


def _words_covered(starts: Column) -> Column:
    """How many words the windows at these places hold; overlaps count once."""
    return F.aggregate(
        F.array_sort(starts),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s["words"] + at + WINDOW - F.greatest(s["end"], at)).alias("words"), (at + WINDOW).alias("end")),
        lambda s: s["words"],
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_covered: float = 0.5, id: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Documents that contain an item: ``id``, ``item``, ``covered`` (share of the item's
    words inside matched windows), ``n_slots`` (distinct values in its matched
    placeholders) and ``reworded`` (whether some value differs).

    An item counts from ``min_covered`` on, and only if one occurrence that covers as much
    gives each of its values a single value in the document.  What else the document holds,
    such as the item again with other numbers, does not matter.  Items of fewer than 8 words are never matched, nor are windows
    with fewer than 4 words between placeholders.  Null texts count as empty.  Rows with a
    null id are not matched; rows that repeat an id count as one document, and so do items.
    Either table may be empty.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_dir(spark, name))

    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), _marked(F.col("text")).alias("words"))
    items = stored(items.withColumn("template", _template("words")), "items")
    known = items.select("item", "words", "template", F.size("words").alias("length"), F.posexplode(_windows(F.col("template"))).alias("at", "window"))
    part = F.slice("template", F.col("at") + 1, WINDOW)
    known = known.where(F.size(F.filter(part, lambda w: w >= "\x04")) >= MIN_WORDS)
    known = stored(known.select("item", "length", "at", "window", F.slice("words", F.col("at") + 1, WINDOW).alias("values")), "windows")
    keys = known.select("window").distinct()
    small = known.count() <= MAX_BROADCAST
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("doc"), F.col(text).cast("string").alias("body"))
    found = rows.select("doc", F.explode(_windows(_template(_marked(F.col("body"))))).alias("window"))
    found = stored(found.join(F.broadcast(keys) if small else keys, "window").distinct(), "matches")

    # Items of which a document holds enough; overlapping windows count each word once.
    spans = found.join(known, "window").groupBy("doc", "item", "length").agg(F.collect_set("at").alias("starts"))
    spans = spans.select("doc", "item", (_words_covered(F.col("starts")) / F.col("length")).alias("covered"))
    spans = stored(spans.where(F.col("covered") >= min_covered), "covered")

    # The values in the placeholders, for documents whose item has any.
    slotted = known.where(F.exists("values", lambda w: w < "\x04"))
    suspects = stored(spans.join(slotted.select("item").distinct(), "item").select("doc").distinct(), "suspects")
    again = rows.join(suspects, "doc").select("doc", _marked(F.col("body")).alias("words"))
    again = again.select("doc", "words", F.posexplode(_windows(_template(F.col("words")))).alias("place", "window"))
    pairs = again.join(F.broadcast(known) if small else known, "window").join(spans.select("doc", "item"), ["doc", "item"])
    pairs = pairs.withColumns({"here": F.slice("words", F.col("place") + 1, WINDOW), "shift": F.col("place") - F.col("at")})
    # An occurrence is what lies at one distance from the item's own places.  Added or missing
    # words change the distance a little, so stretches of an item's length count too, and so
    # do all windows together and all that hold the item's own values.
    occurrences = F.expr("""filter(array(
        struct('place' as kind, shift as number),
        struct('stretch' as kind, cast(floor(shift / length) as int) as number),
        struct('half' as kind, cast(floor(shift / length + 0.5) as int) as number),
        struct('all' as kind, 0 as number),
        if(values = here, struct('exact' as kind, 0 as number), null)), o -> o is not null)""")
    slots = F.expr("""array_append(
        filter(arrays_zip(values, here), p -> p.values < '\\u0004'),
        named_struct('values', cast(null as string), 'here', cast(null as string)))""")
    pairs = pairs.select("doc", "item", "length", "at", slots.alias("slots"), F.explode(occurrences).alias("occurrence"))
    pairs = pairs.select("doc", "item", "length", "at", "occurrence", F.inline("slots").alias("value", "here"))
    pairs = pairs.groupBy("doc", "item", "length", "occurrence", "value").agg(F.min("here").alias("here"), F.max("here").alias("last"), F.collect_set("at").alias("starts"))
    seen = pairs.groupBy("doc", "item", "length", "occurrence").agg(
        F.count("value").alias("n_slots"),
        F.coalesce(F.bool_and(F.col("here") == F.col("last")), F.lit(True)).alias("clear"),
        F.coalesce(F.bool_or(F.col("value") != F.col("here")), F.lit(False)).alias("reworded"),
        F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"),
    )
    whole = F.col("clear") & (_words_covered(F.col("starts")) / F.col("length") >= min_covered)
    seen = seen.groupBy("doc", "item").agg(
        F.bool_or(whole).alias("whole"),
        F.max(F.when(whole, F.col("n_slots"))).alias("n_slots"),
        F.bool_and(F.when(whole, F.col("reworded"))).alias("reworded"),
    )
    result = spans.join(seen, ["doc", "item"], "left").where("whole is null or whole")
    return result.select(
        F.col("doc").alias(id),
        F.col("item").alias(item),
        "covered",
        F.coalesce("n_slots", F.lit(0)).alias("n_slots"),
        F.coalesce("reworded", F.lit(False)).alias("reworded"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
