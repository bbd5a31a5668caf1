"""Replace personal data by surrogates of the same kind, the same for each mention.

A value's surrogate is drawn from a keyed hash, so it cannot be undone without the key.
It keeps the value's form: digits stay digits, a card number its check digit, a name its
gender and script.  All distinct values are compared once, so that no two get the same
surrogate and none gets a value that occurs in the texts.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

# Common given names; without a title, a person is found by one of these.
_WOMEN = (
    "Alice|Amelia|Amy|Ana|Andrea|Angela|Anna|Anne|Barbara|Camille|Carmen|Carol|Charlotte|Chloe|Claire|Clara|Cristina|Deborah|Donna|Elena|Elizabeth|Emily|Emma|Eva|Francesca"
    "|Grace|Hannah|Helen|Helga|Ingrid|Isabel|Isabella|Jane|Jennifer|Jessica|Julia|Julie|Karen|Katharina|Kate|Laura|Lena|Linda|Lisa|Lucia|Lucy|Margaret|Maria|Marie|Marta|Martina"
    "|Mary|Mia|Monika|Nancy|Natalie|Nicole|Nina|Olivia|Patricia|Paula|Petra|Rachel|Rebecca|Rosa|Ruth|Sabine|Sandra|Sara|Sarah|Sofia|Sophia|Sophie|Susan|Teresa|Ursula|Victoria"
    "|Анна|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна"
)
_MEN = (
    "Adam|Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christian|Christopher|Daniel|David|Diego|Edward|Eric|Felix|Francisco|Frank|Friedrich|George"
    "|Hans|Henry|Jack|Jacques|James|Jan|Javier|Jean|John|Jonas|Jose|Joseph|Juan|Karl|Kevin|Klaus|Leon|Louis|Lucas|Luis|Manuel|Mark|Martin|Matthew|Max|Michael|Miguel|Nicolas"
    "|Noah|Oliver|Oscar|Pablo|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Ralph|Richard|Robert|Samuel|Simon|Stefan|Steven|Thomas|Tom|Walter|William|Wolfgang"
    "|Александр|Алексей|Андрей|Дмитрий|Иван|Николай|Павел|Пётр|Сергей"
)
_MADAM = r"Mrs\.?|Ms\.?|Miss|Frau|Mme\.?|Madame|Señora|Sra\.?"
_SIR = r"Mr\.?|Herr|Monsieur|Señor|Sr\.?"
_CAPITAL = r"[^\W\d_a-zà-ÿа-я]"
_PART = rf"{_CAPITAL}(?:[^\W\d_]*['’]{_CAPITAL})?[^\W\d_]+"  # also O'Brien
_NAME = rf"{_PART}(?:-{_PART})*"
_FURTHER = rf"(?:[ ]{_CAPITAL}\.)?[ ]{_NAME}"  # after an initial, if there is one

ENTITY = re.compile(
    rf"""(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))
    |(?P<phone>(?<![\w+])(?:\+\d{{1,3}}[ -]?(?:\(\d{{2,4}}\)[ -]?)?\d{{2,4}}(?:[ -]?\d{{2,4}}){{1,4}}|\(\d{{3}}\)[ ]?\d{{3}}-\d{{4}}|\d{{3}}-\d{{3}}-\d{{4}})(?!\w))
    |(?P<card>(?<!\w)\d{{4}}(?:[ -]?\d{{4}}){{3}}(?!\w))
    |(?P<secret>(?<!\w)(?:[0-9a-f]{{32,64}}|(?:sk|pk|ghp|AKIA)[-_]?[A-Za-z0-9]{{16,64}})(?!\w))
    |(?<!\w)(?={_CAPITAL})(?:(?:{_MADAM})[ ](?P<her>{_NAME}(?:{_FURTHER}){{0,2}})|(?:{_SIR})[ ](?P<his>{_NAME}(?:{_FURTHER}){{0,2}})
        |(?P<woman>(?:{_WOMEN})(?:-{_PART})?(?:{_FURTHER}){{1,2}})|(?P<man>(?:{_MEN})(?:-{_PART})?(?:{_FURTHER}){{1,2}}))(?!\w)""",
    re.VERBOSE,
)

_CAPITALISED = re.compile(rf"(?<!\w){_PART}(?!\w)")

#: After so many draws, surrogates get longer, as too few of the value's own form may be free.
_OWN_FORM = 6

_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha ho ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до га го ка ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то ва ве во".split(),
}
_ENDINGS = {"latin": {"woman": ["lia", "na", "ra"], "man": ["ldo", "n", "rt"], "surname": ["ler", "man", "son"]}, "cyrillic": {"woman": ["на", "ра"], "man": ["н", "р"], "surname": ["нко", "вич"]}}


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of each piece of personal data; a name gives its parts.

    A name is recognised by a title or a common given name before it.  Its parts, those of a
    double name too, then count wherever else they stand in the text, also alone or all in
    capitals, and give the same value.  Initials are left as they are.
    """
    found, names = [], {}
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        if kind not in ("her", "his", "woman", "man"):
            found.append((match.start(), match.end(), kind, match[0]))
            continue
        surname = text.rfind(" ", *match.span(kind)) + 1 or match.start(kind)
        for part in _CAPITALISED.finditer(text, *match.span(kind)):
            given = {"her": "woman", "his": "man"}.get(kind, kind)
            value = part[0].capitalize() if part[0].isupper() else part[0]
            found.append((part.start(), part.end(), "surname" if part.start() >= surname else given, value))
            names.setdefault(value, found[-1][2])
    if names:
        starts = [f[0] for f in found]
        for match in _CAPITALISED.finditer(text):
            before = bisect_right(starts, match.start()) - 1
            value = match[0].capitalize() if match[0].isupper() else match[0]
            if value in names and (before < 0 or found[before][1] <= match.start()):
                found.append((match.start(), match.end(), names[value], value))
    yield from sorted(found)


def _luhn(number: str) -> int:
    """The check sum of a card number; a multiple of ten in valid ones."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits))


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """A keyed replacement of the same kind and form; each attempt gives another one.  Later
    attempts draw from ever more values, so in the end each value finds a free one."""
    seed = f"{kind}\0{value}\0{attempt}".encode()
    draws = (byte for i in range(1 << 30) for byte in hmac.digest(key, seed + b"\0%d" % i, "sha256"))

    def same_form(part: str) -> str:
        hexadecimal = all(c in "0123456789abcdef" for c in part) and not part.isdigit()
        out = []
        for c in part:
            if hexadecimal:
                out.append("0123456789abcdef"[next(draws) % 16])
            elif c.isdigit():
                out.append(str(next(draws) % 10))
            elif c.isalpha():
                letter = chr(97 + next(draws) % 26)
                out.append(letter.upper() if c.isupper() else letter)
            else:
                out.append(c)
        return "".join(out)

    longer = "0" * max(0, attempt - _OWN_FORM)  # digits to draw beyond the value's own
    if kind in ("woman", "man", "surname"):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        syllables, endings = _SYLLABLES[script], _ENDINGS[script][kind]
        name = "".join(syllables[next(draws) % len(syllables)] for _ in range(2 + attempt)) + endings[next(draws) % len(endings)]
        return name.upper() if value.isupper() else name.capitalize()
    if kind == "email":
        return f"{same_form(value.partition('@')[0])}{same_form('z' * attempt)}@example.{('com', 'net', 'org')[next(draws) % 3]}"
    if kind == "ip":
        if longer:  # the addresses of version 6 that are kept for examples
            return "2001:db8:" + ":".join(f"{256 * next(draws) + next(draws):x}" for _ in range(6))
        return "10." + ".".join(str(next(draws)) for _ in range(3))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ (-])", value)
        return (country[0] if country else "") + same_form(value[country.end() if country else 0 :] + longer)
    if kind == "card":
        digits = value[0] + same_form(value[1:])
        return digits[:-1] + str((_luhn(value) - _luhn(digits[:-1] + "0")) % 10)
    prefix = re.match(r"(?:sk|pk|ghp|AKIA)[-_]?", value)
    return (prefix[0] if prefix else "") + same_form(value[prefix.end() if prefix else 0 :])


def _surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, other)`` for distinct ``(kind, value)``: no ``other`` is used twice or
    is itself among the values.  Clashing values draw again, all but the smallest."""
    spark, settled, attempt, waiting = values.sparkSession, None, 0, values
    taken = values.select("kind", F.col("value").alias("other"))
    while True:

        def draw(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds, own = (batch.column(i).to_pylist() for i in (0, 1))
                other = [surrogate(key, k, v, attempt) for k, v in zip(kinds, own, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(other, pa.string())], ["kind", "value", "other"])

        drawn = write_table(waiting.select("kind", "value").mapInArrow(draw, "kind string, value string, other string"), fresh_dir(spark, "surrogates"))
        free = drawn.join(taken, ["kind", "other"], "left_anti")
        winners = free.groupBy("kind", "other").agg(F.min("value").alias("value")).select("kind", "value", "other")
        winners = write_table(winners, fresh_dir(spark, "surrogates"))
        settled = winners if settled is None else settled.unionByName(winners)
        taken = taken.unionByName(winners.select("kind", "other"))
        waiting = write_table(drawn.join(winners, ["kind", "value"], "left_anti"), fresh_dir(spark, "surrogates"))
        attempt += 1
        if waiting.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` with surrogates, and ``n_replaced``, for every row.

    Equal values get equal surrogates in all documents, and different values different
    ones, so people and accounts stay apart and can still be followed.  A null text stays
    null.  Rows whose id is null or repeated are treated like any other.  An empty table gives
    an empty result; other columns may have any names and are not returned.
    """
    rows = docs.select(F.col(id).alias("doc"), F.col(text).cast("string").alias("body"), F.xxhash64(text, id).alias("row"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *e) for row, body in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True) for e in find_entities(body or "")]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], ["row", "start", "end", "kind", "value"])

    entities = rows.select("row", "body").mapInArrow(find, "row long, start int, end int, kind string, value string")
    entities = write_table(entities, fresh_dir(docs.sparkSession, "entities"))
    named = _surrogates(entities.select("kind", "value").distinct(), key)
    edits = entities.join(named, ["kind", "value"]).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end", "other"))).alias("edits"))

    @F.arrow_udf("string")
    def edit(bodies: pa.Array, edits: pa.Array) -> pa.Array:
        found = []
        for body, changes in zip(bodies.to_pylist(), edits.to_pylist(), strict=True):
            parts, at = [], 0
            for change in changes or ():
                own, other = body[change["start"] : change["end"]], change["other"]
                parts += [body[at : change["start"]], other.upper() if own.isupper() and other.isalpha() else other]
                at = change["end"]
            found.append("".join([*parts, body[at:]]) if parts else body)
        return pa.array(found, pa.string())

    rows = rows.join(edits, "row", "left")
    changed = F.when(F.col("edits").isNull(), F.col("body")).otherwise(edit("body", "edits"))
    return rows.select(F.col("doc").alias(id), changed.alias(text), F.coalesce(F.size("edits"), F.lit(0)).alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced.  The key is made from the data's
    place, so runs over one folder agree; a release would pass a secret key."""
    key = hashlib.sha256(tables_dir.rstrip("/").rpartition("/")[2].encode()).digest()
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key)
