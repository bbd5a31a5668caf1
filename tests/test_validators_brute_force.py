"""The validator columns against plain-Python versions of the same rules, over many
generated inputs: valid identifiers, near misses and malformed text."""

from __future__ import annotations

import datetime as dt
import random

from tessera.functions.validators import PESEL_WEIGHTS, birth_ok, pesel_ok, surname_ok


def py_pesel_ok(p):
    if p is None or len(p) != 11 or not all(c in "0123456789" for c in p):
        return False
    return sum(w * int(c) for w, c in zip(PESEL_WEIGHTS, p)) % 10 == int(p[10])


def py_surname_ok(s):
    if s is None:
        return False
    t = s.rstrip(" ")
    return len(t) >= 2 and s[0] != s[0].lower()


def py_birth_ok(p, b):
    if p is None or b is None or len(p) < 6 or not all(c in "0123456789" for c in p[:6]):
        return False
    yy, mm, dd = int(p[:2]), int(p[2:4]), p[4:6]
    year, month = (2000 + yy, mm - 20) if mm > 20 else (1900 + yy, mm)
    text = f"{year:04d}-{month:02d}-{dd}"
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return text == b


def _pesel_for(day: dt.date, serial: int) -> str:
    month = day.month + (20 if day.year >= 2000 else 0)
    head = f"{day.year % 100:02d}{month:02d}{day.day:02d}{serial:04d}"
    return head + str(sum(w * int(c) for w, c in zip(PESEL_WEIGHTS, head)) % 10)


def _cases(n=400, seed=7):
    # Made-up identifiers and names generated for this test.
    rng = random.Random(seed)
    cases = []
    for _ in range(n):
        day = dt.date(1900, 1, 1) + dt.timedelta(days=rng.randrange(0, 200 * 365))
        pesel = _pesel_for(day, rng.randrange(10000))
        birth = day.isoformat()
        kind = rng.randrange(8)
        if kind == 1:
            pesel = pesel[:10] + str((int(pesel[10]) + 1) % 10)
        elif kind == 2:
            pesel = pesel[: rng.randrange(11)]
        elif kind == 3:
            i = rng.randrange(11)
            pesel = pesel[:i] + rng.choice(["x", " ", "٣", "\n"]) + pesel[i + 1:]
        elif kind == 4:
            birth = (day + dt.timedelta(days=1)).isoformat()
        elif kind == 5:
            pesel = pesel + rng.choice(["\n", " ", "0"])
        elif kind == 6:
            pesel = None
        surname = rng.choice(["Nowak", "nowak", "Ł", "Łoś", " Kowal", "Ab ", "A  ", "1a", "Éva", "", None, "ÖZ"])
        cases.append((pesel, surname, birth))
    return cases


def test_validators_match_plain_python(spark):
    cases = _cases()
    df = spark.createDataFrame(cases, "pesel string, surname string, birth_date string")
    got = df.select(
        "pesel", "surname", "birth_date",
        pesel_ok("pesel").alias("p"), surname_ok("surname").alias("s"), birth_ok("pesel", "birth_date").alias("b"),
    ).collect()
    for r in got:
        assert (r.p, r.s, r.b) == (
            py_pesel_ok(r.pesel), py_surname_ok(r.surname), py_birth_ok(r.pesel, r.birth_date)
        ), (r.pesel, r.surname, r.birth_date)
