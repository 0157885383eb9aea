"""Quality rules on small built rows, checked against Python's own parsers and the rule semantics."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions import text as TX

INT_TEXTS = [" 7 ", "1.0", "", "1_000", "9" * 25, "-5", "+5", "1__0", "_1", "1_", "1,000", "nan", "1e5", "1d",
             "n/a", "٣", " 12　", "0x10", "12000.00", "١_٢"]
NUMBER_TEXTS = INT_TEXTS + ["inf", "-Infinity", "NaN", ".5", "5.", "1e-3", "1E+3", "1_0.0_1", "1._5", "e5", ".",
                            "+.5e1", "infinit", "1e", "١٫٢"]
DATE_TEXTS = ["2020-01-01", "20200101", "2020-W01-1", "2020W011", "2020-W53", "2021-W53", "2020W53", "2020",
              "2020-1-1", "2020-01-01 00:00:00", "2021-02-30", "2024-02-29", "2023-02-29", "nope", "", "2021-05",
              "05/05/2021", "+2020-01-01", "0000-01-01", "2020-W00", "2020-W01-8", "2020-01-01T00:00",
              " 2020-01-01", "2020-13-01"]
DMY_TEXTS = ["5/5/2021", "05/05/2021", "31/02/2021", "29/02/2024", "2021-05-05", "1/13/2021", "1/1/21",
             "01/01/2021 ", "1/1/20211", " 5/5/2021", "00/01/2021", "31/12/0000"]


def python_int_ok(s):
    try:
        int(s)
        return True
    except ValueError:
        return False


def python_float_ok(s):
    try:
        float(s)
        return True
    except ValueError:
        return False


def python_iso_date_ok(s):
    if not s.isascii():
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def python_dmy_ok(s):
    try:
        time.strptime(s, "%d/%m/%Y")
        return True
    except ValueError:
        return False


def _check(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "v string")
    rows = df.select("v", fn(F.col("v"), StringType()).alias("ok")).collect()
    return {r["v"]: r["ok"] for r in rows}


def test_integer_grammar_matches_python_int(spark):
    got = _check(spark, INT_TEXTS, TX.is_integer_text)
    assert got.pop(None) is None
    assert got == {t: python_int_ok(t) for t in INT_TEXTS}


def test_number_grammar_matches_python_float(spark):
    got = _check(spark, NUMBER_TEXTS, TX.is_number_text)
    got.pop(None)
    want = {t: python_float_ok(t) for t in NUMBER_TEXTS}
    assert got == want


def test_iso_date_grammar_matches_python_fromisoformat(spark):
    got = _check(spark, DATE_TEXTS, TX.is_iso_date_text)
    got.pop(None)
    assert got == {t: python_iso_date_ok(t) for t in DATE_TEXTS}


def test_day_month_year_format_matches_strptime(spark):
    got = _check(spark, DMY_TEXTS, lambda c, t: TX.parses_with_format(c, t, "%d/%m/%Y"))
    got.pop(None)
    want = {t: python_dmy_ok(t) for t in DMY_TEXTS}
    # strptime accepts year 0 through time.strptime; calendar dates need year 1 or later.
    want["31/12/0000"] = False
    # strptime lets a space stand for the tens of a day; a rule takes nothing around the date.
    want[" 5/5/2021"] = False
    assert got == want


def test_strip_matches_python_strip(spark):
    samples = ["\t a b \n", "　x ", "\x1c\x1fy\x85", " ", "", "a ", "​z"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = {r[0]: r[1] for r in df.select("v", TX.strip_ws(F.col("v"))).collect()}
    assert got == {s: s.strip() for s in samples}


def test_upper_lower_use_full_unicode_mapping(spark):
    samples = ["straße", "ΣΑΣ", "İstanbul", "ǅ", "ﬁ"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = {r[0]: (r[1], r[2]) for r in df.select("v", F.upper("v"), F.lower("v")).collect()}
    assert got == {s: (s.upper(), s.lower()) for s in samples}


INVOICES = [
    # Invoice lines made up for the test.
    ("INV-7", "120.50", "EUR", "31/01/2024"), ("INV-8", "1_000", "EUR", "5/5/2021"), ("inv-8", "1d", "", "05/05/2021\n"),
    (None, " 12 ", "eur ", " 5/5/2021"), ("INV-9", "nan", None, None), ("INV-7", None, "USD", "30/02/2024"),
]


def test_grammars_take_values_of_any_length_and_nothing_after_them(spark):
    from pyspark.sql.types import StringType

    from tidemark.functions import text as X

    values = {"digits": "9" * 1_000_000, "groups": "1_" * 500_000 + "1", "broken": "1" * 1_000_000 + "x", "line": "2020-01-01\n",
              "date": "2020-01-01", "week": "2020-W01\n", "fraction": "1." + "3" * 1_000_000}
    df = spark.createDataFrame(list(values.items()), "k string, v string")
    v, t = F.col("v"), StringType()
    got = {r[0]: tuple(r)[1:] for r in df.select("k", X.is_integer_text(v, t), X.is_number_text(v, t), X.is_iso_date_text(v, t)).collect()}
    assert got == {"digits": (True, True, False), "groups": (True, True, False), "broken": (False, False, False),
                   "line": (False, False, False), "date": (False, False, True), "week": (False, False, False),
                   "fraction": (False, True, False)}
