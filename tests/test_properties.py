"""Property tests: the JVM expressions agree with Python's own parsers and HMAC on generated text."""

import hashlib
import hmac

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions import crypto
from tidemark.functions import text as TX

# Text built from the characters that matter to the grammars, plus arbitrary Unicode.
GRAMMAR = st.text(alphabet=st.sampled_from(list("0123456789+-._eE naifINFty ") + ["\t", "　", "\xa0", "٣"]),
                  max_size=12)
ANY_TEXT = st.text(max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
KEY = hashlib.sha256(b"property-test-index-key").digest()


def _ok(fn, s):
    try:
        fn(s)
        return True
    except ValueError:
        return False


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@SETTINGS
@given(st.lists(GRAMMAR, min_size=1, max_size=40))
def test_integer_text_matches_int(spark, values):
    got = _eval(spark, values, lambda c: TX.is_integer_text(c, StringType()))
    assert got == [_ok(int, v) for v in values]


@SETTINGS
@given(st.lists(GRAMMAR, min_size=1, max_size=40))
def test_number_text_matches_float(spark, values):
    got = _eval(spark, values, lambda c: TX.is_number_text(c, StringType()))
    assert got == [_ok(float, v) for v in values]


@SETTINGS
@given(st.lists(ANY_TEXT, min_size=1, max_size=40))
def test_strip_matches_str_strip(spark, values):
    assert _eval(spark, values, TX.strip_ws) == [v.strip() for v in values]


@SETTINGS
@given(st.lists(ANY_TEXT, min_size=1, max_size=40))
def test_blind_index_matches_hmac(spark, values):
    got = _eval(spark, values, lambda c: crypto.blind_index(c, KEY, "d"))
    assert got == [hmac.new(KEY, ("d|" + v.strip().lower()).encode(), "sha256").hexdigest() for v in values]


DATE_TEXT = st.one_of(
    st.text(alphabet=st.sampled_from(list("0123456789-W/ T:")), max_size=12),
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}", st.integers(0, 2100), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["-", ""])),
    st.builds(lambda y, w, d, sep: f"{y:04d}{sep}W{w:02d}" + ("" if d is None else f"{sep}{d}"),
              st.integers(1, 2100), st.integers(0, 54), st.one_of(st.none(), st.integers(0, 8)), st.sampled_from(["-", ""])),
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 32), st.integers(0, 13), st.integers(0, 2100)),
)


def _iso_ok(s):
    try:
        import datetime as dt

        dt.date.fromisoformat(s)
        return s.isascii()
    except ValueError:
        return False


def _dmy_ok(s):
    import time

    try:
        t = time.strptime(s, "%d/%m/%Y")
        return t.tm_year >= 1
    except ValueError:
        return False


@SETTINGS
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_iso_dates_match_fromisoformat(spark, values):
    got = _eval(spark, values, lambda c: TX.is_iso_date_text(c, StringType()))
    assert got == [_iso_ok(v) for v in values]


@SETTINGS
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_day_month_year_matches_strptime(spark, values):
    got = _eval(spark, values, lambda c: TX.parses_with_format(c, StringType(), "%d/%m/%Y"))
    assert got == [_dmy_ok(v) for v in values]
