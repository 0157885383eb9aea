"""Text column expressions with the semantics migration rules need.

Source systems pad values with all kinds of Unicode white space, so trimming here removes the full set of
characters that count as white space in Unicode text processing (not only ASCII spaces), and parsing rules
follow the number and date grammars described on each function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Every character that counts as white space when stripping text: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators U+001C..U+001F, space, next line,
# no-break space, Ogham space mark, the en quad..hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner characters are kept. NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_key(c: Column) -> Column:
    """Stripped and lower-cased text, the normal form used for blind indexes and matching."""
    return F.lower(strip_ws(c))


def text_of(c: Column, dtype: DataType) -> Column:
    """The text form of a value of type `dtype` (NULL stays NULL)."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def is_missing(c: Column, dtype: DataType) -> Column:
    """NULL or the empty string: what the null rule rejects. White space alone is a value."""
    if isinstance(dtype, StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


# Digits of any script, with single underscores allowed between digits. Possessive quantifiers keep the matcher's
# stack flat, so values of any length are safe; \z is the very end, where $ would admit a final line break.
_DIGITS = r"\p{Nd}++(?:_\p{Nd}++)*+"
INT_PATTERN = rf"^[+-]?{_DIGITS}\z"
NUMBER_PATTERN = (
    rf"^[+-]?(?:(?:(?:{_DIGITS})(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|infinity|inf))\z"
)


def is_integer_text(c: Column, dtype: DataType) -> Column:
    """True when the value is an integer: integral types, or text that after stripping white space is an
    optional sign and digits (underscores only between digits), of any length. NULL gives NULL."""
    if isinstance(dtype, NumericType) and not isinstance(dtype, (DecimalType, DoubleType, FloatType)):
        return F.when(c.isNotNull(), F.lit(True))
    return strip_ws(text_of(c, dtype)).rlike(INT_PATTERN)


def is_number_text(c: Column, dtype: DataType) -> Column:
    """True when the value is a floating-point number: numeric and boolean types always, text when it is a
    decimal literal with optional fraction and exponent, or nan/inf/infinity in any case. NULL gives NULL."""
    if isinstance(dtype, (NumericType, BooleanType)):
        return F.when(c.isNotNull(), F.lit(True))
    return strip_ws(text_of(c, dtype)).rlike(NUMBER_PATTERN)


def _valid_ymd(y: Column, m: Column, d: Column) -> Column:
    """True when year (>= 1), month and day (given as digit text) form a real calendar date."""
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.coalesce(
        (F.try_to_date(text, "yyyy-MM-dd").isNotNull()) & (y.cast("int") >= 1), F.lit(False)
    )


_ISO_CAL = r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})\z"
_ISO_CAL_EXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_CAL_BASIC = r"^[0-9]{8}\z"
_ISO_WEEK = r"^([0-9]{4})-?W([0-9]{2})(?:-?([1-7]))?\z"
_ISO_WEEK_EXT = r"^[0-9]{4}-W[0-9]{2}(?:-[1-7])?\z"
_ISO_WEEK_BASIC = r"^[0-9]{4}W[0-9]{2}(?:[1-7])?\z"


def _iso_week_ok(s: Column) -> Column:
    y = F.regexp_extract(s, _ISO_WEEK, 1)
    w = F.regexp_extract(s, _ISO_WEEK, 2).cast("int")
    # The ISO week number of 28 December is the number of weeks in that year.
    dec28 = F.try_to_date(F.concat(y, F.lit("-12-28")), "yyyy-MM-dd")
    weeks = F.weekofyear(dec28)
    return F.coalesce((y.cast("int") >= 1) & (w >= 1) & (w <= weeks), F.lit(False))


def is_iso_date_text(c: Column, dtype: DataType) -> Column:
    """True when the value is an existing ISO 8601 calendar date: YYYY-MM-DD, YYYYMMDD, or a week date
    YYYY-Www, YYYYWww, YYYY-Www-D, YYYYWwwD, in ASCII digits with nothing around it. Typed dates and
    timestamps always pass. NULL gives NULL."""
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.when(c.isNotNull(), F.lit(True))
    s = text_of(c, dtype)
    cal_shape = s.rlike(_ISO_CAL_EXT) | s.rlike(_ISO_CAL_BASIC)
    cal_ok = _valid_ymd(
        F.regexp_extract(s, _ISO_CAL, 1), F.regexp_extract(s, _ISO_CAL, 2), F.regexp_extract(s, _ISO_CAL, 3)
    )
    week_shape = s.rlike(_ISO_WEEK_EXT) | s.rlike(_ISO_WEEK_BASIC)
    return (
        F.when(s.isNull(), F.lit(None).cast("boolean"))
        .when(cal_shape, cal_ok)
        .when(week_shape, _iso_week_ok(s))
        .otherwise(F.lit(False))
    )


# strptime directives supported in date rules, as (regex group, field).
_STRPTIME = {
    "d": (r"(3[01]|[12][0-9]|0[1-9]|[1-9])", "d"),
    "m": (r"(1[0-2]|0[1-9]|[1-9])", "m"),
    "Y": (r"([0-9]{4})", "Y"),
    "y": (r"([0-9]{2})", "y"),
    "H": (r"(2[0-3]|[0-1][0-9]|[0-9])", "H"),
    "M": (r"([0-5][0-9]|[0-9])", "M"),
    "S": (r"(6[0-1]|[0-5][0-9]|[0-9])", "S"),
}


def strptime_regex(fmt: str) -> tuple[str, list[str]]:
    """Translate a strptime format into an anchored Java regex and the field of each group.

    Day and month accept one or two digits, as strptime does; white space in the format matches any run of
    white space; other characters match themselves. Unknown directives are an error.
    """
    import re

    out, fields, i = ["^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%":
            if i + 1 >= len(fmt):
                raise ValueError(f"dangling % in date format {fmt!r}")
            directive = fmt[i + 1]
            if directive == "%":
                out.append("%")
            elif directive in _STRPTIME:
                rx, field = _STRPTIME[directive]
                out.append(rx)
                fields.append(field)
            else:
                raise ValueError(f"unsupported date directive %{directive} in {fmt!r}")
            i += 2
        elif ch.isspace():
            out.append(r"\s+")
            while i < len(fmt) and fmt[i].isspace():
                i += 1
        else:
            out.append(re.escape(ch))
            i += 1
    out.append(r"\z")
    return "".join(out), fields


def parses_with_format(c: Column, dtype: DataType, fmt: str | None) -> Column:
    """True when the value parses as a real date with a strptime format; ISO dates when fmt is None.
    NULL gives NULL."""
    if fmt is None:
        return is_iso_date_text(c, dtype)
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.when(c.isNotNull(), F.lit(True))
    rx, fields = strptime_regex(fmt)
    s = text_of(c, dtype)
    groups = {f: F.trim(F.regexp_extract(s, rx, i + 1)) for i, f in enumerate(fields)}
    if "Y" in groups:
        year = groups["Y"]
    elif "y" in groups:
        yy = groups["y"].cast("int")
        year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900).cast("string")
    else:
        year = F.lit("1900")
    month = groups.get("m", F.lit("1"))
    day = groups.get("d", F.lit("1"))
    return F.when(s.isNull(), F.lit(None).cast("boolean")).when(s.rlike(rx), _valid_ymd(year, month, day)).otherwise(
        F.lit(False)
    )


def col_or_null(df, name: str) -> tuple[Column, DataType]:
    """The exact-case column `name` of df with its type, or a string NULL when df has no such column."""
    for f in df.schema.fields:
        if f.name == name:
            return F.col(f"`{name}`"), f.dataType
    return F.lit(None).cast("string"), StringType()
