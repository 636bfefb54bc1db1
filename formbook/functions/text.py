"""Column expressions that clean vendor text values.

Vendor feeds send every value as text: blank strings for missing values, zero-padded codes,
full-width spaces (U+3000) around Japanese names, and a few packed number formats.
All helpers are built from native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every text value: ASCII space and the ideographic space.
TRIM_CHARS = " 　"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim ASCII and ideographic spaces at both ends; blank becomes null."""
    return F.nullif(F.btrim(_col(c), F.lit(TRIM_CHARS)), F.lit(""))


def to_int(c: str | Column) -> Column:
    """Cleaned text as an integer; failed casts give null."""
    return clean(c).try_cast("int")


def to_double(c: str | Column) -> Column:
    """Cleaned text as a double ('12.' is 12.0); failed casts give null."""
    return clean(c).try_cast("double")


def to_date(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """Cleaned text parsed as a date; invalid or placeholder dates give null."""
    return F.try_to_date(clean(c), fmt)


def null_if_in(c: Column, values: list) -> Column:
    """Null out sentinel values (for example body weight 0 or 999) without dropping the row."""
    return F.when(~c.isin(values) | c.isNull(), c)


def signed_change(c: str | Column) -> Column:
    """Signed change written with inner spaces: '+ 4' is 4, '- 6' is -6, '+12' is 12."""
    return F.regexp_replace(clean(c), " ", "").try_cast("int")


def packed_time(c: str | Column) -> Column:
    """MSSt packed time to seconds: minutes, two-digit seconds, tenths ('1345' is 94.5)."""
    n = clean(c).try_cast("int")
    tenths = F.floor(n / 1000) * 600 + (F.floor(n / 10) % 100) * 10 + n % 10
    return tenths.cast("double") / 10.0


def tenths(c: str | Column) -> Column:
    """Integer tenths to units ('371' is 37.1)."""
    return clean(c).try_cast("int").cast("double") / 10.0


def integer_code(c: str | Column) -> Column:
    """Float-formatted code to integer text through a number: '2.0' and '2' both give '2'."""
    return clean(c).try_cast("double").try_cast("long").cast("string")


def strip_suffix(c: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix`` ('NE)' becomes 'NE')."""
    return F.regexp_replace(c, re.escape(suffix) + "$", "")


def key_of(*parts: str | Column) -> Column:
    """Business key by concatenation of cleaned parts; null if any part is null."""
    return F.concat(*[clean(p) for p in parts])


def start_timestamp(date_col: Column, hhmm: str | Column) -> Column:
    """Local start time from a date and 'HHmm' text; null unless the clock is valid."""
    t = clean(hhmm)
    ok = t.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$")
    return F.when(
        ok & date_col.isNotNull(),
        F.make_timestamp_ntz(
            F.year(date_col), F.month(date_col), F.dayofmonth(date_col),
            F.substring(t, 1, 2).cast("int"), F.substring(t, 3, 2).cast("int"), F.lit(0),
        ),
    )


def local_timestamp(c: str | Column) -> Column:
    """'yyyy/M/d H:mm:ss' text (padded or not) as a local timestamp; invalid text gives null."""
    t = clean(c)
    pattern = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"
    part = [F.regexp_extract(t, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(t.rlike(pattern), F.try_make_timestamp_ntz(*part))


def local_time_text(ts: Column, offset: str = "+09:00") -> Column:
    """A local start time as ISO text with its fixed UTC offset, e.g. '2020-01-05T10:25:00+09:00'."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(offset))
