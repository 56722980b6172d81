"""Column expressions shared by the cleaning, profiling and modelling jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; nothing is evaluated in Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the export writes it: optional sign, digits with an
# optional point (or a leading point), optional exponent. Thousands
# separators, currency signs, "NaN" or "Infinity" are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Label text that means the customer left, and flag value that means senior.
POSITIVE_LABEL = "Yes"
SENIOR_FLAG = 1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number."""
    return F.trim(col_of(c)).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Text to double; NULL for NULL, blank or anything that is not a number."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal_filled(c: str | Column, fill: float = 0.0) -> Column:
    """``parse_decimal`` with unreadable values replaced by ``fill``."""
    return F.coalesce(parse_decimal(c), F.lit(float(fill)))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text that is empty after trimming spaces."""
    x = col_of(c)
    return x.isNotNull() & (F.trim(x) == "")


def encode_label(c: str | Column, positive: str = POSITIVE_LABEL) -> Column:
    """1 for exactly the positive text, 0 for anything else, NULL included."""
    return F.when(col_of(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def decode_flag(c: str | Column, on: int = SENIOR_FLAG, yes: str = "Yes", no: str = "No") -> Column:
    """'Yes' for exactly the flag value, 'No' for anything else, NULL included."""
    return F.when(col_of(c) == F.lit(on), F.lit(yes)).otherwise(F.lit(no))


def clean_text(c: str | Column) -> Column:
    """Trim surrounding spaces; text that is then empty becomes NULL."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def missing_number(c: str | Column) -> Column:
    """NULL or NaN, for a numeric column."""
    x = col_of(c)
    return x.isNull() | F.isnan(x.cast("double"))


def present_number(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL so aggregates skip it."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def normalize_name(name: str) -> str:
    """Strip, lower-case, inner spaces to underscores; camel case is kept whole."""
    return name.strip().lower().replace(" ", "_")


def hash_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Repeatable bucket of a key: first 8 hex digits of md5('seed:key') mod buckets.

    The same formula is easy to state in other engines, so splits made with it
    can be reproduced outside Spark.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def unit_uniform(*cols: Column, seed: int = 42, tag: str = "") -> Column:
    """A repeatable uniform number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def utc_date(c: str | Column) -> Column:
    """A timestamp's date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(c)) / F.lit(86_400_000_000)).cast("int"))
