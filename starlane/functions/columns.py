"""Column expressions shared by the jobs.

Every function here returns a Spark ``Column`` built from built-in functions,
so it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Special float texts accepted as numbers (any letter case, optional sign).
SPECIAL_FLOAT = r"(?i)^[+-]?(nan|inf|infinity)\z"
# Integer text: optional sign then digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain decimal text without exponent, as used for stock.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the text is a decimal number or nan/inf/infinity; false for null."""
    c = col_of(c)
    return F.coalesce(c.rlike(DECIMAL_NUMBER) | c.rlike(SPECIAL_FLOAT), F.lit(False))


def is_integer_text(c: str | Column) -> Column:
    """True for signed digit text that fits in 64 bits; false for null."""
    c = col_of(c)
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_plain_decimal_text(c: str | Column) -> Column:
    """True for signed digits with an optional fraction; false for null."""
    c = col_of(c)
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def number_text_to_double(c: str | Column) -> Column:
    """Parse checked number text to double; nan and inf texts, signed or not, become NaN and infinities."""
    c = col_of(c)
    return F.when(c.rlike(r"(?i)^[+-]?nan\z"), F.lit(float("nan"))).otherwise(c.try_cast("double"))


def integer_text_to_long(c: str | Column) -> Column:
    return col_of(c).try_cast("bigint")


def truncate_stock(c: str | Column) -> Column:
    """Decimal text to an integer, truncated toward zero ('5.9' is 5, '-0.5' is 0).

    The integer part is taken from the text itself, so no rounding through a
    double can change it.
    """
    return F.regexp_extract(col_of(c), r"^([+-]?[0-9]+)", 1).try_cast("bigint")


def is_finite(*cols: str | Column) -> Column:
    """True when every column is a finite double (not null, NaN or infinite)."""
    cond = F.lit(True)
    for c in cols:
        c = col_of(c)
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return cond


def distance_3d(x1, y1, z1, x2, y2, z2) -> Column:
    """Euclidean distance between two points."""
    dx = col_of(x1) - col_of(x2)
    dy = col_of(y1) - col_of(y2)
    dz = col_of(z1) - col_of(z2)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def pair_token(a: str | Column, b: str | Column) -> Column:
    """An order-independent label for two names; a label only, never a key."""
    a, b = col_of(a), col_of(b)
    return F.concat(F.least(a, b), F.lit("__"), F.greatest(a, b))


def leg_profit(dest_sell_price: str | Column, origin_buy_price: str | Column) -> Column:
    """Profit per unit of a leg: the destination pays sell_price, the origin charges buy_price."""
    return col_of(dest_sell_price) - col_of(origin_buy_price)


def round_trip_profit(profit_a: str | Column, profit_b: str | Column) -> Column:
    return col_of(profit_a) + col_of(profit_b)


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / _MICROS_PER_DAY).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def parse_utc_timestamp(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text in UTC to a timestamp; null when missing or unreadable."""
    return F.try_to_timestamp(F.concat(col_of(c), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
