"""Column expressions with real logic, all built from Spark built-ins (JVM side)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "nothing" typed into the text columns, besides SQL NULL.
MISSING_TEXT = ("", "null")

# Default prices: product 1 costs 12, every other product (unknown and NULL included) 10.
PRICE_PRODUCT_ID = 1
PRICE_PRODUCT = 12
PRICE_OTHER = 10

# Scale used to carry distances as exact decimals (units of 10^-6 km).
DISTANCE_SCALE = 6


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_sentinels(c, sentinels=MISSING_TEXT) -> Column:
    """NULL when the text is exactly one of ``sentinels``; every other value byte for byte."""
    c = col(c)
    return F.when(~c.isin(*sentinels), c)


def parse_id_list(c) -> Column:
    """Split a text list such as ``'2, 6'`` into ``array<int>``.

    Elements are split on commas, outer spaces are ignored, blank elements are
    skipped, written order and repeats are kept. Elements that are not integers
    are dropped. A NULL text gives a NULL array; a blank text an empty array.
    """
    parts = F.transform(F.split(col(c), ","), lambda x: F.trim(x))
    parts = F.filter(parts, lambda x: x != F.lit(""))
    ids = F.transform(parts, lambda x: x.try_cast("int"))
    return F.filter(ids, lambda x: x.isNotNull())


def list_elements(c) -> Column:
    """Split a text list into its trimmed non-blank text elements (no cast)."""
    parts = F.transform(F.split(col(c), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def minute_field(start, end) -> Column:
    """Minute field of the interval ``end - start``: sign(d) * (floor(|d| / 60) mod 60).

    75 min 40 s gives 15; minus 5 min 30 s gives -5; hours and seconds are dropped.
    """
    d = seconds_between(start, end)
    m = F.pmod(F.floor(F.abs(d) / F.lit(60)), F.lit(60))
    return F.when(d < 0, -m).otherwise(m).cast("long")


def weekday_name(ts) -> Column:
    """Full English day name, padded on the right with spaces to 9 characters."""
    return F.rpad(F.date_format(col(ts), "EEEE"), 9, " ")


def week_label(d) -> Column:
    """Monday of the ISO week holding ``d``, plus 4 days (always a Friday)."""
    return F.date_add(F.date_trunc("week", col(d)).cast("date"), 4)


def line_price(product_id, special_id=PRICE_PRODUCT_ID, special_price=PRICE_PRODUCT,
               other_price=PRICE_OTHER) -> Column:
    """Fixed price of one line: ``special_price`` for ``special_id``, else ``other_price``."""
    pid = col(product_id)
    return F.when(pid == F.lit(special_id), F.lit(special_price)).otherwise(F.lit(other_price)).cast("long")


def distance_decimal(c) -> Column:
    """Distance as the exact decimal it was written as (km, scale 6)."""
    return col(c).cast(f"decimal(18,{DISTANCE_SCALE})")


def distance_units(c) -> Column:
    """Distance in whole units of 10^-6 km, as an exact integer decimal."""
    return (distance_decimal(c) * F.lit(10 ** DISTANCE_SCALE)).cast("decimal(38,0)")


def round_ratio(numerator, denominator, scale: int) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    ``numerator`` must be integer valued (long or integral decimal) and
    ``denominator`` a positive integer. Integer arithmetic avoids the double
    rounding of a float mean or of a fixed-scale decimal division. The result is
    ``decimal(18, scale)``; NULL when either input is NULL or the denominator is 0.
    """
    num = col(numerator).cast("decimal(38,0)")
    den = col(denominator).cast("decimal(38,0)")
    factor = F.lit(2 * 10 ** scale).cast("decimal(38,0)")
    a = F.abs(num) * factor + den
    b = den * F.lit(2).cast("decimal(38,0)")
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(num < 0, -q).otherwise(q)
    scaled = signed * F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else signed
    return F.when(den > 0, scaled.cast(f"decimal(18,{scale})"))


def round_decimal(c, scale: int) -> Column:
    """Round an exact decimal half away from zero (Spark's decimal HALF_UP)."""
    return F.round(col(c), scale).cast(f"decimal(18,{scale})")


def number_to_text(c) -> Column:
    """Shortest decimal text of a double: no exponent, no ``.0`` on whole numbers.

    ``75.0`` gives ``'75'``, ``66.66666666666667`` stays, ``1.0E-4`` gives ``'0.0001'``.
    """
    s = col(c).cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)E", 1), r"\.", "")
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), mantissa)
    small = F.regexp_replace(small, r"0+$", "")
    plain = F.when(s.contains("E-"), small).otherwise(s)
    return F.regexp_replace(plain, r"\.0$", "")


def concat_skip_nulls(*cols) -> Column:
    """Concatenate, treating NULL arguments as absent."""
    return F.concat_ws("", *[col(c) for c in cols])


def trim_characters(c, chars: str) -> Column:
    """Strip any of ``chars`` from both ends (a character set, not a suffix)."""
    return F.btrim(col(c), F.lit(chars))
