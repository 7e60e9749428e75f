"""Column expressions that turn the text of statistical exports into typed values.

Every function maps ``Column`` to ``Column`` and stays inside Spark's built-in
expression set, so it runs in whole-stage codegen and never calls Python per row.
Malformed input gives ``NULL`` rather than an error, which keeps a single bad cell
from failing a job over billions of rows even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal after locale separators are removed: optional sign, digits with at
# most one point, and at least one digit.  Rejects 'nan', 'inf', exponents and blanks,
# which a bare cast to double would accept.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# An optionally signed run of digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A number as the statistics service prints it: optional minus, digits grouped in
# threes by '.' (or ungrouped), then optionally ',' and decimals.
LOCALE_NUMBER = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?\z"
# Markers the service writes for a value that is not available.
MISSING_MARKERS = ("", ".", "..")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Spanish-locale decimal to double: '1.234,5' gives 1234.5, '12,5' gives 12.5.

    Dots are thousands separators and are removed; the comma becomes the decimal
    point.  Anything that is not then a plain decimal gives null.
    """
    s = F.replace(F.replace(_col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_count(c) -> Column:
    """Head count to bigint after removing every '.' and ','; '1.234' gives 1234.

    Text that is not then an optionally signed run of digits, or that overflows a
    64-bit integer, gives null.
    """
    s = F.translate(_col(c), ".,", "")
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("bigint"))


def to_integer(c) -> Column:
    """Text to bigint: optional sign and digits, surrounding white space allowed."""
    s = F.regexp_replace(_col(c).cast("string"), r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", "")
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("bigint"))


def is_missing_text(c) -> Column:
    """True when a statistic is null or one of the service's not-available markers."""
    col = _col(c)
    return col.isNull() | col.isin(*MISSING_MARKERS)


def is_locale_number(c) -> Column:
    """True when the text is a well-formed Spanish-locale number (never null)."""
    return F.coalesce(_col(c).rlike(LOCALE_NUMBER), F.lit(False))


def is_numeric(c) -> Column:
    """True when the text is a single ASCII digit or starts a number; false for null.

    Used on the first character of a location label to tell codes from names.
    """
    return F.coalesce(_col(c).rlike(r"^[0-9]"), F.lit(False))


# Roman quarter suffixes of quarterly periods and their quarter numbers.
QUARTERS = {"QI": 1, "QII": 2, "QIII": 3, "QIV": 4}


def parse_quarter(c) -> Column:
    """'2023QIV' to struct(year=2023, quarter=4); malformed parts give nulls."""
    s = _col(c)
    head = F.substring(s, 1, 4)
    year = F.when(head.rlike(r"^[0-9]{4}\z"), head.cast("int"))
    rest = F.substring(s, 5, 2147483647)
    quarter = F.lit(None).cast("int")
    for text, number in reversed(list(QUARTERS.items())):
        quarter = F.when(rest == text, F.lit(number)).otherwise(quarter)
    return F.struct(year.alias("year"), quarter.alias("quarter"))


def parse_month(c) -> Column:
    """'2024M03' to struct(year=2024, month=3).

    Both are null unless the text is four digits, 'M' and two digits; the month
    alone is null when it is outside 1 to 12.
    """
    s = _col(c)
    ok = s.rlike(r"^[0-9]{4}M[0-9]{2}\z")
    year = F.when(ok, F.substring(s, 1, 4).try_cast("int"))
    m = F.substring(s, 6, 2).try_cast("int")
    month = F.when(ok & m.between(1, 12), m)
    return F.struct(year.alias("year"), month.alias("month"))


def zero_pad(c, width: int = 2) -> Column:
    """Integer text printed with at least ``width`` digits: '1' gives '01', '123' stays.

    Unlike ``lpad`` it never truncates; null or non-integer text gives null.
    """
    n = to_integer(c)
    return F.when(n.isNotNull(), F.format_string(f"%0{width}d", n))


TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def local_time(c) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' as written (timestamp_ntz); other text gives null."""
    s = _col(c)
    return F.when(
        s.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(
            F.substring(s, 1, 4).cast("int"),
            F.substring(s, 6, 2).cast("int"),
            F.substring(s, 9, 2).cast("int"),
            F.substring(s, 12, 2).cast("int"),
            F.substring(s, 15, 2).cast("int"),
            F.substring(s, 18, 2).cast("decimal(16,6)"),
        ),
    )


def local_to_utc(c, zone: str = "Europe/Madrid") -> Column:
    """'YYYY-MM-DDTHH:MM:SS' wall-clock time in ``zone`` to UTC wall time (timestamp_ntz).

    In the repeated autumn hour the later (standard-time) instant is used; a time
    in the spring gap is read with the standard offset.  Other text gives null.
    """
    local = local_time(c)
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    # Spark resolves an ambiguous local time to the earlier instant.  When one hour
    # later still shows the same local time, the time was ambiguous: take the later.
    later = utc + F.expr("INTERVAL 1 HOUR")
    return F.when(F.convert_timezone(F.lit("UTC"), F.lit(zone), later) == local, later).otherwise(utc)
