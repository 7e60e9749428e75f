"""Column expressions over the labels of statistical exports.

Area labels are 'code name' strings whose code positions encode the hierarchy
(province 2 digits, municipality 5, district 7, section 10).  Dimension members are
recoded by whole-value dictionaries, and pivot headers are built from the measure
name and its dimension members.  All of it is plain Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_text(c, start: int, length: int | None = None) -> Column:
    """Characters ``start`` (1-based) onwards, ``length`` of them; null if none are left."""
    s = F.substring(_col(c), start, 2147483647 if length is None else length)
    return F.nullif(s, F.lit(""))


# Positions of the codes inside area labels: (first character, length).
PROVINCE_IN_MUNICIPALITY = (1, 2)
MUNICIPALITY_CODE = (1, 5)
MUNICIPALITY_NAME = (7, None)
DISTRICT_IN_DISTRICT = (6, 2)
SECTION_IN_SECTION = (8, 3)


def empty_to_null(c) -> Column:
    return F.nullif(_col(c), F.lit(""))


def finest_label(*cols) -> Column:
    """The first non-null of the given columns, listed finest level first."""
    return F.coalesce(*[_col(c) for c in cols])


def leading_digits(c) -> Column:
    """Number of ASCII digits at the start of the text (0 for null)."""
    return F.coalesce(F.length(F.regexp_extract(_col(c), r"^[0-9]*", 0)), F.lit(0))


def location_codes(c) -> Column:
    """Split a mixed-level location label into its codes.

    Only the leading run of digits counts: a label starting with n digits yields a
    province code when n >= 1, a municipality when n >= 3, a district when n >= 6
    and a section when n >= 8.  A national label yields four nulls.
    """
    s = _col(c)
    n = leading_digits(s)
    return F.struct(
        F.when(n >= 1, F.substring(s, 1, 2)).alias("province"),
        F.when(n >= 3, F.substring(s, 1, 5)).alias("municipality"),
        F.when(n >= 6, F.substring(s, 6, 2)).alias("district"),
        F.when(n >= 8, F.substring(s, 8, 3)).alias("section"),
    )


# Rewrites of the census five-year age bands, applied in this order to every
# occurrence: 'De 0 a 4 años' becomes '0-4' and '100 y más años' becomes '>99'.
AGE_BAND_REWRITES = (
    ("De ", ""),
    (" años", ""),
    (" a ", "-"),
    (" y más", ""),
    ("100", ">99"),
)


def normalize_age_band(c) -> Column:
    out = _col(c)
    for search, replace in AGE_BAND_REWRITES:
        out = F.replace(out, F.lit(search), F.lit(replace))
    return out


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values and nulls pass through."""
    s = _col(c)
    out = s
    for source, target in reversed(list(mapping.items())):
        out = F.when(s == F.lit(source), F.lit(target)).otherwise(out)
    return out


def composite_label(
    main: Sequence,
    subgroups: Sequence[tuple[str, Column]] = (),
    elide_totals: Sequence[str] = (),
    total: str = "Total",
) -> Column:
    """Header of one pivot cell: main parts bare, then ``Name:member`` per subgroup.

    Parts are joined with ' ~ ' in the given order and null members are skipped.
    A subgroup whose name is in ``elide_totals`` is left out when its member equals
    ``total``.  The result is trimmed of surrounding spaces.
    """
    parts = [_col(m) for m in main]
    for name, member in subgroups:
        member = _col(member)
        part = F.concat(F.lit(f"{name}:"), member)
        if name in elide_totals:
            part = F.when(member != F.lit(total), part)
        parts.append(part)
    return F.trim(F.concat_ws(" ~ ", *parts))


# Accented Latin letters and the plain letters they reduce to when column names are
# made from labels (same position in both strings).
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"


def strip_accents(c) -> Column:
    return F.translate(_col(c), ACCENTED, UNACCENTED)


def column_name(c, symbols: Mapping[str, str] | None = None) -> Column:
    """Safe column name for a label: accents dropped, symbols spelled out, every run of
    other non-alphanumeric characters turned into '_', no '_' at either end.

    With the default symbols '>99' becomes 'over_99' and '<18' becomes 'under_18'.
    """
    s = strip_accents(c)
    for symbol, word in (symbols if symbols is not None else {">": "over_", "<": "under_"}).items():
        s = F.replace(s, F.lit(symbol), F.lit(word))
    s = F.regexp_replace(s, r"[^A-Za-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")
