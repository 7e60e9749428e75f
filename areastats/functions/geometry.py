"""Measures of shapes written as well-known text, in Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT = rf"^({NUMBER}) ({NUMBER})\z"


def _point(text: Column) -> Column:
    """``x`` and ``y`` of a point; null for other text."""
    part = lambda i: F.regexp_extract(text, POINT, i).try_cast("double")
    return F.when(text.rlike(POINT), F.struct(part(1).alias("x"), part(2).alias("y")))


def _ring_area(text: Column) -> Column:
    """Area within a ring of comma-separated points; the last one joins up with the first.

    Points count from the first one, as products of large coordinates would lose digits.
    """
    points = F.transform(F.split(text, ","), _point)

    def doubled(ring: Column) -> Column:
        start = ring[0]
        following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        cross = F.zip_with(
            ring,
            following,
            lambda p, n: (p["x"] - start["x"]) * (n["y"] - start["y"]) - (n["x"] - start["x"]) * (p["y"] - start["y"]),
        )
        return F.aggregate(cross, F.lit(0.0), lambda total, c: total + c)

    # A one-element array names the parsed points, so that they are parsed once.
    return F.abs(F.transform(F.array(points), doubled)[0]) / 2


def polygon_area(c) -> Column:
    """Area of a POLYGON or MULTIPOLYGON in the square of its unit: outer rings less their holes.

    Case and spacing don't matter, nor do a ring's direction and starting point.  Text that is
    neither, or holds anything but pairs of numbers, gives null.
    """
    text = F.upper(F.trim(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\s+", " ")))
    text = F.regexp_replace(text, r" ?([(),]) ?", "$1")
    shapes = F.when(text.startswith("POLYGON("), F.concat(F.lit("("), F.substring(text, 8, 2147483647), F.lit(")")))
    shapes = shapes.when(text.startswith("MULTIPOLYGON("), F.substring(text, 13, 2147483647))
    whole = shapes.startswith("(((") & shapes.endswith(")))")
    inner = F.when(whole, F.substring(shapes, F.lit(4), F.length(shapes) - 6))

    def shape_area(shape: Column) -> Column:
        rings = F.transform(F.split(shape, r"\),\("), _ring_area)
        # The outer ring comes first: counted twice here and taken off once with the holes.
        return F.aggregate(rings, 2 * rings[0], lambda left, ring: left - ring)

    return F.aggregate(F.transform(F.split(inner, r"\)\),\(\("), shape_area), F.lit(0.0), lambda total, a: total + a)
