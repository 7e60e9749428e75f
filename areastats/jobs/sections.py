"""Census sections: how densely people live there and which types of area they form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.geometry import polygon_area
from areastats.jobs.areas import FOREIGN, OVER_64, SECTION
from areastats.jobs.pipelines import BIG_CITY, atlas_table, census_table, padded_directory
from areastats.plans.atlas import NET_INCOME_PER_PERSON
from areastats.plans.census import POPULATION
from areastats.session import ensure_checkpoint_dir


def section_density(spark: SparkSession, data_dir: str, municipality: str = BIG_CITY) -> DataFrame:
    """Residents per square kilometre of the city's sections by year.

    A section without a readable boundary stays, without area and density.
    """
    table = census_table(spark, data_dir, columns=[POPULATION])
    people = table.where((F.col("level") == "Sections") & (F.col("Municipality_code") == municipality))
    square_metres = F.min(polygon_area("Geometry_ETRS89"))
    areas = padded_directory(spark, data_dir).groupBy("District_code", "Section_code").agg((square_metres / 1e6).alias("area_km2"))
    found = people.join(areas, ["District_code", "Section_code"], "left")
    return found.select(
        "District_code", "Section_code", "Year", F.col(POPULATION).alias("population"), "area_km2",
        F.try_divide(F.col(POPULATION).cast("double"), F.col("area_km2")).alias("density"),
    )


PROFILE = {"net_income_per_person": NET_INCOME_PER_PERSON, "pct_over_64": OVER_64, "pct_foreign": FOREIGN}
TYPES = 6
#: Sections that the first centres are drawn from; all sections then move them.
SEED_SECTIONS = 10_000
#: Centres are final once at most this share of sections lies nearer to another one.
UNSETTLED_SHARE = 0.001
#: Profiles closer than this are the same but for rounding.
SAME_PROFILE = 1e-9


def first_centres(profiles: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different profiles, far ones likelier than near ones, the same in every run."""
    draw = np.random.default_rng(0)
    centres = profiles[:1]
    nearest = np.linalg.norm(profiles - centres[0], axis=1)
    while len(centres) < count and nearest.max() > SAME_PROFILE:
        weight = np.where(nearest > SAME_PROFILE, nearest, 0.0) ** 2
        centres = np.vstack([centres, profiles[draw.choice(len(profiles), p=weight / weight.sum())]])
        nearest = np.minimum(nearest, np.linalg.norm(profiles - centres[-1], axis=1))
    return centres


def distance_to(centre, columns) -> Column:
    return F.sqrt(sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)), F.lit(0.0)))


def nearest_centre(centres, columns) -> Column:
    """``distance`` to the closest centre and its ``place`` in the list; the first one of a tie."""
    return F.least(*(F.struct(distance_to(c, columns).alias("distance"), F.lit(i).alias("place")) for i, c in enumerate(centres)))


def settled_types(rows: DataFrame, columns, centres: np.ndarray) -> tuple[list, list]:
    """Centres that rows are assigned by, and each type's mean profile and income.

    Every pass reads all rows and brings back one row per type.  A type that loses all its rows
    starts again at the row farthest from its centre.
    """
    while True:
        found = rows.withColumn("near", nearest_centre(centres, columns))
        means = found.groupBy("near.place").agg(
            F.avg("net_income_per_person").alias("income"), *(F.avg(c).alias(c) for c in columns),
            F.max(F.struct("near.distance", *columns)).alias("farthest"),
        ).collect()
        profiles = {r["place"]: [r[c] for c in columns] for r in means}
        if len(profiles) < len(centres):
            lost = next(i for i in range(len(centres)) if i not in profiles)
            far = max(r["farthest"] for r in means)
            centres = [[far[c] for c in columns] if i == lost else c for i, c in enumerate(centres)]
            continue
        moved = [profiles[i] for i in range(len(centres))]
        strays = found.select(F.avg((nearest_centre(moved, columns)["place"] != F.col("near.place")).cast("int"))).first()[0]
        if strays <= UNSETTLED_SHARE:
            return centres, [(r["income"], r["place"], profiles[r["place"]]) for r in means]
        centres = moved


def section_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections and years in six types of similar income, age and nationality, the poorest first.

    Values are compared within their year, so a type means the same in all years.  Sections that
    lack a value have no type.  ``distance`` tells how far a section is from its type's mean.
    """
    table = atlas_table(spark, data_dir, columns=list(PROFILE.values())).where(F.col("level") == "Sections")
    sections = table.groupBy(*SECTION).agg(*(F.min(column).alias(name) for name, column in PROFILE.items()))
    complete = F.lit(True)
    for name in PROFILE:
        complete = complete & F.col(name).isNotNull()
    usual = sections.where(complete).groupBy(F.col("Year").alias("_year")).agg(
        *(F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("spread")).alias(f"_{n}") for n in PROFILE)
    )
    columns = [f"z_{n}" for n in PROFILE]
    standard = {
        f"z_{n}": F.when(complete, F.coalesce(F.try_divide(F.col(n) - F.col(f"_{n}.mean"), F.col(f"_{n}.spread")), F.lit(0.0)))
        for n in PROFILE
    }
    scored = sections.join(usual, F.col("Year").eqNullSafe(F.col("_year")), "left").select(
        *SECTION, *PROFILE, *(value.alias(name) for name, value in standard.items())
    )
    ensure_checkpoint_dir(spark)
    scored = scored.checkpoint()
    typed = scored.where(complete)
    # Sections with the smallest hashes are the same ones however the rows are spread.
    order = [F.xxhash64(*SECTION), *SECTION]
    seeds = np.array([tuple(r) for r in typed.orderBy(*order).limit(SEED_SECTIONS).select(*columns).collect()])
    if not len(seeds):
        return scored.select(*SECTION, *PROFILE, F.lit(None).cast("int").alias("type"), F.lit(None).cast("double").alias("distance"))
    centres, means = settled_types(typed, columns, first_centres(seeds, TYPES))
    place, number, distance = nearest_centre(centres, columns)["place"], F.lit(None), F.lit(None)
    for i, (_, at, profile) in enumerate(sorted(means), start=1):
        number = F.when(F.col("place") == at, i).otherwise(number)
        distance = F.when(F.col("place") == at, distance_to(profile, columns)).otherwise(distance)
    assigned = scored.withColumn("place", F.when(complete, place))
    return assigned.select(*SECTION, *PROFILE, number.cast("int").alias("type"), distance.cast("double").alias("distance"))
