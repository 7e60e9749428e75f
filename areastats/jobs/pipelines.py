"""Dataset pipelines as runnable jobs: raw export tables in, analysis-ready tables out.

The atlas, the census and the price indices are built once per input and stored as
Parquet; later runs read the stored copy (see ``sources.store``).  The area tables
are laid out by province, so reads for some provinces skip the others' files.  The
store lives under the session's storage root and is keyed by the input location and
the library version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats import __version__
from areastats.functions.parsing import zero_pad
from areastats.operators.combine import enrich
from areastats.plans.atlas import NET_INCOME_PER_PERSON, atlas_cells, income_atlas_table
from areastats.plans.census import census_cells, population_census_table
from areastats.plans.prices import consumer_price_index_table, house_price_index_table, rental_price_index_table
from areastats.plans.register import municipal_population_table
from areastats.plans.wide import release_headers
from areastats.sources.json_records import read_json_records
from areastats.sources.lookups import region_dimension as region_lookup
from areastats.sources.store import dataset_path, materialize
from areastats.sources.tables import read_table, table_path

# Positional names of the eight fields of the city's census-section directory.
SECTION_DIRECTORY_NAMES = (
    "District_code",
    "Section_code",
    "District_name",
    "Geometry_ETRS89",
    "Geometry_WGS84",
    "Neighborhood_name",
    "AEB_code",
    "Neighborhood_code",
)
BIG_CITY = "08990"


# Layout of the stored area tables: folders by province, rows ordered by area within.
BY_PROVINCE = ("Province_code",)
AREA_ORDER = ("Municipality_code", "District_code", "Section_code", "Year")


def stored(spark: SparkSession, name: str, data_dir: str, tables, build, partition_by=(), cluster_by=()) -> DataFrame:
    """Materialise ``build()`` under a path keyed by its input tables and version."""
    inputs = [table_path(data_dir, t) for t in tables] + [f"version={__version__}"]
    return materialize(spark, dataset_path(spark, name, *inputs), build, partition_by, cluster_by)


def atlas_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """``income_atlas_table`` of the folder's release, with the options given.

    The release's headers are stored by the first job that needs them; later ones skip the
    pass over all rows that finds them.
    """
    rows, manifest = read_table(spark, data_dir, "atlas_rows"), read_table(spark, data_dir, "export_files")
    headers = stored(spark, "atlas_headers", data_dir, ["atlas_rows", "export_files"], lambda: release_headers(atlas_cells(rows, manifest)).coalesce(1))
    return income_atlas_table(rows, manifest, headers=headers, **options)


def census_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """``population_census_table`` of the folder's release, its headers stored like the atlas's."""
    rows, manifest = read_table(spark, data_dir, "census_rows"), read_table(spark, data_dir, "export_files")
    headers = stored(spark, "census_headers", data_dir, ["census_rows", "export_files"], lambda: release_headers(census_cells(rows, manifest)).coalesce(1))
    return population_census_table(rows, manifest, headers=headers, **options)


def income_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and demography indicators per municipality, district, section and year;
    stored and reused."""
    return stored(
        spark,
        "income_atlas",
        data_dir,
        ["atlas_rows", "export_files"],
        lambda: atlas_table(spark, data_dir),
        BY_PROVINCE,
        AREA_ORDER,
    )


def population_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census population by sex, age, nationality and birthplace; stored and reused."""
    return stored(
        spark,
        "population_census",
        data_dir,
        ["census_rows", "export_files"],
        lambda: census_table(spark, data_dir),
        BY_PROVINCE,
        AREA_ORDER,
    )


def rental_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """District rent index and municipality means; stored and reused."""
    return stored(
        spark,
        "rental_price_index",
        data_dir,
        ["rent_rows"],
        lambda: rental_price_index_table(read_table(spark, data_dir, "rent_rows")),
        BY_PROVINCE,
        ("Municipality_code", "District_code", "Year"),
    )


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental price index built on the first run and read from storage after."""
    return stored(
        spark,
        "rental_price_index_snapshot",
        data_dir,
        ["rent_rows"],
        lambda: rental_price_index_table(read_table(spark, data_dir, "rent_rows")),
    )


def house_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly house price index by market for every province; stored and reused."""
    return stored(
        spark,
        "house_price_index",
        data_dir,
        ["hpi_rows"],
        lambda: house_price_index_table(read_table(spark, data_dir, "hpi_rows")),
    )


def consumer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly national consumer price index per spending class; stored and reused."""
    return stored(
        spark,
        "consumer_price_index",
        data_dir,
        ["cpi_rows"],
        lambda: consumer_price_index_table(read_table(spark, data_dir, "cpi_rows")),
    )


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province and community lookup joined to the house price index."""
    return region_lookup(spark)


def municipal_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """City register population per neighbourhood with district totals appended."""
    return municipal_population_table(
        read_table(spark, data_dir, "catalog_responses"),
        read_table(spark, data_dir, "datastore_pages"),
        read_table(spark, data_dir, "register_dimensions"),
    )


def section_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city's census-section directory with its fields named by position."""
    return read_table(spark, data_dir, "section_directory").toDF(*SECTION_DIRECTORY_NAMES)


def padded_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The section directory with district and section codes written as the atlas writes them."""
    codes = {"District_code": zero_pad("District_code", 2), "Section_code": zero_pad("Section_code", 3)}
    return section_directory(spark, data_dir).withColumns(codes)


def section_neighborhoods(spark: SparkSession, data_dir: str, municipality: str = BIG_CITY) -> DataFrame:
    """The city's atlas sections with district name, neighbourhood and geometries."""
    atlas = atlas_table(spark, data_dir, municipality_codes=[municipality], columns=[NET_INCOME_PER_PERSON])
    sections = atlas.where(F.col("level") == F.lit("Sections"))
    sections = sections.select("Municipality_code", "District_code", "Section_code", "Year", NET_INCOME_PER_PERSON)
    directory = padded_directory(spark, data_dir).distinct()
    joined = enrich(sections, directory, ["District_code", "Section_code"])
    return joined.select(
        "Municipality_code",
        "District_code",
        "Section_code",
        "Year",
        NET_INCOME_PER_PERSON,
        "District_name",
        "Neighborhood_name",
        "Neighborhood_code",
        "AEB_code",
        "Geometry_ETRS89",
        "Geometry_WGS84",
    )


def read_section_directory_json(spark: SparkSession, path: str, fields) -> DataFrame:
    """The section directory from its JSON publication, fields named by position."""
    return read_json_records(spark, path, fields, SECTION_DIRECTORY_NAMES)
