"""Query name to library job, for tests that run jobs by name."""

from __future__ import annotations

from areastats.jobs import areas, exports, pipelines, portal, register, reports, sections
from areastats.streaming import jobs as streams

JOBS = {
    "filter_area_codes": exports.filter_area_codes,
    "project_columns": exports.project_columns,
    "rename_columns": exports.rename_columns,
    "rename_strict": exports.rename_strict_job,
    "rename_concat": portal.rename_concat,
    "split_levels": exports.split_levels,
    "drop_empty_columns": exports.drop_empty_columns,
    "catalog_by_title": portal.catalog_by_title,
    "merge_wide": exports.merge_wide_job,
    "fan_out_outer": exports.fan_out_outer,
    "income_atlas": pipelines.income_atlas,
    "population_census": pipelines.population_census,
    "house_price_index": pipelines.house_price_index,
    "rental_price_index": pipelines.rental_price_index,
    "consumer_price_index": pipelines.consumer_price_index,
    "municipal_population": pipelines.municipal_population,
    "section_neighborhoods": pipelines.section_neighborhoods,
    "catalog_resource_lookup": portal.catalog_resource_lookup,
    "export_quality_report": reports.export_quality_report,
    "enrich_natural": reports.enrich_natural,
    "decode_dimensions": portal.decode_dimensions,
    "dedupe_min": exports.dedupe_min_job,
    "pivot_single": exports.pivot_single,
    "pivot_composite": exports.pivot_composite_job,
    "rollup_sum": exports.rollup_sum,
    "rollup_mean": exports.rollup_mean,
    "append_aggregates": portal.append_aggregates,
    "ordinal_period": exports.ordinal_period,
    "translate_by_position": exports.translate_by_position,
    "sort_nulls_last": exports.sort_nulls_last,
    "first_resource": portal.first_resource_job,
    "union_by_name": exports.union_by_name_job,
    "union_aligned": exports.union_aligned_job,
    "parse_decimal": exports.parse_decimal_job,
    "parse_count": exports.parse_count_job,
    "is_numeric": exports.is_numeric_job,
    "split_code_label": exports.split_code_label,
    "finest_label": exports.finest_label_job,
    "parse_location": exports.parse_location,
    "recode_values": exports.recode_values,
    "normalize_age_band": exports.normalize_age_band_job,
    "parse_quarter": exports.parse_quarter_job,
    "parse_month": exports.parse_month_job,
    "composite_label": exports.composite_label_job,
    "elide_totals": exports.elide_totals,
    "zero_pad": portal.zero_pad,
    "to_integer": portal.to_integer,
    "local_to_utc": portal.local_to_utc,
    "transform_columns": portal.transform_columns,
    "materialize_once": pipelines.materialize_once,
    "catalog_flatten": portal.catalog_flatten,
    "datastore_records": portal.datastore_records,
    "region_dimension": pipelines.region_dimension,
    "filter_measure_kind": exports.filter_measure_kind,
    "atlas_upsert_stream": streams.atlas_upsert_stream,
    "register_snapshot_stream": streams.register_snapshot_stream,
    "income_quantiles_by_province": reports.income_quantiles_by_province,
    "distinct_sections_estimate": reports.distinct_sections_estimate,
    "duplicate_cell_audit": exports.duplicate_cell_audit,
    "census_hierarchy_check": reports.census_hierarchy_check,
    "income_rent_by_district": reports.income_rent_by_district,
    "real_rent_index": reports.real_rent_index,
    "house_price_cpi_quarterly": reports.house_price_cpi_quarterly,
    "section_income_population": reports.section_income_population,
    "population_change_by_section": reports.population_change_by_section,
    "cpi_annual_inflation": reports.cpi_annual_inflation,
    "rent_variation_check": reports.rent_variation_check,
    "district_income_ranking": reports.district_income_ranking,
    "house_price_variation_check": reports.house_price_variation_check,
    "register_age_bands": reports.register_age_bands,
    "merge_loss_audit": areas.merge_loss_audit,
    "area_indicator_panel": areas.area_indicator_panel,
    "neighborhood_profile": areas.neighborhood_profile,
    "dataset_release": areas.dataset_release,
    "census_age_structure": areas.census_age_structure,
    "residential_segregation": areas.residential_segregation,
    "income_inequality": areas.income_inequality,
    "area_directory": areas.area_directory,
    "register_census_comparison": register.register_census_comparison,
    "register_cohort_change": register.register_cohort_change,
    "section_density": sections.section_density,
    "section_typology": sections.section_typology,
    "spending_class_prices": reports.spending_class_prices,
}
