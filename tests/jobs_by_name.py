"""The jobs that have reference SQL, by the name of their SQL file."""

from zoneweave import jobs

JOBS = {
    "csv_tier_round_trip": jobs.csv_tier_round_trip,
    "distinct_project_lots": jobs.distinct_project_lot_pairs,
    "duplicate_project_codes": jobs.duplicate_project_codes,
    "expansion_references": jobs.expansion_references,
    "export_code_cleanup": jobs.export_code_cleanup,
    "iso_year_boundary_projects": jobs.iso_year_boundary_projects,
    "keyed_release_union": jobs.keyed_release_union,
    "legacy_parcel_keys": jobs.legacy_parcel_key_table,
    "legacy_release_union": jobs.legacy_release_union,
    "lots_with_unknown_project": jobs.lots_with_unknown_project,
    "map_projects": jobs.map_project_table,
    "milestone_masked_projects": jobs.milestone_masked_projects,
    "not_null_failures": jobs.lot_pairs_missing_keys,
    "option_coverage_gaps": jobs.option_coverage,
    "option_labels": jobs.option_labels,
    "option_recoded_lots": jobs.option_recoded_lots,
    "option_recoded_projects": jobs.option_recoded_projects,
    "page_chain_audit": jobs.page_chain_audit,
    "project_dates": jobs.project_dates,
    "project_lot_links": jobs.project_lot_link_table,
    "project_lot_releases": jobs.project_lot_release_table,
    "project_open_data_export": jobs.project_open_data_export,
    "project_record_upsert": jobs.current_project_records,
    "project_ulurp_numbers": jobs.project_ulurp_number_table,
    "public_projects": jobs.public_project_table,
    "reference_audit": jobs.reference_audit,
    "reference_id_dictionary": jobs.reference_id_dictionary,
    "reference_resolution_stats": jobs.reference_resolution_stats,
    "reference_resolved_projects": jobs.reference_resolved_projects,
    "staged_project_lots": jobs.staged_project_lots,
    "staged_projects": jobs.staged_projects,
    "unified_parcels": jobs.unified_parcel_table,
    "unique_combination_failures": jobs.duplicate_parcel_keys,
    "usable_releases": jobs.usable_release_list,
    "geometry_source_summary": jobs.geometry_source_summary,
    "lot_coverage_summary": jobs.lot_coverage_summary,
    "amendment_only_projects": jobs.amendment_only_projects,
    "unique_failures": jobs.repeated_mart_projects,
    "typed_entity_records": jobs.typed_entity_records,
    "public_project_lots": jobs.public_project_lots,
    "project_lot_open_data_export": jobs.project_lot_open_data_export,
    "string_csv_archive_load": jobs.string_csv_archive_load,
    "pinned_snapshot_read": jobs.pinned_snapshot_read,
    "lots_without_parcel_geometry": jobs.lots_without_parcel_geometry,
    "crm_extract_landing": jobs.crm_extract_landing,
    "passthrough_entity_export": jobs.passthrough_entity_export,
    "streaming_page_landing": jobs.streaming_page_landing,
    "map_quality_suite": jobs.map_quality_suite,
    "snapshot_publication": jobs.snapshot_publication,
    "entity_field_profile": jobs.entity_field_profile,
    "release_lot_coverage": jobs.release_lot_coverage,
    "project_lot_drift": jobs.project_lot_drift,
    "entity_schema_history": jobs.entity_schema_history,
    "lot_application_history": jobs.lot_application_history,
    "milestone_durations": jobs.milestone_durations,
    "public_release_changes": jobs.public_release_changes,
    "action_review_records": jobs.action_review_records,
    "project_field_changes": jobs.project_field_changes,
    "project_map_refresh": jobs.project_map_refresh,
    "release_archive_backfill": jobs.release_archive_backfill,
}
