"""Runnable jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed Parquet
tables (``crm_projects``, ``crm_project_lots``, ``project_expansions``,
``crm_pages``, ``option_feeds``, ``zoning_amendments``, ``parcel_releases``,
``release_years``) and returns a DataFrame. Jobs whose results later runs replace or read
keep them in a ``store``, by default a folder for these tables inside the session's shared
folder (``spark.checkpoint.dir``). Others write to a fresh folder there. Either way they
return what they stored, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.functions.text import integer_text, parse_integer, strip_decimal_suffix
from zoneweave.operators.current_table import CurrentTable
from zoneweave.operators.lot_drift import dated_changes, lot_applications, trace_lots
from zoneweave.operators.milestones import current_milestones
from zoneweave.operators.milestones import milestone_durations as durations_by_milestone
from zoneweave.operators.options import flatten_option_sets, option_coverage_gaps, recode_options
from zoneweave.operators.parcels import (
    legacy_parcel_keys,
    union_keyed_releases,
    union_legacy_releases,
    unparsable_shapes,
    unified_parcels,
    usable_releases,
)
from zoneweave.operators.quality import Check, check_unique_combination, run_checks
from zoneweave.operators.record_history import field_changes
from zoneweave.operators.records import current_records, number_rows, order_output, sample_rows
from zoneweave.operators.references import (
    audit_references,
    build_id_dictionary,
    current_reference_values,
    flatten_expansions,
    resolution_stats,
    resolve_long,
    resolve_references,
)
from zoneweave.operators.schema import apply_declared_schema
from zoneweave.operators.staging import (
    mask_milestones,
    parse_project_dates,
    public_projects,
    stage_project_lots,
    stage_projects,
)
from zoneweave.plans import map_reports
from zoneweave.plans.action_reviews import action_review_records as reviews_by_action
from zoneweave.plans.map_refresh import refresh_project_map
from zoneweave.plans import project_map as pm
from zoneweave.plans.open_data import (
    build_lot_export,
    build_project_export,
    export_tiers,
    project_reference_problems,
    recoded_projects,
)
from zoneweave.session import configure, materialize, run_dir
from zoneweave.sources.csv import export_csv, read_csv_strings, read_csv_typed
from zoneweave.sources.generations import current_generation, files_size, files_state, make_current, new_generation
from zoneweave.sources.generations import store_dir
from zoneweave.sources.entity_archive import EntityArchive, schema_history
from zoneweave.sources.pages import audit_pages, column_names, entity_fields, entity_table
from zoneweave.sources.pages import loaded_pages, newest_loads, page_record_maps, read_entity_pages, write_page_files
from zoneweave.sources.parcel_shapes import stored_parcel_shapes
from zoneweave.sources.snapshots import LATEST, default_version, publish_latest, read_snapshot, version_changes
from zoneweave.sources.snapshots import write_snapshot
from zoneweave.sources.tables import read_table
from zoneweave.sources.warehouse import detect_types, with_types
from zoneweave.streaming.page_landing import land_page_stream, landed_fields
from zoneweave.specs import (
    ENTITY_FIELD_TYPES,
    LOT_OPTION_COLUMNS,
    MAP_RAW_COLUMNS,
    MILESTONE_FIELDS,
    PASSTHROUGH_ENTITIES,
    PROJECT_COLUMNS,
    PROJECT_DATE_COLUMNS,
    PROJECT_LOT_DECLARED_FIELDS,
    PROJECT_OPTION_COLUMNS,
    PUBLIC_PROJECT_COLUMNS,
    PUBLIC_VISIBILITY,
    RAW_PROJECT_COLUMNS,
)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


def _current(spark, root):
    return current_records(_t(spark, root, "crm_projects"))


def _staged(spark, root, columns: list[str]) -> DataFrame:
    """Staged current projects with only ``columns`` filled: the others, long free text
    among them, stay out of the newest-row aggregate."""
    raw = ["dcp_projectid", "versionnumber", *[name for name, out in PROJECT_COLUMNS if out in columns]]
    return stage_projects(current_records(_t(spark, root, "crm_projects").select(*dict.fromkeys(raw))))


def _labels(spark, root):
    return flatten_option_sets(_t(spark, root, "option_feeds"))


# ---------------------------------------------------------------- current records


def current_project_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The newest version of each project record, merged into the stored current table."""
    table = CurrentTable(f"{store or store_dir(spark, root)}/project-records", spark=spark)
    table.merge(_t(spark, root, "crm_projects").select(*RAW_PROJECT_COLUMNS))
    return table.read()


def duplicate_project_codes(spark: SparkSession, root: str) -> DataFrame:
    """Project codes held by several current records (they multiply lots in the export)."""
    raw = _t(spark, root, "crm_projects").select("dcp_projectid", "versionnumber", "dcp_name")
    return (
        current_records(raw)
        .groupBy("dcp_name")
        .agg(F.count_distinct("dcp_projectid").alias("project_count"))
        .where(F.col("project_count") > 1)
    )


def project_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each field that a later version of a project record changed, with the old and the new value."""
    raw = _t(spark, root, "crm_projects").select(*RAW_PROJECT_COLUMNS)
    return field_changes(raw, "dcp_projectid", "versionnumber", ["modifiedon"])


def trial_project_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` current records for trial runs.

    Records are ranked by a hash of their id and the seed, so the same n, seed and
    input give the same rows under any partitioning; each task keeps only its
    ``n`` best before the final merge.
    """
    return sample_rows(_current(spark, root).select(*RAW_PROJECT_COLUMNS), n, seed, "dcp_projectid")


# ---------------------------------------------------------------- options, dates, staging


def option_labels(spark: SparkSession, root: str) -> DataFrame:
    """One code-to-label dictionary per option field, from the two metadata feeds."""
    return _labels(spark, root)


def option_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fields to recode that no metadata feed defines an option set for."""
    return option_coverage_gaps(_t(spark, root, "option_feeds"), sorted(set(PROJECT_OPTION_COLUMNS.values())))


def staged_projects(spark: SparkSession, root: str) -> DataFrame:
    """The 42 exported project columns of current records, raw text kept."""
    return stage_projects(_current(spark, root))


def option_recoded_projects(spark: SparkSession, root: str) -> DataFrame:
    """Staged projects with the eleven option columns replaced by labels."""
    return recode_options(stage_projects(_current(spark, root)), _labels(spark, root), PROJECT_OPTION_COLUMNS)


def project_dates(spark: SparkSession, root: str) -> DataFrame:
    """The seven mixed-format project date columns parsed to dates."""
    staged = _staged(spark, root, PROJECT_DATE_COLUMNS)
    return parse_project_dates(staged).select("crm_project_id", *PROJECT_DATE_COLUMNS)


def _project_codes(spark, root, visible_only: bool = False) -> DataFrame:
    """Codes of current project records (only public ones when ``visible_only``), from a
    narrow projection so the free-text columns stay out of the newest-row aggregate."""
    raw = _t(spark, root, "crm_projects").select("dcp_projectid", "versionnumber", "dcp_name", "dcp_visibility")
    staged = stage_projects(current_records(raw))
    if visible_only:
        staged = recode_options(staged, _labels(spark, root), {"dcp_visibility": "dcp_visibility"})
        staged = staged.where(F.col("dcp_visibility") == PUBLIC_VISIBILITY)
    return staged.select("project_id")


def staged_project_lots(spark: SparkSession, root: str) -> DataFrame:
    """Raw lots matched to current projects by the 9-character code prefix, typed."""
    return stage_project_lots(_t(spark, root, "crm_project_lots"), _project_codes(spark, root))


def option_recoded_lots(spark: SparkSession, root: str) -> DataFrame:
    """Staged lots with both borough codes replaced by borough labels."""
    return recode_options(staged_project_lots(spark, root), _labels(spark, root), LOT_OPTION_COLUMNS)


def export_code_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The time-zone rule version code of raw lots, cut to its integer part."""
    code = strip_decimal_suffix("timezoneruleversionnumber")
    return _t(spark, root, "crm_project_lots").select(
        "dcp_projectbblid",
        code.alias("timezone_code"),
        parse_integer(code).alias("timezone_number"),
    )


def typed_entity_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw project lots typed by the declared project-lot schema."""
    return apply_declared_schema(_t(spark, root, "crm_project_lots"), PROJECT_LOT_DECLARED_FIELDS)


def lots_with_unknown_project(spark: SparkSession, root: str) -> DataFrame:
    """Raw lot rows pointing to a project record that was never landed."""
    lots = _t(spark, root, "crm_project_lots")
    ids = _t(spark, root, "crm_projects").select(F.col("dcp_projectid").alias("_dcp_project_value"))
    return (
        lots.where(F.col("_dcp_project_value").isNotNull())
        .join(ids, on="_dcp_project_value", how="left_anti")
        .select("dcp_projectbblid", "_dcp_project_value", "dcp_name")
    )


# ---------------------------------------------------------------- referenced ids


def _reference_inputs(spark, root):
    current = _current(spark, root)
    refs = flatten_expansions(_t(spark, root, "project_expansions"))
    values = current_reference_values(_t(spark, root, "crm_projects"))
    dictionary = build_id_dictionary(values, refs)
    return current, refs, values, dictionary


def expansion_references(spark: SparkSession, root: str) -> DataFrame:
    """The id and name each project's latest expansion document gives per reference field."""
    return flatten_expansions(_t(spark, root, "project_expansions"))


def reference_id_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One learned name per referenced id and field."""
    return _reference_inputs(spark, root)[3]


def reference_resolved_projects(spark: SparkSession, root: str) -> DataFrame:
    """Staged projects with the four reference ids replaced by names."""
    current, refs, values, dictionary = _reference_inputs(spark, root)
    return resolve_references(stage_projects(current), resolve_long(values, refs, dictionary))


def reference_resolution_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per reference field, how values were resolved."""
    current, refs, values, dictionary = _reference_inputs(spark, root)
    return resolution_stats(resolve_long(values, refs, dictionary))


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reference ids that cannot be trusted: unfetched, dangling or mismatched."""
    current, refs, values, _ = _reference_inputs(spark, root)
    return audit_references(values, refs, _t(spark, root, "project_expansions"))


def milestone_masked_projects(spark: SparkSession, root: str) -> DataFrame:
    """Current milestone and its date, hidden for the internal readiness milestone."""
    _, refs, values, dictionary = _reference_inputs(spark, root)
    staged = _staged(spark, root, ["current_milestone", "current_milestone_date"])
    staged = parse_project_dates(staged, ["current_milestone_date"])
    resolved = resolve_references(staged, resolve_long(values, refs, dictionary))
    return mask_milestones(resolved).select("crm_project_id", "current_milestone", "current_milestone_date")


# ---------------------------------------------------------------- open-data export


def _project_export(spark, root):
    return build_project_export(
        _t(spark, root, "crm_projects"), _t(spark, root, "option_feeds"), _t(spark, root, "project_expansions")
    )


def public_project_table(spark: SparkSession, root: str) -> DataFrame:
    """Projects marked for the general public, publishable columns only."""
    return _project_export(spark, root).visible


def project_open_data_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the project CSV tiers and return the full recoded table as written."""
    path = f"{store or store_dir(spark, root)}/project-export"
    out, state = new_generation(path), _project_files(spark, root)
    export = _project_export(spark, root)
    full = materialize(export.full, f"{out}/_full")
    export_tiers("dcp_projects", full, public_projects(full), out)
    materialize(project_reference_problems(export, _t(spark, root, "project_expansions")), f"{out}/_reference_problems")
    make_current(spark, path, out, made_from=state)
    return full


def _project_files(spark: SparkSession, root: str, *more: str) -> str:
    """The state of the tables that the project export reads, and of ``more``."""
    tables = ("crm_projects", "option_feeds", "project_expansions", *more)
    return files_state(spark, *(f"{root.rstrip('/')}/{name}.parquet" for name in tables))


def _exported_projects(spark: SparkSession, root: str, store: str | None) -> str:
    """The folder of the current project export, which is made first if its tables changed since."""
    path = f"{store or store_dir(spark, root)}/project-export"
    if current_generation(spark, path, _project_files(spark, root)) is None:
        project_open_data_export(spark, root, store)
    return current_generation(spark, path)


def project_lot_open_data_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the lot CSV tiers from the stored project export; return the full lot table."""
    path = f"{store or store_dir(spark, root)}/lot-export"
    out, state = new_generation(path), _project_files(spark, root, "crm_project_lots")
    projects = spark.read.parquet(f"{_exported_projects(spark, root, store)}/_full")
    full, visible = build_lot_export(_t(spark, root, "crm_project_lots"), projects, _labels(spark, root))
    full = materialize(full, f"{out}/_full")
    export_tiers("dcp_projectbbls", full, visible, out)
    make_current(spark, path, out, made_from=state)
    return full


def _exported_lots(spark: SparkSession, root: str, store: str | None) -> str:
    """The folder of the current lot export, which is made first if its tables changed since."""
    path = f"{store or store_dir(spark, root)}/lot-export"
    if current_generation(spark, path, _project_files(spark, root, "crm_project_lots")) is None:
        project_lot_open_data_export(spark, root, store)
    return current_generation(spark, path)


def public_project_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots of public projects only, matched by code prefix, typed (borough codes raw)."""
    return stage_project_lots(_t(spark, root, "crm_project_lots"), _project_codes(spark, root, visible_only=True))


def csv_tier_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the public project table as CSV and read it back with its column types."""
    out = run_dir(spark, "csv-round-trip")
    public = _project_export(spark, root).visible
    export_csv(public, f"{out}/dcp_projects_visible")
    return read_csv_typed(spark, f"{out}/dcp_projects_visible", public.schema)


def string_csv_archive_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the full project CSV of the stored export as all text, empty fields as NULL."""
    return read_csv_strings(spark, f"{_exported_projects(spark, root, store)}/dcp_projects")


def snapshot_publication(spark: SparkSession, root: str, version: str | None = None, store: str | None = None) -> DataFrame:
    """Archive the run's raw, internal and public tables as a dated version, the public
    tier also as ``latest``; one row per stored snapshot."""
    return _publish(spark, root, f"{store or store_dir(spark, root)}/snapshots", version or default_version())


def _publish(spark, root, out, version):
    export = _project_export(spark, root)
    full = materialize(export.full, f"{run_dir(spark, 'publication')}/projects")
    labels = _labels(spark, root)
    raw_lots = _t(spark, root, "crm_project_lots")
    lots_full, lots_visible = build_lot_export(raw_lots, full, labels)
    tiers = {
        ("dcp_projects", "crm"): export.current.select(*RAW_PROJECT_COLUMNS),
        ("dcp_projects", "internal"): full,
        ("dcp_projects", "visible"): public_projects(full),
        ("dcp_projectbbls", "crm"): raw_lots,
        ("dcp_projectbbls", "internal"): lots_full,
        ("dcp_projectbbls", "visible"): lots_visible,
    }
    rows = []
    for (dataset, tier), df in tiers.items():
        if tier == "visible":
            publish_latest(df, out, dataset, version, tier)
            versions = [version, LATEST]
        else:
            write_snapshot(df, out, dataset, version, tier)
            versions = [version]
        for v in versions:
            n = read_snapshot(spark, out, dataset, v, tier, df.schema).count()
            rows.append((dataset, tier, v, n))
    return spark.createDataFrame(rows, "dataset string, tier string, version string, row_count bigint")


def pinned_snapshot_read(spark: SparkSession, root: str, version: str = "05d", store: str | None = None) -> DataFrame:
    """The public projects as stored under ``version``; the version is published first if it never was."""
    out = f"{store or store_dir(spark, root)}/snapshots"
    if current_generation(spark, f"{out}/dcp_projects/visible/version={version}") is None:
        _publish(spark, root, out, version)
    return read_snapshot(spark, out, "dcp_projects", version, "visible", _project_export(spark, root).visible.schema)


def public_release_changes(spark: SparkSession, root: str, cutoff: str = "2020-01-01",
                           store: str | None = None) -> DataFrame:
    """Rows of the public project table that were added or removed since ``cutoff``.

    The earlier version is built from the records last modified before it. Both versions
    are stored as snapshots and compared as read back.
    """
    out = f"{store or store_dir(spark, root)}/release-changes"
    raw = _t(spark, root, "crm_projects")
    feeds, expansions = _t(spark, root, "option_feeds"), _t(spark, root, "project_expansions")
    stored = []
    for version, records in [(f"before-{cutoff}", raw.where(F.col("modifiedon") < cutoff)), (LATEST, raw)]:
        visible = build_project_export(records, feeds, expansions).visible
        write_snapshot(visible, out, "dcp_projects", version, "visible")
        stored.append(read_snapshot(spark, out, "dcp_projects", version, "visible", visible.schema))
    return version_changes(*[table.select(*PUBLIC_PROJECT_COLUMNS) for table in stored])


def release_archive_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the public projects as they stood at the end of each past year, all years at once.

    A year's version is built from the records last modified in it or before. Returns one row
    per stored version, ``latest`` included, with its rows and distinct project codes as read back.
    """
    out = f"{store or store_dir(spark, root)}/yearly-archive"
    raw = _t(spark, root, "crm_projects")
    feeds, expansions = _t(spark, root, "option_feeds"), _t(spark, root, "project_expansions")
    year = F.substring("modifiedon", 1, 4)
    years = sorted(row.year for row in raw.select(year.alias("year")).distinct().collect())
    if not years:
        return spark.createDataFrame([], "version string, row_count bigint, code_count bigint")

    def publish(version: str) -> None:
        visible = build_project_export(raw.where(year <= version), feeds, expansions).visible
        publish_latest(visible, out, "dcp_projects", version)

    # Later years hold more records: they start first, and a few at a time keep the cluster busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(publish, reversed(years)))
    columns = spark.read.parquet(current_generation(spark, f"{out}/dcp_projects/visible/version={LATEST}")).schema
    counts = [
        read_snapshot(spark, out, "dcp_projects", version, "visible", columns).agg(
            F.lit(version).alias("version"), F.count("*").alias("row_count"), F.count_distinct("project_id").alias("code_count")
        )
        for version in [*years, LATEST]
    ]
    return reduce(DataFrame.union, counts)


def warehouse_archive_load(spark: SparkSession, root: str, version: str | None = None,
                           store: str | None = None) -> DataFrame:
    """Load the exported CSV files as typed tables of one version; one row per column with its type."""
    out = f"{store or store_dir(spark, root)}/warehouse"
    folders = {
        "dcp_projects": _exported_projects(spark, root, store),
        "dcp_projectbbls": _exported_lots(spark, root, store),
    }
    rows = []
    for dataset, folder in folders.items():
        for tier in ("internal", "visible"):
            texts = read_csv_strings(spark, f"{folder}/{dataset}_{tier}")
            types = detect_types(texts)
            write_snapshot(with_types(texts, types), out, dataset, version or default_version(), tier)
            rows += [(dataset, tier, *column) for column in types]
    return spark.createDataFrame(
        rows, "dataset string, tier string, column_name string, data_type string, value_count bigint"
    )


# ---------------------------------------------------------------- pages


def page_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page with its chain status."""
    return audit_pages(_t(spark, root, "crm_pages"))


def crm_extract_landing(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land loadable runs and record rejected runs and stale pages; returns one row per landed field.

    Each entity gets one raw all-text table. It holds the entity's latest loadable run, which
    replaces the earlier ones."""
    path = f"{store or store_dir(spark, root)}/landing"
    out = new_generation(path)
    pages = _t(spark, root, "crm_pages")
    audit = materialize(audit_pages(pages), f"{out}/_audit")
    audit.where(F.col("status") != "loaded").write.mode("errorifexists").parquet(f"{out}/_rejected")
    loaded = loaded_pages(pages, audit)
    maps = materialize(page_record_maps(loaded), f"{out}/_records")
    latest = maps.join(newest_loads(loaded), on=["entity", "extract_id"], how="left_semi")
    writes = [
        (lambda e=entity, f=fields: entity_table(latest, e, f).write.mode("errorifexists").parquet(f"{out}/{e}"))
        for entity, fields in entity_fields(latest).items()
    ]
    if writes:
        _concurrently(*writes)
    make_current(spark, path, out)
    return maps.select(
        "entity", "extract_id", "page_no", "position", F.explode("record").alias("field", "value")
    )


def passthrough_entity_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest load of the five pass-through entities, each as identical internal and full CSV."""
    out = run_dir(spark, "passthrough")
    pages = _t(spark, root, "crm_pages").where(F.col("entity").isin(PASSTHROUGH_ENTITIES))
    loaded = loaded_pages(pages)
    latest = page_record_maps(loaded).join(newest_loads(loaded), on=["entity", "extract_id"], how="left_semi")
    maps = materialize(latest, f"{out}/_records")
    all_fields = entity_fields(maps)
    counts = {r["entity"]: r["n"] for r in maps.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for entity in PASSTHROUGH_ENTITIES:
        fields = all_fields.get(entity, [])
        names = export_tiers(entity, entity_table(maps, entity, fields), None, out)
        rows += [(entity, name, counts.get(entity, 0), len(fields)) for name in names]
    return spark.createDataFrame(rows, "entity string, file_name string, row_count bigint, column_count int")


def entity_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed entity and field: loaded records, records carrying the field, and
    records where it holds a value. Shows fields that appear only on later pages or
    that an extract stopped filling."""
    maps = page_record_maps(loaded_pages(_t(spark, root, "crm_pages")))
    totals = maps.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    fields = (
        maps.select("entity", F.explode("record").alias("field", "value"))
        .groupBy("entity", "field")
        .agg(F.count(F.lit(1)).alias("present"), F.count("value").alias("filled"))
    )
    return fields.join(totals, on="entity").select("entity", "field", "records", "present", "filled")


def typed_entity_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store each entity's latest load with its fields in their declared types, the others as text.

    Returns one row per entity and field: its type, how many records hold a value, and how
    many of those values did not convert and are NULL in the typed table."""
    path = f"{store or store_dir(spark, root)}/typed-entities"
    out = new_generation(path)
    loaded = loaded_pages(_t(spark, root, "crm_pages"))
    latest = page_record_maps(loaded).join(newest_loads(loaded), on=["entity", "extract_id"], how="left_semi")
    maps = materialize(latest, f"{out}/_records")

    rows = []
    for entity, fields in sorted(entity_fields(maps).items()):
        texts, names = entity_table(maps, entity, fields), column_names(fields)
        declared = [(names[name], kind) for name, kind in ENTITY_FIELD_TYPES.get(entity, []) if name in fields]
        typed = materialize(apply_declared_schema(texts, declared, keep_undeclared=True), f"{out}/{entity}")
        given, converted = (
            df.agg(*[F.count(f"`{name}`").alias(name) for name in names.values()]).first() for df in (texts, typed)
        )
        rows += [
            (entity, field, typed.schema[name].dataType.simpleString(), given[name], given[name] - converted[name])
            for field, name in names.items()
        ]
    make_current(spark, path, out)
    return spark.createDataFrame(
        rows, "entity string, field string, data_type string, value_count bigint, unconverted_count bigint"
    )


def entity_schema_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add newly landed pages to the archive of all records; one row per new column or wider type."""
    archive = EntityArchive(spark, f"{store or store_dir(spark, root)}/entity-archive")
    archive.add(page_record_maps(archive.missing(loaded_pages(_t(spark, root, "crm_pages"))), "landed_at"))
    return schema_history(archive.facts())


def milestone_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per kind of review milestone: how many finished, in how many days, and how many too late."""
    pages = _t(spark, root, "crm_pages").where(F.col("entity") == "dcp_projectmilestones")
    fields = [F.col("record").getItem(name).alias(name) for name, _ in MILESTONE_FIELDS]
    records = page_record_maps(loaded_pages(pages)).select("extract_id", "page_no", "position", *fields)
    typed = apply_declared_schema(records, MILESTONE_FIELDS + [("extract_id", "STRING"), ("page_no", "INTEGER"),
                                                               ("position", "INTEGER")])
    return durations_by_milestone(current_milestones(typed))


def action_review_records(spark: SparkSession, root: str) -> DataFrame:
    """One review record per project action, from the entities' page files."""
    files = f"{run_dir(spark, 'page-files')}/pages"
    write_page_files(_t(spark, root, "crm_pages"), files)
    records = page_record_maps(loaded_pages(read_entity_pages(spark, files)), "landed_at")
    lots = _t(spark, root, "crm_project_lots").where(F.col("dcp_name").isNotNull() & F.col("dcp_bblnumber").isNotNull())
    return reviews_by_action(
        records,
        current_records(_t(spark, root, "crm_projects").select("dcp_projectid", "versionnumber", "dcp_name")),
        lots.select(F.col("dcp_projectbblid").alias("lot_id"), integer_text("dcp_bblnumber").alias("project_bbl")),
    )


def streaming_page_landing(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land the pages that arrived since the last run as a stream; returns every record field emitted so far."""
    out = f"{store or store_dir(spark, root)}/landed-pages"
    _t(spark, root, "crm_pages")
    # The pattern matches this name only, be it one file or a folder of them.
    query = land_page_stream(spark, f"{root.rstrip('/')}/crm_pages.parque[t]", out)
    query.awaitTermination()
    return landed_fields(spark, out)


# ---------------------------------------------------------------- parcels


def _seed(spark, root):
    return _t(spark, root, "release_years")


def usable_release_list(spark: SparkSession, root: str) -> DataFrame:
    """Parcel releases that carry geometry."""
    return usable_releases(_seed(spark, root))


def keyed_release_union(spark: SparkSession, root: str) -> DataFrame:
    return union_keyed_releases(_t(spark, root, "parcel_releases"), _seed(spark, root))


def legacy_release_union(spark: SparkSession, root: str) -> DataFrame:
    return union_legacy_releases(_t(spark, root, "parcel_releases"), _seed(spark, root))


def legacy_parcel_key_table(spark: SparkSession, root: str) -> DataFrame:
    return legacy_parcel_keys(legacy_release_union(spark, root)).select(
        "pluto_version", "borocode", "block", "lot", "bbl"
    )


def unified_parcel_table(spark: SparkSession, root: str) -> DataFrame:
    return unified_parcels(_t(spark, root, "parcel_releases"), _seed(spark, root))


def stored_parcels(spark: SparkSession, root: str) -> DataFrame:
    """The rows of usable parcel releases with their outlines as shapes and areas, from the store."""
    files = [f"{root.rstrip('/')}/{name}.parquet" for name in ("parcel_releases", "release_years")]
    path = f"{store_dir(spark, root)}/parcel-shapes"
    return stored_parcel_shapes(spark, unified_parcel_table(spark, root), path, files_state(spark, *files), files_size(spark, files[0]))


def unparsable_parcel_shapes(spark: SparkSession, root: str) -> DataFrame:
    return unparsable_shapes(unified_parcel_table(spark, root))


def parcel_area_table(spark: SparkSession, root: str) -> DataFrame:
    """Area in square metres of every readable parcel outline, repeats kept."""
    return stored_parcels(spark, root).where(F.col("area").isNotNull()).select("pluto_version", "bbl", "area")


def release_lot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel release: distinct lot keys that projects referred in its year use, and
    how many of them the release has an outline for. Tells which releases fail the
    lots that depend on them."""
    links = project_lot_link_table(spark, root)
    lots = (
        pm.attach_release(links, _seed(spark, root))
        .where(F.col("pluto_version").isNotNull() & F.col("project_bbl").isNotNull())
        .select("pluto_version", F.col("project_bbl").alias("bbl"))
        .distinct()
    )
    outlined = (
        unified_parcel_table(spark, root)
        .where(F.col("wkt").isNotNull())
        .select("pluto_version", "bbl")
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    return (
        lots.join(outlined, on=["pluto_version", "bbl"], how="left")
        .groupBy("pluto_version")
        .agg(F.count(F.lit(1)).alias("lots_used"), F.count("_found").alias("lots_found"))
        .withColumn("lots_missing", F.col("lots_used") - F.col("lots_found"))
    )


def duplicate_parcel_keys(spark: SparkSession, root: str) -> DataFrame:
    """(release, lot key) pairs on more than one parcel row."""
    return check_unique_combination(unified_parcel_table(spark, root), ["pluto_version", "bbl"])


# ---------------------------------------------------------------- project map


def _map_projects(spark, root, before: str | None = None):
    # Only the columns the map reads enter the newest-row aggregate (pruning cannot
    # reach through it), which keeps the long free-text columns out of its shuffle.
    raw = _modified(_t(spark, root, "crm_projects"), before).select(*MAP_RAW_COLUMNS)
    return pm.map_projects(recoded_projects(current_records(raw), _labels(spark, root)))


def _modified(records: DataFrame, before: str | None) -> DataFrame:
    """The records last modified before a date; all without one."""
    return records if before is None else records.where(F.col("modifiedon") < before)


def map_project_table(spark: SparkSession, root: str) -> DataFrame:
    """Every current project, public or not, staged for the map."""
    return _map_projects(spark, root)


def iso_year_boundary_projects(spark: SparkSession, root: str) -> DataFrame:
    return pm.iso_year_boundary(_map_projects(spark, root))


def distinct_project_lot_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pm.distinct_project_lots(_t(spark, root, "crm_project_lots"))


def lot_pairs_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct map lot pairs lacking a project id or lot key."""
    lots = pm.distinct_project_lots(_t(spark, root, "crm_project_lots"))
    return lots.where(F.col("project_id").isNull() | F.col("project_bbl").isNull())


def project_lot_link_table(spark: SparkSession, root: str) -> DataFrame:
    return pm.project_lot_links(_map_projects(spark, root), distinct_project_lot_pairs(spark, root))


def project_lot_release_table(spark: SparkSession, root: str) -> DataFrame:
    links = project_lot_link_table(spark, root)
    return pm.attach_release(links, _seed(spark, root)).select(
        "project_id", "project_bbl", "project_certified_referred_year", "pluto_version"
    )


def _lot_geometries(spark, root):
    links = project_lot_link_table(spark, root)
    releases = pm.attach_release(links, _seed(spark, root))
    return pm.attach_lot_geometry(releases, stored_parcels(spark, root))


def project_lot_geometry_table(spark: SparkSession, root: str) -> DataFrame:
    return _lot_geometries(spark, root).select("project_id", "project_bbl", "pluto_version", "lot_area")


def lots_without_parcel_geometry(spark: SparkSession, root: str) -> DataFrame:
    g = _lot_geometries(spark, root)
    return g.where(
        F.col("project_bbl").isNotNull() & F.col("pluto_version").isNotNull() & F.col("lot_area").isNull()
    ).select("project_id", "project_bbl", "pluto_version")


def project_lot_rollup_table(spark: SparkSession, root: str) -> DataFrame:
    return pm.rollup_project_lots(_lot_geometries(spark, root)).select(
        "project_id", "pluto_version", "project_bbls", "bbl_areas_sum", "lots_union_area"
    )


def project_ulurp_number_table(spark: SparkSession, root: str) -> DataFrame:
    return pm.explode_ulurp_numbers(_map_projects(spark, root))


def merged_amendment_table(spark: SparkSession, root: str) -> DataFrame:
    return pm.merge_amendments(_t(spark, root, "zoning_amendments")).drop("shape")


def repaired_amendment_table(spark: SparkSession, root: str) -> DataFrame:
    return pm.repaired_amendments(_t(spark, root, "zoning_amendments"))


def project_amendment_match_table(spark: SparkSession, root: str) -> DataFrame:
    ulurps = pm.explode_ulurp_numbers(_map_projects(spark, root))
    ulurps = materialize(ulurps, f"{run_dir(spark, 'amendment-matches')}/numbers")
    merged = pm.merge_amendments(pm.listed_amendments(_t(spark, root, "zoning_amendments"), ulurps))
    return pm.project_amendments(ulurps, merged).drop("shape")


def _concurrently(*tasks):
    """Run independent Spark jobs from threads so they share the cluster."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _stored_map(spark, root, out) -> tuple[pm.ProjectMap, DataFrame]:
    """Build the map with its shared inputs stored once: the stored copies feed both
    the mart and the data checks, and a lost executor recomputes from them."""
    projects, lots, merged = _concurrently(
        lambda: materialize(_map_projects(spark, root), f"{out}/map_projects"),
        lambda: materialize(
            pm.distinct_project_lots(_t(spark, root, "crm_project_lots")), f"{out}/distinct_project_lots"
        ),
        lambda: materialize(pm.merge_amendments(_t(spark, root, "zoning_amendments")), f"{out}/merged_amendments"),
    )
    built = pm.assemble_project_map(projects, lots, merged, stored_parcels(spark, root), _seed(spark, root))
    mart = materialize(built.mart, f"{out}/mart")
    return built, mart


def project_map_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the 29-column mart, write its two summaries and run the checks."""
    out = run_dir(spark, "project-map")
    built, mart = _stored_map(spark, root, out)
    _concurrently(
        lambda: pm.geometry_source_summary(mart).write.mode("errorifexists").parquet(f"{out}/summary_geometry_sources"),
        lambda: pm.lot_coverage_summary(mart).write.mode("errorifexists").parquet(f"{out}/summary_lot_coverage"),
        lambda: _quality(spark, root, built, mart, out),
    )
    return mart


def project_map_refresh(spark: SparkSession, root: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Store the map as of ``cutoff``, then bring it up to date; tells what happened to each project."""
    path = f"{run_dir(spark, 'map-refresh')}/map"
    shared = ("zoning_amendments", "parcel_releases", "release_years")
    state = files_state(spark, *(f"{root.rstrip('/')}/{name}.parquet" for name in shared))
    merged = materialize(pm.merge_amendments(_t(spark, root, "zoning_amendments")), f"{path}-amendments")
    for before in (cutoff, None):
        outcomes = refresh_project_map(
            spark, path,
            materialize(_map_projects(spark, root, before), f"{path}-projects-{before}"),
            materialize(pm.distinct_project_lots(_modified(_t(spark, root, "crm_project_lots"), before)), f"{path}-lots-{before}"),
            merged, stored_parcels(spark, root), _seed(spark, root), state,
        )
    return outcomes


def _map_outline(spark, root) -> DataFrame:
    """The mart's rows as far as the reports below count them, without dissolving any shape."""
    return map_reports.mart_outline(
        _map_projects(spark, root),
        distinct_project_lot_pairs(spark, root),
        _t(spark, root, "zoning_amendments"),
        stored_parcels(spark, root),
        _seed(spark, root),
    )


def geometry_source_summary(spark: SparkSession, root: str) -> DataFrame:
    return pm.geometry_source_summary(_map_outline(spark, root))


def lot_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return pm.lot_coverage_summary(_map_outline(spark, root))


def amendment_only_projects(spark: SparkSession, root: str) -> DataFrame:
    return pm.amendment_only_projects(_map_outline(spark, root))


def repeated_mart_projects(spark: SparkSession, root: str) -> DataFrame:
    return pm.repeated_projects(_map_outline(spark, root))


def environmental_review_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots of completed projects under environmental review, with block count and rezoned area."""
    reviewed = map_reports.reviewed_projects(_map_projects(spark, root))
    reviewed = materialize(reviewed, f"{run_dir(spark, 'environmental-review')}/projects")
    amendments = pm.listed_amendments(_t(spark, root, "zoning_amendments"), pm.explode_ulurp_numbers(reviewed))
    return map_reports.environmental_review_lots(
        reviewed, distinct_project_lot_pairs(spark, root), pm.merge_amendments(amendments)
    )


def project_lot_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every move of a project's lots to other lot keys in the releases after its own."""
    lots = pm.attach_release(project_lot_link_table(spark, root), _seed(spark, root)).where(
        F.col("project_bbl").isNotNull() & F.col("pluto_version").isNotNull()
    )
    return trace_lots(
        lots.select("project_id", "project_bbl", "pluto_version", F.col("project_certified_referred_year").alias("year")),
        dated_changes(_t(spark, root, "lot_key_changes"), _seed(spark, root)),
        run_dir(spark, "lot-drift"),
    )


def lot_application_history(spark: SparkSession, root: str) -> DataFrame:
    """Every project that ever concerned a tax lot, under the lot's present key."""
    out = run_dir(spark, "lot-applications")
    described = ["dcp_name", "project_name", "project_certified_referred_date"]
    projects = materialize(
        _map_projects(spark, root).select("project_id", *described, "project_certified_referred_year"), f"{out}/projects"
    )
    lots = pm.attach_release(pm.project_lot_links(projects, distinct_project_lot_pairs(spark, root)), _seed(spark, root))
    history = lot_applications(
        lots.where(F.col("project_bbl").isNotNull()).select(
            "project_id", "project_bbl", "pluto_version", F.col("project_certified_referred_year").alias("year")
        ),
        dated_changes(_t(spark, root, "lot_key_changes"), _seed(spark, root)),
        out,
    )
    return history.join(projects, on="project_id").select("bbl", "project_id", *described, "original_bbls")


def ordered_map_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart and its four review tables as CSV, the review tables in order.

    Returns one row per written review row with its place in the table.
    """
    out = run_dir(spark, "map-export")
    built, mart = _stored_map(spark, root, out)
    export_csv(mart, f"{out}/csv/project_map")
    by_lot = [("project_id", True), ("project_bbl", False)]
    tables = {
        "project_lot_links": (built.links, by_lot),
        "project_lot_geometries": (built.lot_geometries.drop("shape"), by_lot),
        "project_amendment_matches": (built.matches.drop("shape"), [("project_id", True), ("ulurp_number", False)]),
        "lot_coverage_summary": (pm.lot_coverage_summary(mart), [("project_certified_referred_year", False)]),
    }

    def write(name: str) -> DataFrame:
        table, order = tables[name]
        rows = number_rows(order_output(table, order), f"{out}/ordered/{name}")
        export_csv(rows.orderBy("position").drop("position"), f"{out}/csv/{name}")
        project = F.col("project_id") if "project_id" in table.columns else F.lit(None)
        return rows.select(
            F.lit(name).alias("table_name"), "position", project.cast("string").alias("project_id"),
            F.col(order[-1][0]).cast("string").alias("item"),
        )

    written = _concurrently(*[lambda name=name: write(name) for name in tables])
    return reduce(DataFrame.unionByName, written)


MAP_CHECKS = [
    Check("not_null", "map_projects", ("project_id",)),
    Check("not_null", "distinct_project_lots", ("project_id",)),
    Check("not_null", "distinct_project_lots", ("project_bbl",)),
    Check("not_null", "merged_amendments", ("ulurp_number",)),
    Check("not_null", "project_map_build", ("project_id",)),
    Check("not_null", "release_years", ("year",)),
    Check("not_null", "release_years", ("primary_pluto_version",)),
    Check("not_null", "release_years", ("has_bbl",)),
    Check("not_null", "release_years", ("has_wkt_geometry",)),
    Check("unique", "map_projects", ("project_id",)),
    Check("unique", "merged_amendments", ("ulurp_number",)),
    Check("unique", "project_map_build", ("project_id",)),
    Check("unique", "release_years", ("year",)),
    Check("unique", "release_years", ("primary_pluto_version",)),
    Check("unique_combination", "map_projects", ("project_id", "project_certified_referred_date")),
    Check("unique_combination", "distinct_project_lots", ("project_id", "project_bbl")),
    Check("unique_combination", "unified_parcels", ("pluto_version", "bbl")),
]


def _quality(spark, root, built: pm.ProjectMap, mart: DataFrame, out: str) -> DataFrame:
    tables = {
        "map_projects": built.projects,
        "distinct_project_lots": built.lots,
        "merged_amendments": built.merged_amendments.drop("shape"),
        "project_map_build": mart,
        "release_years": _seed(spark, root),
        "unified_parcels": unified_parcel_table(spark, root),
    }
    return run_checks(spark, tables, MAP_CHECKS, f"{out}/check_failures")


def map_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the seventeen map checks, storing each check's failing rows; one count per check."""
    out = run_dir(spark, "map-checks")
    built, mart = _stored_map(spark, root, out)
    return _quality(spark, root, built, mart, out)
