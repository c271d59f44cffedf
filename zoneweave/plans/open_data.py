"""The open-data export: raw CRM records to recoded full tables and public subsets.

Order of the project steps: stage, recode options, parse dates, resolve referenced
ids, then mask the internal milestone (masking after resolution, since the rule
matches a milestone name, not its id). Lots are matched to the recoded projects by
the code prefix of the lot name, and inherit the visibility of their project.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zoneweave.operators.options import flatten_option_sets, recode_options
from zoneweave.operators.records import current_records
from zoneweave.operators.references import (
    audit_references,
    build_id_dictionary,
    current_reference_values,
    flatten_expansions,
    resolve_long,
    resolve_references,
)
from zoneweave.operators.staging import (
    mask_milestones,
    parse_project_dates,
    public_projects,
    stage_project_lots,
    stage_projects,
)
from zoneweave.sources.csv import export_csv
from zoneweave.specs import LOT_OPTION_COLUMNS, PROJECT_OPTION_COLUMNS


@dataclass
class ProjectExport:
    """Intermediate and final tables of the project export."""

    current: DataFrame
    labels: DataFrame
    staged: DataFrame
    recoded: DataFrame
    references: DataFrame
    resolved_long: DataFrame
    full: DataFrame

    @property
    def visible(self) -> DataFrame:
        return public_projects(self.full)


def recoded_projects(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Staged projects with option labels and parsed dates (ids not yet resolved)."""
    staged = stage_projects(current)
    return parse_project_dates(recode_options(staged, labels, PROJECT_OPTION_COLUMNS))


def build_project_export(raw_projects: DataFrame, option_feeds: DataFrame,
                         expansions: DataFrame, mask_after_resolution: bool = True) -> ProjectExport:
    """Raw project records to the full recoded table (42 columns, one row per record).

    ``mask_after_resolution=False`` masks while the milestone column still holds an
    id, which never matches the milestone name.
    """
    current = current_records(raw_projects)
    labels = flatten_option_sets(option_feeds)
    staged = stage_projects(current)
    recoded = parse_project_dates(recode_options(staged, labels, PROJECT_OPTION_COLUMNS))
    refs = flatten_expansions(expansions)
    values = current_reference_values(raw_projects)
    dictionary = build_id_dictionary(values, refs)
    long = resolve_long(values, refs, dictionary)
    if mask_after_resolution:
        full = mask_milestones(resolve_references(recoded, long))
    else:
        full = resolve_references(mask_milestones(recoded), long)
    return ProjectExport(current, labels, staged, recoded, refs, long, full)


def project_reference_problems(export: ProjectExport, expansions: DataFrame) -> DataFrame:
    """Reference values of the export that cannot be trusted (see ``audit_references``)."""
    values = export.resolved_long.select("crm_project_id", "field", "value")
    return audit_references(values, export.references, expansions)


def build_lot_export(raw_lots: DataFrame, full_projects: DataFrame,
                     labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Full and public lot tables, with borough codes replaced by labels."""
    full = recode_options(stage_project_lots(raw_lots, full_projects), labels, LOT_OPTION_COLUMNS)
    visible = recode_options(
        stage_project_lots(raw_lots, public_projects(full_projects)), labels, LOT_OPTION_COLUMNS
    )
    return full, visible


def export_tiers(entity: str, full: DataFrame, visible: DataFrame | None, root: str) -> list[str]:
    """Write ``<entity>_internal`` and the identical ``<entity>``, plus ``<entity>_visible``
    when a public subset exists. Returns the written file names."""
    full = full.persist()
    outputs = [(f"{entity}_internal", full), (entity, full)]
    if visible is not None:
        outputs.append((f"{entity}_visible", visible))
    # The files are independent writes; submitting them together lets them share the cluster.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda o: export_csv(o[1], f"{root.rstrip('/')}/{o[0]}"), outputs))
    full.unpersist()
    return [name for name, _ in outputs]
