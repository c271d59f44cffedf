"""Referenced record ids (applicant, lead agency, milestones) resolved to names.

Each project's fetched expansion document names the records its id columns point
to. A value is resolved from the project's own document first, then from a
dictionary learned from every other project, else left as the raw id. All of it is
joins and aggregates over a narrow long table ``(crm_project_id, field, value)``;
the wide project table is joined once at the end.

Both sides of these joins grow with the projects, and an archive of many versions makes
the joins once per version. So they are merge joins: a broadcast would take the rows
through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.specs import REFERENCE_FIELDS

# Expansion sub-object, id field and name field for each reference field. The
# applicant may be a contact or an account; the contact wins when both are present.
EXPANSION_SOURCES = {
    "primary_applicant": [
        ("dcp_applicant_customer_contact", "contactid", "fullname"),
        ("dcp_applicant_customer_account", "accountid", "name"),
    ],
    "ceqr_leadagency": [("dcp_leadagencyforenvreview", "accountid", "name")],
    "current_milestone": [("dcp_CurrentMilestone", "dcp_projectmilestoneid", "dcp_name")],
    "current_envmilestone": [
        ("dcp_currentenvironmentmilestone", "dcp_projectmilestoneid", "dcp_name")
    ],
}


def latest_expansions(expansions: DataFrame) -> DataFrame:
    """One document per project: the one fetched last (copies at that time are identical)."""
    cols = [c for c in expansions.columns if c != "crm_project_id"]
    return (
        expansions.groupBy("crm_project_id")
        .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_doc"))
        .select("crm_project_id", "_doc.*")
    )


def flatten_expansions(expansions: DataFrame) -> DataFrame:
    """``(crm_project_id, field, ref_id, ref_name)`` for each field the document fills."""
    docs = latest_expansions(expansions)
    entries = []
    for field, sources in EXPANSION_SOURCES.items():
        pick = None
        for struct_name, id_field, name_field in reversed(sources):
            s = F.col(struct_name)
            value = F.struct(
                F.lit(field).alias("field"),
                s.getField(id_field).alias("ref_id"),
                s.getField(name_field).alias("ref_name"),
            )
            pick = F.when(s.isNotNull(), value) if pick is None else F.when(s.isNotNull(), value).otherwise(pick)
        entries.append(pick)
    return (
        docs.select("crm_project_id", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select("crm_project_id", "e.field", "e.ref_id", "e.ref_name")
    )


def reference_values(current: DataFrame) -> DataFrame:
    """``(crm_project_id, field, value)`` for the four reference columns of current records."""
    stack = ", ".join(f"'{field}', `{raw}`" for field, raw in REFERENCE_FIELDS.items())
    return current.select(
        F.col("dcp_projectid").alias("crm_project_id"),
        F.expr(f"stack({len(REFERENCE_FIELDS)}, {stack}) as (field, value)"),
    )


def current_reference_values(raw_projects: DataFrame) -> DataFrame:
    """``reference_values`` of the current records, computed from a narrow projection.

    Column pruning cannot reach through the newest-row aggregate, so taking the four
    reference columns before it keeps the wide free-text columns out of this branch's
    shuffle. Rows equal in id and version are copies, so the result is the same.
    """
    from zoneweave.operators.records import current_records

    narrow = raw_projects.select("dcp_projectid", "versionnumber", *REFERENCE_FIELDS.values())
    return reference_values(current_records(narrow))


def build_id_dictionary(values: DataFrame, refs: DataFrame) -> DataFrame:
    """One name per ``(field, id)``, learned from projects whose own document names it.

    The id is the project row's own value, not the document's id. When projects
    disagree, the name from the greatest project id in text order wins, so the result
    does not depend on row order. ``max_by`` is combined map-side, so an id shared by
    a large share of projects does not funnel into one task.
    """
    named = values.where(F.col("value").isNotNull()).join(
        refs.where(F.col("ref_name").isNotNull()).hint("merge"), on=["crm_project_id", "field"], how="inner"
    )
    return named.groupBy("field", F.col("value").alias("id")).agg(
        F.max_by("ref_name", "crm_project_id").alias("name")
    )


def apply_id_dictionary(df: DataFrame, dictionary: DataFrame,
                        fields: dict[str, str] | None = None) -> DataFrame:
    """Replace id columns with the names learned for them, separately per field.

    ``fields`` maps a column of ``df`` to its dictionary field (default: the four
    reference columns under their published names). Unknown ids pass through; NULL
    stays NULL. One left join per column against that field's slice of the dictionary.
    """
    fields = fields or {f: f for f in REFERENCE_FIELDS}
    out = df
    for column, field in fields.items():
        names = dictionary.where(F.col("field") == field).select(
            F.col("id").alias(f"_id_{column}"), F.col("name").alias(f"_name_{column}")
        )
        out = (
            out.join(names, out[column] == names[f"_id_{column}"], "left")
            .withColumn(column, F.coalesce(F.col(f"_name_{column}"), F.col(column)))
            .drop(f"_id_{column}", f"_name_{column}")
        )
    return out.select(*df.columns)


def resolve_long(values: DataFrame, refs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each reference value with how it resolves.

    Columns: crm_project_id, field, value, own_name, dict_name, resolved and
    ``how`` ('own', 'dictionary', 'raw' or NULL for a NULL value).
    """
    own = refs.select("crm_project_id", "field", F.col("ref_name").alias("own_name"))
    dic = dictionary.select("field", F.col("id").alias("value"), F.col("name").alias("dict_name"))
    v = F.col("value")
    return (
        values.join(own.hint("merge"), on=["crm_project_id", "field"], how="left")
        .join(dic.hint("merge"), on=["field", "value"], how="left")
        .select(
            "crm_project_id",
            "field",
            "value",
            "own_name",
            "dict_name",
            F.when(v.isNotNull(), F.coalesce("own_name", "dict_name", "value")).alias("resolved"),
            F.when(v.isNull(), F.lit(None))
            .when(F.col("own_name").isNotNull(), F.lit("own"))
            .when(F.col("dict_name").isNotNull(), F.lit("dictionary"))
            .otherwise(F.lit("raw"))
            .alias("how"),
        )
    )


def resolve_references(staged: DataFrame, resolved_long: DataFrame) -> DataFrame:
    """Replace the four reference columns of staged projects with their resolved names."""
    wide = resolved_long.groupBy("crm_project_id").agg(
        *[
            F.max(F.when(F.col("field") == field, F.col("resolved"))).alias(f"_r_{field}")
            for field in REFERENCE_FIELDS
        ]
    )
    out = staged.join(wide.hint("merge"), on="crm_project_id", how="left")
    for field in REFERENCE_FIELDS:
        out = out.withColumn(field, F.col(f"_r_{field}"))
    return out.select(*staged.columns)


def resolution_stats(resolved_long: DataFrame) -> DataFrame:
    """Per reference field: how many values resolved from the own document, from the
    dictionary, or stayed raw; distinct resolved ids and reuses of a name."""
    how = F.col("how")
    got = how.isin("own", "dictionary")
    return (
        resolved_long.groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("non_null"),
            F.count_if(how == "own").alias("own_resolved"),
            F.count_if(how == "dictionary").alias("dictionary_resolved"),
            F.count_if(how == "raw").alias("unresolved"),
            F.count_distinct(F.when(got, F.col("value"))).alias("distinct_resolved_ids"),
        )
        .withColumn(
            "reuses",
            F.col("own_resolved") + F.col("dictionary_resolved") - F.col("distinct_resolved_ids"),
        )
    )


def audit_references(values: DataFrame, refs: DataFrame, expansions: DataFrame) -> DataFrame:
    """Reference values that cannot be trusted.

    ``unfetched``: the project has no document; ``dangling``: the document lacks the
    referenced record; ``mismatch``: the value equals neither the document's id nor
    its name.
    """
    fetched = expansions.select("crm_project_id").distinct().withColumn("_fetched", F.lit(True))
    r = refs.withColumn("_has_ref", F.lit(True))
    joined = (
        values.where(F.col("value").isNotNull())
        .join(fetched, on="crm_project_id", how="left")
        .join(r, on=["crm_project_id", "field"], how="left")
    )
    v = F.col("value")
    kind = (
        F.when(F.col("_fetched").isNull(), F.lit("unfetched"))
        .when(F.col("_has_ref").isNull(), F.lit("dangling"))
        .when(~(v.eqNullSafe(F.col("ref_id")) | v.eqNullSafe(F.col("ref_name"))), F.lit("mismatch"))
    )
    return joined.select("crm_project_id", "field", "value", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )
