"""All landed records of the CRM's entities in one archive whose columns change over time.

Records arrive in deliveries, one per landed page. A delivery is stored with the columns it
has, each in the narrowest type that all values of the field fit up to then, and is never
written again. When a field appears later or turns out wider, only what is known about the
fields changes: readers see old deliveries with the newest columns and types.

What is known about a field is the first delivery that has it, the first with a value, and per
type the first whose values don't fit. These combine by taking the earliest, so a new batch is
merged without looking at stored records, in any order of arrival.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.session import materialize
from zoneweave.sources.generations import NOTHING, last_commit, make_current, new_generation
from zoneweave.sources.pages import column_names
from zoneweave.sources.warehouse import FORMS, fitting_types

#: Deliveries are ordered by these columns.
DELIVERY = ("landed_at", "extract_id", "page_no")
_MISFITS = [f"not_{kind}" for kind in FORMS]


def _fits_by_delivery(records: DataFrame) -> DataFrame:
    """Per entity, delivery and field: the types that all its values fit, NULL without values."""
    values = records.select("entity", F.struct(*DELIVERY).alias("delivery"), F.explode("record").alias("field", "value"))
    return values.groupBy("entity", "field", "delivery").agg(F.bit_and(fitting_types(F.col("value"))).alias("fits"))


def _first(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("delivery")))


def field_facts(fits: DataFrame) -> DataFrame:
    """What is known about each field of each entity: see the module's description."""
    misfits = [
        _first(F.col("fits").bitwiseAND(F.lit(1 << bit)) == 0).alias(name) for bit, name in enumerate(_MISFITS)
    ]
    return fits.groupBy("entity", "field").agg(
        F.min("delivery").alias("seen"), _first(F.col("fits").isNotNull()).alias("valued"), *misfits
    )


def _merged(facts: DataFrame) -> DataFrame:
    return facts.groupBy("entity", "field").agg(*[F.min(c).alias(c) for c in ("seen", "valued", *_MISFITS)])


def _type_after(delivery: Column) -> Column:
    """A field's type once ``delivery`` has arrived; NULL before its first value."""
    kind = F.when(F.col("valued").isNull() | (delivery < F.col("valued")), F.lit(None).cast("string"))
    for name, misfit in zip(FORMS, _MISFITS):
        kind = kind.when(F.col(misfit).isNull() | (delivery < F.col(misfit)), name)
    return kind.otherwise("string")


def schema_history(facts: DataFrame) -> DataFrame:
    """One row per field and delivery in which it appears or after which its type is another one."""
    turns = F.array_sort(F.array_distinct(F.array_compact(F.array("seen", "valued", *_MISFITS))))
    typed = F.transform(turns, lambda at: F.struct(at.alias("delivery"), _type_after(at).alias("data_type")))
    steps = facts.select("entity", "field", typed.alias("steps"))
    changed = F.filter("steps", lambda step, i: (i == 0) | ~step["data_type"].eqNullSafe(
        F.get("steps", i - 1)["data_type"]))
    return steps.select("entity", "field", F.explode(changed).alias("step")).select(
        "entity", "field", "step.delivery.extract_id", "step.delivery.page_no", "step.data_type"
    )


def _columns(fields) -> list[tuple[str, str, str]]:
    """Field, column name and type of each field of a layout."""
    names = column_names([f["field"] for f in fields])
    return [(f["field"], names[f["field"]], f["data_type"]) for f in fields]


def _typed_records(records: DataFrame, fields) -> DataFrame:
    """Records with the given fields as typed columns of ``record``.

    ``texts`` keeps the text of values that their typed form would not give back, such as
    007 or TRUE, for the day the field becomes text.
    """
    values, texts = [], []
    for field, column, kind in _columns(fields):
        text = F.col("record").getItem(field)
        values.append(text.cast(kind).alias(column))
        if kind != "string":
            texts.append(F.when(text != text.cast(kind).cast("string"), F.struct(F.lit(field), text)))
    kept = F.map_from_entries(F.array_compact(F.array(*texts))) if texts else F.create_map().cast("map<string,string>")
    return records.select(
        *DELIVERY, "position", *([F.struct(*values).alias("record")] if values else []), kept.alias("texts")
    )


class EntityArchive:
    """The archive stored under ``path``; of two writers at once, one gets a CommitConflict."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self, name: str) -> DataFrame | None:
        newest = last_commit(self.spark, self.path)
        return None if newest is NOTHING else self.spark.read.parquet(f"{self.path}/{newest.folder}/{name}")

    def facts(self) -> DataFrame:
        """What is known about each field, for :func:`schema_history`."""
        return self._stored("facts")

    def missing(self, pages: DataFrame) -> DataFrame:
        """The pages that are not in the archive yet."""
        stored = self._stored("deliveries")
        return pages if stored is None else pages.join(stored, on=["extract_id", "page_no"], how="left_anti")

    def add(self, records: DataFrame) -> None:
        """Store new deliveries: entity, landed_at, extract_id, page_no, position and record, a map of texts.

        Deliveries with the same columns and types, a layout, are written together. There are
        as many layouts as sets of columns and changes of type, however many records.
        """
        before = last_commit(self.spark, self.path)
        out = new_generation(self.path)
        data = f"{self.path}/records-{uuid.uuid4().hex}"
        records = materialize(records, f"{out}/arrived")
        if before is not NOTHING and records.isEmpty():
            return
        fits = materialize(_fits_by_delivery(records), f"{out}/fits")
        facts = field_facts(fits)
        if before is not NOTHING:
            facts = _merged(facts.unionByName(self._stored("facts")))
        facts = materialize(facts, f"{out}/facts")

        typed = fits.join(facts, on=["entity", "field"]).select(
            "entity", "delivery", F.struct("field", _type_after(F.col("delivery")).alias("data_type")).alias("typed")
        )
        fields = typed.where("typed.data_type IS NOT NULL").groupBy("entity", "delivery").agg(
            F.array_sort(F.collect_list("typed")).alias("fields")
        )
        arrived = records.select("entity", F.struct(*DELIVERY).alias("delivery")).distinct()
        no_fields = F.array().cast("array<struct<field:string,data_type:string>>")
        deliveries = materialize(
            arrived.join(fields, on=["entity", "delivery"], how="left")
            .withColumn("fields", F.coalesce("fields", no_fields))
            .select("entity", "delivery.*", "fields", F.sha2(F.to_json(F.struct("entity", "fields")), 256).alias("layout")),
            f"{out}/laid-out",
        )
        layouts = deliveries.select("entity", "layout", "fields").distinct().collect()
        keys = deliveries.select(*DELIVERY, "entity", "layout")
        records.join(keys, on=["entity", *DELIVERY]).write.partitionBy("layout").parquet(f"{out}/by-layout")

        def store(layout) -> None:
            of_layout = self.spark.read.parquet(f"{out}/by-layout").where(F.col("layout") == layout["layout"])
            _typed_records(of_layout, layout["fields"]).write.parquet(f"{data}/{layout['layout']}")

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(store, layouts))
        folder = F.concat(F.lit(f"{data.removeprefix(self.path + '/')}/"), "layout")
        folders = deliveries.select("entity", folder.alias("folder"), "fields").distinct()
        stored = deliveries.select("extract_id", "page_no")
        if before is not NOTHING:
            folders, stored = folders.unionByName(self._stored("layouts")), stored.unionByName(self._stored("deliveries"))
        folders.write.parquet(f"{out}/layouts")
        stored.write.parquet(f"{out}/deliveries")
        make_current(self.spark, self.path, out, after=before)

    def read(self, entity: str) -> DataFrame:
        """All records of an entity, with every column it ever had in its newest type.

        Fields are columns of ``record``, NULL in deliveries without them. A field that never
        had a value is text.
        """
        newest = self.facts().where(F.col("entity") == entity).select(
            "field", F.coalesce(_type_after(F.greatest("seen", "valued", *_MISFITS)), F.lit("string")).alias("data_type")
        )
        columns = _columns(newest.orderBy("field").collect())
        parts = []
        for layout in self._stored("layouts").where(F.col("entity") == entity).collect():
            stored = {field: (name, kind) for field, name, kind in _columns(layout["fields"])}
            values = []
            for field, column, kind in columns:
                name, was = stored.get(field, (None, None))
                value = F.lit(None) if name is None else F.col("record")[name]
                if kind == "string" and was not in (None, "string"):
                    value = F.coalesce(F.col("texts")[field], value.cast("string"))
                values.append(value.cast(kind).alias(column))
            rows = self.spark.read.parquet(f"{self.path}/{layout['folder']}")
            parts.append(rows.select(*DELIVERY, "position", F.struct(*values).alias("record")))
        if not parts:
            raise ValueError(f"the archive holds no records of {entity!r}")
        return reduce(DataFrame.unionByName, parts)
