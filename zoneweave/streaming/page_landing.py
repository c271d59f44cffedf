"""Landing export pages continuously as they arrive.

Pages stream in from a Parquet folder. Spark's state store holds the pages of every run
whose chain is still open, so nothing is read twice. Once a run's chain is complete, its
pages leave the state and their records are written, just as the batch landing would land
them. That is final: a later page of a finished run is a copy or stale. So the rows of all
batches together equal the batch landing of the whole table, and a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from zoneweave.session import configure, ship_with_udfs
from zoneweave.sources.pages import page_facts, page_fields

ship_with_udfs(__name__)

PAGE_SCHEMA = (
    "extract_id string, entity string, page_no bigint, file_name string, "
    "landed_at timestamp, body string"
)
FIELD_SCHEMA = "entity string, extract_id string, page_no bigint, position int, field string, value string"
#: What a page does to its run's chain. Of several copies of a page the highest counts.
CONTINUES, COMPLETES, FAILS = 1, 2, 3


class OpenRuns(StatefulProcessor):
    """Holds the pages of a run until its chain is complete, then emits those on the chain.

    Each page is an entry of its own in the state, so a run may have more pages than fit a
    worker's memory. Of a finished run only the fact that it is finished stays.
    """

    def init(self, handle) -> None:
        self.pages = handle.getMapState("pages", "page_no bigint, copy int", "entity string, body string")
        self.kinds = handle.getMapState("kinds", "page_no bigint", "kind int, copies int")
        self.chain = handle.getValueState("chain", "reached bigint, finished boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        reached, finished = self.chain.get() if self.chain.exists() else (0, False)
        if finished:
            return
        for row in rows:
            number = (row.page_no,)
            kind, copies = self.kinds.getValue(number) if self.kinds.containsKey(number) else (0, 0)
            self.kinds.updateValue(number, (max(kind, row.kind), copies + 1))
            self.pages.updateValue((row.page_no, copies), (row.entity, row.body))
            if row.kind != CONTINUES:
                reached = min(reached, row.page_no)
        kind = self._kind(reached)
        while kind == CONTINUES:
            reached += 1
            kind = self._kind(reached)
        if kind == COMPLETES:
            for page_no in range(reached + 1):
                for copy in range(self.kinds.getValue((page_no,))[1]):
                    entity, body = self.pages.getValue((page_no, copy))
                    yield Row(extract_id=key[0], entity=entity, page_no=page_no, body=body)
        self.chain.update((reached, kind is not None))
        if kind is not None:
            self.pages.clear()
            self.kinds.clear()

    def _kind(self, page_no: int) -> int | None:
        return self.kinds.getValue((page_no,))[0] if self.kinds.containsKey((page_no,)) else None

    def close(self) -> None:
        pass


def completed_pages(pages: DataFrame) -> DataFrame:
    """The pages of a stream that their runs load, emitted once the run's chain is complete.

    Pages without a run or number belong to no chain and are left out.
    """
    kind = F.when(F.col("is_error"), FAILS).when(F.col("has_next"), CONTINUES).otherwise(COMPLETES)
    marked = page_facts(pages, "body").select("extract_id", "entity", "page_no", "body", kind.alias("kind"))
    return (
        marked.where(F.col("extract_id").isNotNull() & F.col("page_no").isNotNull())
        .groupBy("extract_id")
        .transformWithState(OpenRuns(), "extract_id string, entity string, page_no bigint, body string", "Append", "None")
    )


def land_page_stream(spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     file_glob: str | None = None) -> StreamingQuery:
    """Start landing the page files in folder ``source`` (those matching ``file_glob``) into ``out``.

    ``out/records`` receives the landed fields. Progress and the pages of open runs are kept
    in ``checkpoint`` (default ``out/_checkpoint``).
    """
    # A session of its own: keyed state needs this store, other streams may use another.
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = session.readStream.schema(PAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        page_fields(completed_pages(reader.parquet(source)))
        .writeStream.format("parquet").option("path", f"{out}/records")
        .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed_fields(spark: SparkSession, out: str) -> DataFrame:
    """Every record field that streams have landed in ``out`` so far."""
    return spark.read.schema(FIELD_SCHEMA).parquet(f"{out}/records")
