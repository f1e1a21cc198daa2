"""Report the library's own job runs as lineage events."""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, timestamp_micros
from pyspark.sql.types import StructType

from salesflow import schemas
from salesflow.frames import empty_frame, run_concurrently
from salesflow.lineage.export import write_openlineage
from salesflow.records.results import parse_results
from salesflow.records.sellers import SELLER_ELEMENTS
from salesflow.scratch import new_scratch_path
from salesflow.sources import topics
from salesflow.sources.tables import read_payloads, read_table
from salesflow.storage.files import FolderWriter, exists
from salesflow.storage.tables import BatchOrigin

NAMESPACE = "salesflow"
EVENTS_SCHEMA = f"{schemas.LINEAGE_EVENTS_SCHEMA}, offset_no BIGINT"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A dataset's name and the schema of its rows or payloads."""

    name: str
    schema: str


@dataclass(frozen=True)
class Job:
    """A job and the datasets it reads and writes."""

    name: str
    inputs: tuple[Dataset, ...]
    outputs: tuple[Dataset, ...]


_SELLER_DOCUMENT_SCHEMA = ", ".join(
    f"{element} STRING" for element in SELLER_ELEMENTS.values()
)
_INVOICES = Dataset(topics.INVOICE_TOPIC, schemas.INVOICE_DOCUMENT_SCHEMA)
_PRODUCTS = Dataset(topics.PRODUCT_TOPIC, schemas.PRODUCT_ROWS_SCHEMA)
_SELLERS = Dataset(topics.SELLER_TOPIC, _SELLER_DOCUMENT_SCHEMA)
_RESULTS = Dataset(topics.RESULT_TOPIC, schemas.RESULT_DOCUMENT_SCHEMA)
_FILES = Dataset("invoice_files", schemas.INVOICE_FILES_SCHEMA)
_CATALOG = Dataset("product_rows", schemas.PRODUCT_ROWS_SCHEMA)
_REQUESTS = Dataset("seller_messages", schemas.SELLER_REQUESTS_SCHEMA)
_RESULT_TABLE = Dataset("mydb.result_entity", schemas.RESULT_TABLE_SCHEMA)

FILE_INGEST = Job("invoices-file-connector", (_FILES,), (_INVOICES,))
PRODUCT_INGEST = Job("products-jdbc-connector", (_CATALOG,), (_PRODUCTS,))
SELLER_INGEST = Job("sellers-webservice-connector", (_REQUESTS,), (_SELLERS,))
PROCESSOR = Job(
    "invoice-stream-processor", (_INVOICES, _SELLERS, _PRODUCTS), (_RESULTS,)
)
CONSUMER = Job("result-consumer", (_RESULTS,), (_RESULT_TABLE,))


class RunReporter:
    """Writes a job's run events to the event table in ``folder``.

    Reporting is disabled if no folder is given. Reporting errors are logged and never fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        job: Job,
        namespace: str = NAMESPACE,
    ):
        self.run_id: str | None = None
        self._spark = spark
        self._job = job
        self._namespace = namespace
        self._writer = FolderWriter(spark, folder) if folder else None
        self._last_micros = 0

    def start(self) -> None:
        """Emit the START event of a new run, including its dataset schemas."""
        self.run_id = str(uuid.uuid4())
        self._report_boundary("START")

    def handled(self, records: DataFrame, origin: BatchOrigin | None = None) -> None:
        """Emit one RUNNING event per record, for a whole run or a single micro-batch.

        Micro-batches already reported by an earlier run of the job are skipped.
        """
        source_id = f"{origin.writer}-{origin.batch}" if origin else self.run_id
        self._report(f"{self._job.name}-{source_id}", "RUNNING", records)

    def complete(self) -> None:
        """Emit the run's COMPLETE event, including its dataset schemas."""
        self._report_boundary("COMPLETE")

    def _report_boundary(self, event_type: str) -> None:
        single_row_df = self._spark.sql("SELECT bigint(NULL) AS offset_no")
        self._report(f"{self.run_id}-{event_type}", event_type, single_row_df)

    def _report(self, name: str, event_type: str, records: DataFrame) -> None:
        if self._writer is None:
            return
        try:
            self._writer.write_once(f"report={name}", self._events(event_type, records))
        except Exception:
            logger.warning(
                "could not report %s of %s", event_type, self._job.name, exc_info=True
            )

    def _events(self, event_type: str, records: DataFrame) -> DataFrame:
        self._last_micros = max(self._last_micros, time.time_ns() // 1000)
        describe = partial(self._describe, with_fields=event_type != "RUNNING")
        event = {
            "run_id": self.run_id,
            "event_type": event_type,
            "job_namespace": self._namespace,
            "job_name": self._job.name,
            "inputs": [describe(dataset) for dataset in self._job.inputs],
            "outputs": [describe(dataset) for dataset in self._job.outputs],
        }
        event_col = from_json(lit(json.dumps(event)), schemas.LINEAGE_EVENTS_SCHEMA)
        return (
            records.withColumn("event", event_col)
            .select("event.*", "offset_no")
            .withColumn("event_time", timestamp_micros(lit(self._last_micros)))
        )

    def _describe(self, dataset: Dataset, with_fields: bool) -> dict:
        fields = (
            list(_flatten_schema(StructType.fromDDL(dataset.schema)))
            if with_fields
            else None
        )
        return {"namespace": self._namespace, "name": dataset.name, "fields": fields}


@contextmanager
def reported(spark: SparkSession, *reporters: RunReporter) -> Iterator[None]:
    """Emit START for each job on entry, and COMPLETE on exit unless the block raises."""
    run_concurrently(spark, *(reporter.start for reporter in reporters))
    yield
    run_concurrently(spark, *(reporter.complete for reporter in reporters))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read an event table. For RUNNING events, ``offset_no`` is the processed record's offset."""
    if not exists(spark, folder):
        return empty_frame(spark, EVENTS_SCHEMA)
    return spark.read.schema(EVENTS_SCHEMA).parquet(folder, recursiveFileLookup=True)


def lineage_run_reporting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Report a processor run over the invoice topic and a consumer run over the result topic.

    Each run emits START and COMPLETE events with its dataset schemas, and one RUNNING event per
    processed record. Events are written to a table in ``output_dir`` and, if ``json_dir`` is set,
    exported as OpenLineage JSON. Returns one row per event.
    """
    folder = output_dir or new_scratch_path(spark, "lineage")

    def report_run(job: Job, records: DataFrame) -> None:
        reporter = RunReporter(spark, folder, job)
        with reported(spark, reporter):
            reporter.handled(records)

    run_concurrently(
        spark,
        partial(report_run, PROCESSOR, read_table(spark, data_dir, "invoice_messages")),
        partial(
            report_run,
            CONSUMER,
            parse_results(read_payloads(spark, data_dir, "result_messages")),
        ),
    )
    events = read_events(spark, folder)
    if json_dir:
        write_openlineage(events, json_dir)
    return events.selectExpr(
        "job_name",
        "event_type",
        "offset_no",
        "run_id",
        "event_time",
        "array_join(inputs.name, ',') AS inputs",
        "array_join(outputs.name, ',') AS outputs",
        "exists(concat(inputs, outputs), dataset -> dataset.fields IS NOT NULL) AS has_schemas",
    )


def _flatten_schema(schema: StructType, prefix: str = "") -> Iterator[dict]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _flatten_schema(field.dataType, f"{prefix}{field.name}.")
        else:
            yield {"name": prefix + field.name, "type": field.dataType.simpleString()}
