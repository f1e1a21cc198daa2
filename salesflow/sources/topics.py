"""Topics: logs of keyed text messages, backed by a folder of Parquet files or by Kafka."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from salesflow.schemas import MESSAGES_SCHEMA
from salesflow.sources.folders import watch_table
from salesflow.storage.tables import BatchTable

# Topic names shared by producers and consumers.
INVOICE_TOPIC = "sales.raw.invoice.files.v1"
PRODUCT_TOPIC = "products.raw.postgres.v1"
SELLER_TOPIC = "sales.raw.sellers.webservice.v1"
RESULT_TOPIC = "sales.processor.result.v1"

TOPIC_SCHEMA = f"topic STRING, {MESSAGES_SCHEMA}"

_MAX_PARTITIONS = 4096


class Topic(BatchTable):
    """A file-backed topic to which a single job appends batches of messages."""

    def __init__(self, spark: SparkSession, path: str, schema: str = TOPIC_SCHEMA):
        super().__init__(spark, path, schema)

    def append_with_new_offsets(self, batch_id: int, messages: DataFrame) -> None:
        """Assign unique offsets to the messages and append them. The offsets may have gaps."""
        base_offset = self.highest("offset_no", default=-1) + 1
        self.append(
            batch_id,
            messages.withColumn(
                "offset_no", monotonically_increasing_id() + base_offset
            ),
        )


def watch_topic(spark: SparkSession, location: str) -> DataFrame:
    """Stream a topic from the beginning. ``location`` is a folder or ``kafka://brokers/topic``.

    A query string passes options to the Kafka source, such as ``maxOffsetsPerTrigger``, and can
    increase the ``most_partitions`` limit.
    """
    url = urlsplit(location)
    if url.scheme != "kafka":
        return watch_table(spark, location, MESSAGES_SCHEMA)
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.lstrip("/"),
        "startingOffsets": "earliest",
    } | dict(parse_qsl(url.query))
    most_partitions = int(options.pop("most_partitions", _MAX_PARTITIONS))
    return from_kafka_records(
        spark.readStream.load(format="kafka", **options), most_partitions
    )


def from_kafka_records(
    records: DataFrame, most_partitions: int = _MAX_PARTITIONS
) -> DataFrame:
    """Convert Kafka records to the message schema, with offsets that are unique across partitions.

    A partition number of ``most_partitions`` or higher fails the query, as offsets would collide.
    """
    error_expr = f"raise_error('the topic has more than {most_partitions} partitions')"
    partition_expr = f"IF(partition < {most_partitions}, partition, {error_expr})"
    return records.selectExpr(
        f"offset * {most_partitions} + {partition_expr} AS offset_no",
        "make_valid_utf8(string(key)) AS msg_key",
        "make_valid_utf8(string(value)) AS payload",
        "timestamp AS arrived_at",
    )
