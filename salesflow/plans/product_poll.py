"""Incremental polling of the product table into the product topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from salesflow.plans.loads import split_id_ranges, get_incremental_rows
from salesflow.records.products import rows_to_messages
from salesflow.schemas import PRODUCT_ROWS_SCHEMA
from salesflow.scratch import new_scratch_path
from salesflow.sources.tables import read_table
from salesflow.sources.topics import Topic


def poll_products(
    source: DataFrame, topic: Topic, up_to: int | None = None, **routing: str
) -> None:
    """Publish the rows above the id high-water mark. Updates and deletes are not captured.

    Each poll uses its maximum id as the batch id, so the messages and the high-water mark are
    committed atomically. ``routing`` is forwarded to ``rows_to_messages``.
    """
    new_rows, max_id = get_incremental_rows(source, topic.last_batch(), up_to)
    if max_id is not None:
        topic.append(max_id, rows_to_messages(new_rows, **routing))


def product_table_poll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, polls: int = 3
) -> DataFrame:
    """Publish the stored catalog in several polls and return the topic's parsed messages.

    Each poll reads the rows above the topic's maximum id, so every row becomes exactly one JSON
    message regardless of poll boundaries. The product columns in the result are parsed from
    ``payload``, which shows that serialization is lossless.
    """
    source = read_table(spark, data_dir, "product_rows")
    topic = Topic(spark, output_dir or new_scratch_path(spark, "product-topic"))
    for _, up_to in split_id_ranges(source, "id", polls):
        poll_products(source, topic, up_to)
    messages = topic.read().withColumn("row", from_json("payload", PRODUCT_ROWS_SCHEMA))
    return messages.selectExpr("row.id", "topic", "payload", "row.* EXCEPT (id)")
