"""Forwarding of a file-backed topic to Kafka, for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.streaming.job import StreamJob


class KafkaForwarder(StreamJob):
    """Sends each published message to the Kafka topic in its ``topic`` column.

    Delivery is at-least-once: Kafka cannot detect a retried batch, so failures may cause duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, brokers: str):
        super().__init__(spark, folder)
        self._brokers = brokers

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr("topic", "msg_key AS key", "payload AS value")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self._brokers
        ).save()
