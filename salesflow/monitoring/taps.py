"""Record counts observed at a point in a job, without an extra scan of the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

COUNTS_SCHEMA = (
    "tap STRING, status STRING, records BIGINT, keyless BIGINT, payload_bytes BIGINT"
)


class Tap:
    """Counts the messages observed during one action, without retaining payloads or keys.

    ``status_conditions`` maps each status to its SQL predicate. Messages must have ``msg_key`` and
    ``payload_bytes``, the payload size when the message entered the job.
    """

    def __init__(self, name: str, status_conditions: Mapping[str, str]):
        self._name = name
        self._statuses = status_conditions
        self._observation = Observation()

    def watch(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages unchanged, with an observation that counts them as they are read."""
        metric_exprs = [expr(f"""struct(
                count_if({condition}) AS records,
                count_if(({condition}) AND msg_key IS NULL) AS keyless,
                nvl(sum(IF({condition}, payload_bytes, 0)), 0) AS payload_bytes
            )""").alias(status) for status, condition in self._statuses.items()]
        return messages_df.observe(self._observation, *metric_exprs)

    def counts(self) -> list[dict]:
        """Return one row of counts per status, once the action has run."""
        observed = {
            status: counts.asDict() for status, counts in self._observation.get.items()
        }
        zero_counts = {"records": 0, "keyless": 0, "payload_bytes": 0}
        return [
            {"tap": self._name, "status": s, **observed.get(s, zero_counts)}
            for s in self._statuses
        ]
