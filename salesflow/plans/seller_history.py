"""Slowly changing dimension (SCD Type 2) history of each seller's name, city and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.joins import lookup_join, semi_join
from salesflow.operators.ranking import keep_last
from salesflow.operators.sequences import (
    BlockPartitioning,
    next_non_null,
    with_window_measures,
    sum_before,
    with_previous_row,
)
from salesflow.operators.timelines import apply_with_skew_handling
from salesflow.plans.loads import split_id_ranges, get_incremental_rows
from salesflow.records.sellers import (
    SELLER_DETAILS,
    read_seller_messages,
    extract_seller_versions,
)
from salesflow.scratch import new_scratch_path
from salesflow.storage.tables import BatchTable, MergeOnReadTable

_DETAILS_SCHEMA = "seller_name STRING, city STRING, country STRING"
_VERSIONS_SCHEMA = (
    f"ssn STRING, arrived_at TIMESTAMP, offset_no BIGINT, {_DETAILS_SCHEMA}"
)
_PERIODS_SCHEMA = f"""ssn STRING, period_no INT, {_DETAILS_SCHEMA}, valid_from TIMESTAMP, valid_to TIMESTAMP,
    revision BIGINT"""


def build_seller_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive seller versions with identical details into numbered validity periods.

    A seller's versions with the same arrival time are deduplicated to the highest offset, so no
    period has zero length.
    """

    def find_period_starts(df: DataFrame, block: BlockPartitioning) -> DataFrame:
        lagged = with_previous_row(df, ["ssn"], block, ["arrived_at"])
        return with_window_measures(
            lagged.filter("NOT details <=> previous.details").drop("previous"),
            ["ssn"],
            block,
            ["arrived_at"],
            earlier=sum_before("1"),
            next=next_non_null("(arrived_at, details)"),
        )

    deduplicated = keep_last(versions, ["ssn", "arrived_at"], ["offset_no"]).selectExpr(
        "ssn", "arrived_at", f"({', '.join(SELLER_DETAILS)}) AS details"
    )
    return apply_with_skew_handling(
        deduplicated, ["ssn"], find_period_starts
    ).selectExpr(
        "ssn",
        "int(earlier + 1) AS period_no",
        "details.*",
        "arrived_at AS valid_from",
        "next.arrived_at AS valid_to",
    )


class SellerHistory:
    """A persisted table of seller validity periods, loaded incrementally in offset order.

    A late-arriving version can turn a previously redundant version into the start of a period, so
    all versions are retained. Each load rebuilds the periods of only the affected sellers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = BatchTable(spark, f"{folder}/versions", _VERSIONS_SCHEMA)
        self._periods = MergeOnReadTable(
            spark, f"{folder}/periods", _PERIODS_SCHEMA, _get_latest_revisions
        )

    def load(self, messages: DataFrame, up_to: int | None = None) -> None:
        """Merge the seller messages above the offset high-water mark."""
        new_messages, max_offset = get_incremental_rows(
            messages, self._versions.last_batch(), up_to, "offset_no"
        )
        if max_offset is not None:
            self._versions.append(max_offset, extract_seller_versions(new_messages))
        pending_batches = self._versions.batches(after=self._periods.last_batch())
        if pending_batches:
            affected_versions = semi_join(
                self._versions.read(), self._versions.read(pending_batches), ["ssn"]
            )
            periods = build_seller_periods(affected_versions)
            self._periods.put(
                pending_batches[-1],
                periods.selectExpr("*", f"{pending_batches[-1]}L AS revision"),
            )

    def read(self) -> DataFrame:
        """Return all validity periods."""
        return self._periods.read().drop("revision")


def seller_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally merge the stored SOAP requests into the seller history and return it.

    Returns one row per period in which a seller's name, city and country were unchanged, from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current period). A
    late-arriving request splits the period it falls into, and loads are idempotent.
    """
    messages = read_seller_messages(spark, data_dir)
    history = SellerHistory(
        spark, output_dir or new_scratch_path(spark, "seller-history")
    )
    for _, up_to in split_id_ranges(messages, "offset_no", loads):
        history.load(messages, up_to)
    return history.read()


def _get_latest_revisions(periods: DataFrame) -> DataFrame:
    latest_revisions = periods.groupBy("ssn").agg(F.max("revision").alias("newest"))
    return (
        lookup_join(periods, latest_revisions, ["ssn"])
        .filter("revision - newest = 0")
        .drop("newest")
    )
