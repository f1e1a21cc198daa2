"""Repair of facts left unmatched by late-arriving seller or product dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when
from pyspark.sql.types import StructType

from salesflow.functions.times import seconds_between
from salesflow.operators.joins import asof_join, lookup_join
from salesflow.operators.ranking import LOG_ORDER
from salesflow.plans.loads import filter_id_range
from salesflow.records.invoices import IS_LINE, SKU, read_invoices
from salesflow.records.products import read_product_versions
from salesflow.records.sellers import read_seller_versions
from salesflow.scratch import materialize, materialize_and_count, new_scratch_path
from salesflow.storage.tables import MergeOnReadTable


@dataclass(frozen=True)
class LookupSpec:
    """A dimension lookup, where ``key`` is the join key and ``identity`` the fact's primary key."""

    key: str
    identity: tuple[str, ...]
    fact_schema: str
    detail_schema: str


SELLER_LOOKUP = LookupSpec(
    key="ssn",
    identity=("offset_no",),
    fact_schema="offset_no BIGINT, invoice_id STRING, ssn STRING, total_amount DOUBLE",
    detail_schema="salesman STRING, city STRING, country STRING",
)
PRODUCT_LOOKUP = LookupSpec(
    key="sku",
    identity=("offset_no", "item_pos"),
    fact_schema="offset_no BIGINT, item_pos INT, invoice_id STRING, sku STRING",
    detail_schema="product_name STRING, product_category STRING",
)


class RepairableLookupTable:
    """A persisted fact table whose ``state`` is ON_TIME, UNMATCHED or, after a repair, REPAIRED.

    A repair writes only the rows that it changes.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup: LookupSpec):
        schema = f"""{lookup.fact_schema}, arrived_at TIMESTAMP, state STRING,
            {lookup.detail_schema}, waited_seconds DOUBLE"""
        self._table = MergeOnReadTable(spark, folder, schema, self._drop_superseded)
        self._lookup = lookup
        self._facts = [*StructType.fromDDL(lookup.fact_schema).names, "arrived_at"]
        self._details = StructType.fromDDL(lookup.detail_schema).names

    def store(self, facts: DataFrame, versions: DataFrame) -> None:
        """Append the facts above the offset high-water mark, joined to versions as of arrival."""
        high_water_mark = self._table.read().agg(F.max("offset_no")).first()[0]
        new_facts = filter_id_range(facts, "offset_no", high_water_mark, None).select(
            *self._facts
        )
        if high_water_mark is None or not new_facts.isEmpty():
            matched = asof_join(new_facts, versions, [self._lookup.key], "version")
            self._add(matched, "IF(version IS NULL, 'UNMATCHED', 'ON_TIME')")

    def repair(self, versions: DataFrame) -> None:
        """Backfill each unmatched fact from the earliest version of its key, if one now exists."""
        earliest_version_col = F.min(struct(*LOG_ORDER, *self._details)).alias(
            "version"
        )
        earliest_versions = versions.groupBy(self._lookup.key).agg(earliest_version_col)
        unmatched = (
            self._table.read().filter("state = 'UNMATCHED'").select(*self._facts)
        )
        repairs, repair_count = materialize_and_count(
            lookup_join(unmatched, earliest_versions, [self._lookup.key]).filter(
                "version IS NOT NULL"
            )
        )
        if repair_count:
            self._add(repairs, "'REPAIRED'")

    def read(self) -> DataFrame:
        """Return the facts with all repairs applied."""
        return self._table.read().drop("arrived_at")

    def _add(self, matched: DataFrame, state_sql: str) -> None:
        delay_seconds = seconds_between("arrived_at", "version.arrived_at")
        rows = matched.select(
            *self._facts,
            *(f"version.{name}" for name in self._details),
            expr(state_sql).alias("state"),
            when(expr(state_sql) == "REPAIRED", delay_seconds).alias("waited_seconds"),
        )
        self._table.put(self._table.next_batch(), rows)

    def _drop_superseded(self, df: DataFrame) -> DataFrame:
        repaired = df.filter("state = 'REPAIRED'")
        superseded = repaired.selectExpr(*self._lookup.identity, "'UNMATCHED' AS state")
        return df.join(superseded, superseded.columns, "anti")


def late_seller_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each invoice with its seller as of arrival, then backfill late-arriving sellers.

    Unmatched invoices would otherwise stay in the reports' null group permanently. A REPAIRED row
    uses its seller's earliest version, which arrived ``waited_seconds`` after it; amounts and
    ON_TIME rows never change. Returns the full table. Reruns against ``output_dir`` add only new
    invoices and repairs.
    """
    sellers = materialize(
        read_seller_versions(spark, data_dir).withColumnRenamed(
            "seller_name", "salesman"
        )
    )
    invoices = read_invoices(spark, data_dir).withColumnsRenamed(
        {"seller_ssn": "ssn", "amount": "total_amount"}
    )
    results = RepairableLookupTable(
        spark, output_dir or new_scratch_path(spark, "results"), SELLER_LOOKUP
    )
    results.store(invoices, sellers)
    results.repair(sellers)
    return results.read().selectExpr(
        "* EXCEPT (total_amount, waited_seconds)", "total_amount", "waited_seconds"
    )


def late_product_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each invoice line with its product as of arrival, then backfill late-arriving products.

    The catalog is polled, so a new product can be sold before it is published. A REPAIRED line uses
    its product's earliest version, which arrived ``waited_seconds`` after it. Returns the full
    table. Reruns against ``output_dir`` add only new lines and repairs.
    """
    column_mapping = {"name": "product_name", "category": "product_category"}
    products = materialize(
        read_product_versions(spark, data_dir).withColumnsRenamed(column_mapping)
    )
    lines = (
        read_invoices(spark, data_dir)
        .selectExpr(
            *LOG_ORDER, "invoice_id", "posexplode_outer(items) AS (item_pos, item)"
        )
        .withColumn("sku", expr(SKU))
        .filter(IS_LINE)
    )
    results = RepairableLookupTable(
        spark, output_dir or new_scratch_path(spark, "lines"), PRODUCT_LOOKUP
    )
    results.store(lines, products)
    results.repair(products)
    return results.read()
