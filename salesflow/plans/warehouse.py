"""Star schema of invoice line facts with SCD Type 2 product and seller dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, struct

from salesflow.frames import literal_frame, run_concurrently
from salesflow.functions import variants
from salesflow.functions.money import to_whole_cents
from salesflow.functions.times import utc_day
from salesflow.operators.joins import asof_join, lookup_join, semi_join
from salesflow.operators.ranking import LOG_ORDER, compute_split_points, keep_last
from salesflow.operators.sequences import (
    BlockPartitioning,
    next_non_null,
    with_window_measures,
)
from salesflow.operators.timelines import apply_with_skew_handling
from salesflow.plans.loads import filter_id_range, get_incremental_rows
from salesflow.records.invoices import SKU, parse_invoices
from salesflow.records.products import extract_product_versions
from salesflow.records.sellers import read_seller_messages, extract_seller_versions
from salesflow.scratch import materialize, new_scratch_path, short_lived_scratch
from salesflow.sources.tables import read_payloads
from salesflow.storage.tables import BatchTable, MergeOnReadTable

UNKNOWN_KEY = -1

_FACTS_SCHEMA = """invoice_id STRING, item_pos INT, arrived_at TIMESTAMP, offset_no BIGINT,
    currency STRING, sku STRING, ssn STRING, quantity DOUBLE, gross_cents DOUBLE,
    discount_cents DOUBLE, product_key BIGINT, seller_key BIGINT, load BIGINT"""
_TOPICS = ("invoices", "products", "sellers")
_HIGH_WATER_MARKS_SCHEMA = ", ".join(f"{topic} BIGINT" for topic in _TOPICS)

_QUANTITY, _PRICE = (
    variants.number("item", name) for name in ("quantity", "unitPrice")
)
_LINES = f"""filter(
    transform(items, (item, i) -> (i AS item_pos, {SKU} AS sku, {_QUANTITY} AS quantity,
        {to_whole_cents(f"{_QUANTITY} * {_PRICE}")} AS gross_cents)),
    line -> line.sku IS NOT NULL)"""


class Dimension:
    """SCD Type 2 dimension with one row per version, plus an unknown member.

    ``name`` is the natural key column and ``key`` is the surrogate key column. The surrogate key is
    the version's offset, so it does not depend on how the input is split into loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, key: str, attributes: list[str]
    ):
        self._name = name
        self._key = key
        self._values = attributes
        self._schema = f"""{key} BIGINT, {" STRING, ".join([name, *attributes])} STRING,
            valid_from TIMESTAMP, valid_to TIMESTAMP, load BIGINT"""
        self._table = MergeOnReadTable(
            spark, path, self._schema, partial(keep_last, keys=[key], order=["load"])
        )

    def read(self) -> DataFrame:
        """Return all dimension rows."""
        return self._table.read().drop("load")

    def add(self, load_id: int, versions: DataFrame) -> None:
        """Upsert new versions and update ``valid_to`` on the rows they supersede."""

        def with_end_times(df: DataFrame, partitioning: BlockPartitioning) -> DataFrame:
            return with_window_measures(
                df,
                [self._name],
                partitioning,
                LOG_ORDER,
                ends=next_non_null("arrived_at"),
            )

        existing = semi_join(self._versions(), versions, [self._name]).withColumn(
            "old", lit(True)
        )
        timeline = existing.unionByName(versions, allowMissingColumns=True)
        changed = (
            apply_with_skew_handling(timeline, [self._name], with_end_times)
            .filter("old IS NULL OR NOT ends <=> valid_to")
            .selectExpr(
                f"offset_no AS {self._key}",
                self._name,
                *self._values,
                "arrived_at AS valid_from",
                "ends AS valid_to",
            )
        )
        unknown = literal_frame(
            versions.sparkSession, [{self._key: UNKNOWN_KEY}], self._schema
        )
        upserts = changed.unionByName(unknown.drop("load"))
        self._table.put(load_id, upserts.selectExpr("*", f"{load_id}L AS load"))

    def link(self, facts: DataFrame) -> DataFrame:
        """Assign each fact the surrogate key that was valid when its invoice arrived."""
        versions = self._versions().select(self._name, *LOG_ORDER)
        joined = asof_join(facts, versions, [self._name], "member")
        surrogate_key = coalesce("member.offset_no", lit(UNKNOWN_KEY))
        return joined.withColumn(self._key, surrogate_key).drop("member")

    def mark_affected(self, facts: DataFrame, versions: DataFrame) -> DataFrame:
        """Set ``affected`` on facts that arrived at or after a new version of their natural key."""
        earliest = versions.groupBy(self._name).agg(
            F.min("arrived_at").alias("earliest")
        )
        joined = lookup_join(facts, earliest, [self._name])
        is_affected = expr("affected OR arrived_at >= earliest")
        return joined.withColumn("affected", is_affected).drop("earliest")

    def describe(self, facts: DataFrame) -> DataFrame:
        """Join the dimension attributes onto the facts."""
        return lookup_join(
            facts, self.read().select(self._key, *self._values), [self._key]
        )

    def check(self, facts: DataFrame) -> None:
        """Check referential integrity: raise unless each fact matches exactly one dimension row."""
        unique_keys = self.read().groupBy(self._key).count().filter("count = 1")
        if (
            not facts.select(self._key)
            .distinct()
            .join(unique_keys, self._key, "anti")
            .isEmpty()
        ):
            raise ValueError(f"some {self._key} has no member, or several")

    def _versions(self) -> DataFrame:
        known = self.read().filter(col(self._name).isNotNull())
        return known.withColumnsRenamed(
            {self._key: "offset_no", "valid_from": "arrived_at"}
        )


class SalesWarehouse:
    """Incrementally loads three topics into ``facts``, ``products`` and ``sellers`` in ``folder``.

    Each load records its high-water marks first and writes the facts last, so the next load can
    resume a failed one and reruns are idempotent. Only new invoices and those affected by a
    late-arriving dimension version are written. All facts of an invoice are replaced together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.products = Dimension(
            spark, f"{folder}/products", "sku", "product_key", ["name", "category"]
        )
        self.sellers = Dimension(
            spark,
            f"{folder}/sellers",
            "ssn",
            "seller_key",
            ["seller_name", "city", "country"],
        )
        self._facts = MergeOnReadTable(
            spark, f"{folder}/facts", _FACTS_SCHEMA, _filter_latest_invoice_facts
        )
        self._marks = BatchTable(spark, f"{folder}/marks", _HIGH_WATER_MARKS_SCHEMA)
        self._spark = spark

    def facts(self) -> DataFrame:
        """Return one row per line item of each invoice's latest message, with dimension keys."""
        return self._facts.read().filter("item_pos IS NOT NULL")

    def load(
        self, invoices: DataFrame, products: DataFrame, sellers: DataFrame
    ) -> None:
        """Load the messages above each topic's high-water mark."""
        topics = (invoices, products, sellers)
        for pending_load_id in self._marks.batches(after=self._facts.last_batch()):
            self._run(pending_load_id, topics)
        load_id = self._marks.next_batch()
        previous_marks = self._marks_before(load_id)
        max_offsets = (
            get_incremental_rows(df, mark, None, "offset_no")[1]
            for df, mark in zip(topics, previous_marks)
        )
        new_marks = tuple(
            old if new is None else new for old, new in zip(previous_marks, max_offsets)
        )
        if new_marks != previous_marks:
            marks_df = literal_frame(
                self._spark, [dict(zip(_TOPICS, new_marks))], _HIGH_WATER_MARKS_SCHEMA
            )
            self._marks.append(load_id, marks_df)
            self._run(load_id, topics)

    def _marks_before(self, load_id: int) -> tuple[int | None, ...]:
        return tuple(self._marks.before(load_id).first() or [None] * len(_TOPICS))

    def _run(self, load_id: int, topics: tuple[DataFrame, ...]) -> None:
        offset_ranges = zip(
            topics, self._marks_before(load_id), self._marks_before(load_id + 1)
        )
        invoices, products, sellers = (
            (
                df.limit(0)
                if upper is None
                else filter_id_range(df, "offset_no", lower, upper)
            )
            for df, lower, upper in offset_ranges
        )

        def update_dimension(dimension: Dimension, versions: DataFrame) -> DataFrame:
            versions = materialize(versions)
            dimension.add(load_id, versions)
            return versions

        with short_lived_scratch(self._spark):
            products, sellers = run_concurrently(
                self._spark,
                lambda: update_dimension(
                    self.products, extract_product_versions(products)
                ),
                lambda: update_dimension(
                    self.sellers, extract_seller_versions(sellers)
                ),
            )
            existing = self._facts.read()
            flagged = self.products.mark_affected(
                existing.selectExpr("*", "false affected"), products
            )
            affected = self.sellers.mark_affected(flagged, sellers).filter("affected")
            lines = semi_join(existing, affected, ["invoice_id"]).unionByName(
                build_invoice_lines(invoices), allowMissingColumns=True
            )
            keyed_lines = self.sellers.link(self.products.link(lines))
            facts = materialize(
                _filter_latest_invoice_facts(
                    keyed_lines.withColumn("load", expr(f"{load_id}L"))
                )
            )
            checks = (
                partial(dim.check, facts) for dim in (self.products, self.sellers)
            )
            run_concurrently(self._spark, *checks)
            self._facts.put(load_id, facts)


def build_invoice_lines(messages: DataFrame) -> DataFrame:
    """Return the line items of each invoice's latest message, with the discount allocated pro rata.

    Allocations are differences of rounded running totals, so they are whole cents and sum exactly
    to the discount. An invoice with no line items yields a tombstone row with a null ``item_pos``,
    so its older facts are still replaced.
    """
    invoices = parse_invoices(messages).selectExpr(
        "invoice_id",
        *LOG_ORDER,
        "currency",
        "seller_ssn AS ssn",
        f"{to_whole_cents('zeroifnull(discount)')} AS discount",
        f"{_LINES} AS lines",
    )
    lines = keep_last(invoices, ["invoice_id"]).selectExpr(
        "* EXCEPT (lines)",
        "exists(lines, line -> line.gross_cents != 0) AS priced",
        "inline_outer(lines)",
    )
    line_window = Window.partitionBy("invoice_id").orderBy("item_pos")
    weight = expr("IF(priced, abs(gross_cents), 1)")
    total_weight = F.sum(weight).over(Window.partitionBy("invoice_id"))
    running_discount = F.round(
        col("discount") * (F.sum(weight).over(line_window) / total_weight)
    )
    cumulative = lines.withColumn("so_far", running_discount)
    allocation = col("so_far") - lag("so_far", 1, 0).over(line_window)
    return cumulative.withColumn("discount_cents", allocation).drop(
        "so_far", "priced", "discount"
    )


def sales_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Load a star schema from the three topics and return its facts with dimension attributes.

    Returns one row per line item of each invoice's latest message. The invoice discount is
    allocated in whole cents, in proportion to each line's absolute gross amount. Each line
    references the product and seller versions that were valid when the invoice arrived, even if
    they are delivered in a later load, and falls back to the unknown member. The tables are stored
    in ``output_dir``.
    """
    warehouse = SalesWarehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse")
    )
    topics = [
        read_payloads(spark, data_dir, f"{entity}_messages")
        for entity in ("invoice", "product")
    ]
    topics.append(read_seller_messages(spark, data_dir))
    for bounds in zip(*(compute_split_points(df, "offset_no", loads) for df in topics)):
        warehouse.load(
            *(
                filter_id_range(df, "offset_no", None, upper)
                for df, upper in zip(topics, bounds)
            )
        )
    warehouse.load(*topics)
    denormalized = warehouse.sellers.describe(
        warehouse.products.describe(warehouse.facts())
    )
    return denormalized.withColumn("day", utc_day("arrived_at")).selectExpr(
        "invoice_id",
        "item_pos",
        "day",
        "currency",
        "sku",
        "quantity",
        "gross_cents / 100 AS gross_amount",
        "discount_cents / 100 AS discount_amount",
        "(gross_cents - discount_cents) / 100 AS net_amount",
        "product_key",
        "name AS product_name",
        "category",
        "seller_key",
        "seller_name AS salesman",
        "city",
        "country",
    )


def _filter_latest_invoice_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts of each invoice's latest message, from the latest load that wrote them."""
    recency = struct(*LOG_ORDER, "load")
    is_latest = recency == F.max(recency).over(Window.partitionBy("invoice_id"))
    return facts.withColumn("is_last", is_latest).filter("is_last").drop("is_last")
