"""Row-by-row Python reference implementation of the data model, used to verify the Spark jobs."""

import copy
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

MISSING = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SELLER_FIELDS = (
    "ssn saleId sellerName city country totalAmount currency saleDate".split()
)


def parse(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        decoder = json.JSONDecoder(parse_float=Decimal, parse_constant=reject_constant)
        source = (payload or "").lstrip(" \t\r\n")
        value, end = decoder.raw_decode(source)
    except ValueError:
        return MISSING
    invalid_suffix_pattern = r"\w" if source[0] in "tfn" else r"[^ \t\r\n]"
    return (
        MISSING
        if source[0] not in '"[{' and re.match(invalid_suffix_pattern, source[end:])
        else value
    )


def decode(payload):
    value = parse(payload)
    return parse(value) if isinstance(value, str) else value


def get(value, path):
    for name in path.split("."):
        value = value.get(name, MISSING) if isinstance(value, dict) else MISSING
    return value


def has_path(value, path):
    return get(value, path) is not MISSING


def text(document, path, null_value=None):
    value = get(document, path)
    if value is MISSING:
        return None
    if value is None:
        return null_value
    if isinstance(value, dict | list):
        return ""
    return json.dumps(value) if isinstance(value, bool) else str(value)


def number(document, path):
    value = get(document, path)
    is_decimal_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    return (
        Decimal(value)
        if is_decimal_string or isinstance(value, int | Decimal)
        else Decimal(0)
    )


def get_items(document, path="items"):
    items = get(document, path)
    return items if isinstance(items, list) else []


def is_blank(value):
    return value is None or all(c.isspace() and c not in "   " for c in value)


def parse_date(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "")
            else None
        )
    except ValueError:
        return None


def sum_money(amounts):
    total = sum((Decimal(str(amount)) for amount in amounts), Decimal(0))
    return float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def build_leaderboard(groups):
    """Rank groups by total amount, descending. ``groups`` maps key tuples to lists of amounts."""
    totals = {key: sum_money(amounts) for key, amounts in groups.items()}
    sorted_keys = sorted(
        totals, key=lambda key: (-totals[key], [(v is None, v or "") for v in key])
    )
    return [(rank, key, totals[key]) for rank, key in enumerate(sorted_keys, 1)]


@dataclass(eq=False)
class Message:
    """A message, file or row with its log position and parsed content (``doc``)."""

    id: int | str
    at: datetime
    doc: object
    key: str | None = None
    payload: str | None = None

    def text(self, path, null_value=None):
        return text(self.doc, path, null_value)

    def number(self, path):
        return number(self.doc, path)

    def is_name(self, path):
        return isinstance(get(self.doc, path), str) and not is_blank(self.text(path))

    @property
    def invoice_id(self):
        return self.text("invoiceId", "null")

    @property
    def ssn(self):
        return self.text("seller.ssn", "null")

    @property
    def status(self):
        return self.text("status", "null")

    @property
    def amount(self):
        return self.number("total")

    @property
    def lines(self):
        """The ``(sku, item)`` pairs for line items that have an ``itemId``."""
        return [
            (text(item, "itemId", "null"), item)
            for item in get_items(self.doc)
            if has_path(item, "itemId")
        ]

    @property
    def month(self):
        return self.at.date().replace(day=1)


NO_VERSION = Message(None, None, MISSING)


def get_version_as_of(versions, key, as_of=None):
    candidates = [
        version
        for version in versions.get(key, [])
        if as_of is None or version.at <= as_of
    ]
    return candidates[-1] if candidates else NO_VERSION


def shred(body):
    def get_text_content(node):
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            return node.data
        return "".join(map(get_text_content, node.childNodes))

    try:
        tree = minidom.parseString((body or b"").decode(errors="replace"))
    except ExpatError:
        return MISSING
    if tree.doctype:
        return MISSING
    first_matches = {
        name: tree.getElementsByTagNameNS("*", name)[:1] for name in SELLER_FIELDS
    }
    return {
        name: "".join(map(get_text_content, elements)).strip(" \t\r\n") or None
        for name, elements in first_matches.items()
    }


def build_result_record(message, products, sellers, as_of):
    """Build the result record for an invoice message, omitting ``processed_at``."""
    if not has_path(message.doc, "invoiceId"):
        reason = "malformed_json" if message.doc is MISSING else "missing_invoice_id"
        return {"status": "ERROR", "error_message": reason, "raw_data": message.payload}

    def enrich(target, prefix, version, field_mapping, null_value):
        target[f"{prefix}_lookup_status"] = (
            "NOT_FOUND" if version is NO_VERSION else "FOUND"
        )
        lookup_fields = {
            f"{prefix}_{alias}": version.text(path, null_value)
            for alias, path in field_mapping.items()
        }
        target.update(
            {name: value for name, value in lookup_fields.items() if value is not None}
        )

    invoice = Message(message.id, message.at, copy.deepcopy(message.doc))
    for sku, line_item in invoice.lines:
        field_mapping = {"name": "name", "category": "category"}
        enrich(
            line_item,
            "product",
            get_version_as_of(products, sku, as_of),
            field_mapping,
            "null",
        )
    if invoice.ssn is not None:
        field_mapping = {"name": "sellerName", "city": "city", "country": "country"}
        enrich(
            invoice.doc["seller"],
            "seller",
            get_version_as_of(sellers, invoice.ssn, as_of),
            field_mapping,
            None,
        )
    record = {
        "original_invoice_id": invoice.invoice_id,
        "status": "PROCESSED",
        "total_amount": (
            Decimal(repr(float(invoice.amount)))
            if has_path(invoice.doc, "total")
            else None
        ),
        "original_status": invoice.status,
        "raw_data": invoice.doc,
    }
    return {name: value for name, value in record.items() if value is not None}


def get_seller_details(record):
    return tuple(
        text(record, f"raw_data.seller.seller_{name}")
        for name in ("name", "city", "country")
    )


def count_lookups(record):
    """Count the product lookup hits and misses across a record's line items."""
    line_items = [
        item for item in get_items(record, "raw_data.items") if has_path(item, "itemId")
    ]
    statuses = [item["product_lookup_status"] for item in line_items]
    return statuses.count("FOUND"), statuses.count("NOT_FOUND")


class Tables:
    """Input tables loaded from a directory, with messages sorted by arrival time and offset."""

    def __init__(self, path):
        self.path = path
        self.rows = cache(
            lambda name: pq.read_table(f"{path}/{name}.parquet").to_pylist()
        )

    def _messages(self, table, deserialize, column="payload"):
        rows = sorted(
            self.rows(table), key=lambda row: (row["arrived_at"], row["offset_no"])
        )
        return [
            Message(
                row["offset_no"],
                row["arrived_at"],
                deserialize(row[column]),
                row["msg_key"],
                row[column],
            )
            for row in rows
        ]

    @cached_property
    def invoice_messages(self):
        return self._messages("invoice_messages", decode)

    @cached_property
    def product_messages(self):
        return self._messages("product_messages", decode)

    @cached_property
    def seller_messages(self):
        return self._messages("seller_messages", shred, "body")

    @cached_property
    def result_messages(self):
        return self._messages("result_messages", parse)

    @cached_property
    def invoices(self):
        return [
            message
            for message in self.invoice_messages
            if has_path(message.doc, "invoiceId")
        ]

    @cached_property
    def current_invoices(self):
        return list({invoice.invoice_id: invoice for invoice in self.invoices}.values())

    @cached_property
    def results(self):
        return [
            message for message in self.result_messages if message.doc is not MISSING
        ]

    @cached_property
    def processed(self):
        return [record for record in self.results if record.status == "PROCESSED"]

    @cached_property
    def products(self):
        keyed_messages = [
            message
            for message in self.product_messages
            if not is_blank(message.text("sku"))
        ]
        return group_by(keyed_messages, lambda message: message.text("sku"))

    @cached_property
    def sellers(self):
        keyed_messages = [
            message
            for message in self.seller_messages
            if not is_blank(message.text("ssn"))
        ]
        return group_by(keyed_messages, lambda message: message.text("ssn"))

    @cached_property
    def catalog(self):
        rows = sorted(
            self.rows("product_rows"), key=lambda row: (row["created_at"], row["id"])
        )
        versions = [
            Message(row["id"], row["created_at"].replace(tzinfo=UTC), row)
            for row in rows
        ]
        return group_by(
            [v for v in versions if not is_blank(v.doc["sku"])], lambda v: v.doc["sku"]
        )

    @cached_property
    def file_records(self):
        """The result record for each accepted file, keyed by file name."""
        accepted_files = [
            Message(
                row["file_name"],
                row["modified_at"],
                decode(row["content"]),
                None,
                row["content"],
            )
            for row in self.rows("invoice_files")
            if row["file_name"].endswith(".json")
            and parse(row["content"]) is not MISSING
        ]
        return {
            file.id: build_result_record(file, self.catalog, self.sellers, file.at)
            for file in accepted_files
        }
