"""Small edge-case input tables with timestamp ties, late-arriving rows, hot keys and wrong types.

All data is synthetic, including the SSNs and the deliberately malformed payloads.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from salesflow.monitoring.series import (
    ERROR_COUNTER,
    POLL_TIME,
    RUNNING_RATIO,
    WRITE_COUNTER,
)
from salesflow.sources.topics import INVOICE_TOPIC, RESULT_TOPIC
from tests.support import at, make_soap_envelope

ABSENT = object()
SKUS = (
    ["HOT"] * 6
    + [f"P-{n}" for n in range(9)]
    + ["p-1", " P-2", "nowhere", "7", 7, None, "é"]
)
SSNS = (
    ["S-0"] * 6
    + [f"S-{n}" for n in range(1, 10)]
    + ["S-1 ", "null", "12", "", None, 12]
)
CITIES = ["Aster", "Aster", "ASTER", "Aster ", "Bél", "Bél", "\U0001f600", "Ａ", None]
NAMES = ["Ann", "Ann", 'Bo "B" \\', "Cy\n", "Δ", None]
COUNTRIES = ["XA", "XA", "XB", "xa", None]
AMOUNTS = [0.1, 0.2, 1.005, 2.675, -3.5, 0, 10, 10, 1500.25, 987654321.01]
EDGE_CASE_NUMBERS = [
    "12.5",
    "-4",
    "1e3",
    " 5",
    "NaN",
    "3,50",
    "",
    True,
    False,
    None,
    [1],
    {"a": 1},
    ABSENT,
]
DATES = [
    "2025-03-04",
    "2025-01-31",
    "2024-12-01",
    "2025-04-09",
    "2025-02-20",
    "2025-06-01",
]
EDGE_CASE_DATES = [
    "2025-02-30",
    "2025-3-4",
    "2025-03-04 ",
    "2025-03-04\n",
    20250304,
    None,
    ABSENT,
]
BROKEN_JSON = [
    None,
    "",
    " \n",
    "{",
    '{"invoiceId":"cut',
    "{'invoiceId':1}",
    '{"a":NaN}',
    '"text"',
    '""',
]
EDGE_CASE_JSON = [
    "null",
    "17",
    "true",
    "[]",
    '[{"invoiceId":"x"}]',
    '{"InvoiceID":"x"}',
    "{}",
    '"17"',
]
MALFORMED_XML = [
    None,
    b"",
    b'{"ssn":"S-1","city":"Json"}',
    b'<!DOCTYPE r [<!ENTITY e "S-1">]><r><ssn>&e;</ssn></r>',
    b"<x:r><ssn>S-1</ssn></x:r>",
    b"<r><ssn>S-1</ssn></r>tail",
    b"<r><ssn>S-1</r>",
]
EDGE_CASE_XML = [
    b"<r><ssn> </ssn><ssn>S-1</ssn><city>Second</city></r>",
    "<r><ssn> </ssn></r>".encode(),
    b"<r><ssn>\n\tS-2 </ssn><city><city>In</city><!-- c --><![CDATA[<&>]]>&#233;</city></r>",
    b'<?xml version="1.0" encoding="ISO-8859-1"?><r><ssn>S-3</ssn><city>A\xffB\xc3\xa9</city></r>',
]

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_MESSAGE_COLUMNS = {
    "offset_no": _LONG,
    "msg_key": _TEXT,
    "payload": _TEXT,
    "arrived_at": _TIME,
}
_FIELDS_TYPE = pa.list_(pa.struct({"name": _TEXT, "type": _TEXT}))
_DATASETS_TYPE = pa.list_(
    pa.struct({"namespace": _TEXT, "name": _TEXT, "fields": _FIELDS_TYPE})
)
COLUMNS = {
    "invoice_messages": _MESSAGE_COLUMNS,
    "product_messages": _MESSAGE_COLUMNS,
    "result_messages": _MESSAGE_COLUMNS,
    "seller_messages": {
        "offset_no": _LONG,
        "msg_key": _TEXT,
        "body": pa.binary(),
        "arrived_at": _TIME,
    },
    "invoice_files": {"file_name": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "product_rows": {"id": _LONG}
    | dict.fromkeys(["sku", "name", "category"], _TEXT)
    | {
        "price_usd": pa.decimal128(12, 2),
        "stock": pa.int32(),
        "created_at": pa.timestamp("us"),
    },
    "stored_results": {"id": _LONG}
    | dict.fromkeys(["invoice_id", "salesman", "city", "country", "status"], _TEXT)
    | {"total_amount": pa.float64(), "processed_at": _LONG},
    "lineage_events": {"run_id": _TEXT, "event_type": _TEXT, "event_time": _TIME}
    | {
        "job_namespace": _TEXT,
        "job_name": _TEXT,
        "inputs": _DATASETS_TYPE,
        "outputs": _DATASETS_TYPE,
    },
    "metric_samples": {"ts": _TIME}
    | dict.fromkeys(["metric", "connector", "task"], _TEXT)
    | {"reading": pa.float64()},
    "log_lines": {"ts": _TIME, "labels": pa.map_(_TEXT, _TEXT), "line": _TEXT},
    "exchange_rates": {"quote_id": _LONG, "currency": _TEXT, "rate_date": pa.date32()}
    | {"units_per_usd": pa.decimal128(18, 6)},
    "topic_deliveries": {"delivery_id": _LONG, "topic": _TEXT}
    | {"partition_no": _LONG, "offset_no": _LONG, "arrived_at": _TIME},
}


def write(folder, tables):
    """Write all input tables as Parquet and return the folder. Those not in ``tables`` are empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed):
    generator = _TableGenerator(seed)
    return {name: list(getattr(generator, name)()) for name in COLUMNS}


def add_skew(tables):
    """Skew each table by duplicating one row until the duplicates make up a third of the table.

    In tables with a file name, offset or ``id`` column, each duplicate gets a new identifier.
    """

    def duplicate_row(columns, row, index):
        if "file_name" in columns:
            return f"copy-{index}.json", *row[1:]
        return (
            (10**7 + index * 1000, *row[1:])
            if {"offset_no", "id"} & columns.keys()
            else row
        )

    return {
        name: rows
        + [
            duplicate_row(COLUMNS[name], rows[1], index)
            for index in range(len(rows) // 2)
        ]
        for name, rows in tables.items()
    }


def _drop_absent_fields(**fields):
    return {name: value for name, value in fields.items() if value is not ABSENT}


class _TableGenerator(random.Random):
    def time(self):
        """Sample a timestamp from a coarse grid so many tie or are exactly an hour or day apart."""
        jitter = self.choice([0, 0, 0, 0, 1, -1, 3_600_000_000])
        return at(hours=12 * self.randrange(80), microseconds=jitter)

    def mostly(self, common_values, edge_cases):
        return self.choice(common_values if self.random() < 0.8 else edge_cases)

    def encoded(self, document):
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        double_encoded = json.dumps(text)
        edge_cases = [
            double_encoded,
            double_encoded,
            f" \n{double_encoded}",
            json.dumps(double_encoded),
            f"{text} tail",
            '{"total":1,' + text[1:],
        ]
        return self.mostly([text], edge_cases)

    def topic(self, payloads):
        self.shuffle(payloads)
        for index, payload in enumerate(payloads):
            yield index * 3001 - 9000, self.choice(
                ["k1", "k2", None]
            ), payload, self.time()

    def item(self, **extra):
        line_item = _drop_absent_fields(
            itemId=self.mostly(SKUS, [*SKUS, ABSENT, {"a": 1}, True]),
            quantity=self.mostly([1, 2, 3, -1, 0.5], EDGE_CASE_NUMBERS),
            unitPrice=self.mostly([9.99, 9.995, 10, 12.5], EDGE_CASE_NUMBERS),
            product_name=self.mostly([ABSENT], ["Own", "[own]", None, 5]),
            product_category=self.mostly([ABSENT], ["own", [1]]),
            **extra,
        )
        return self.mostly([line_item], [line_item] * 6 + [None, 7, "P-1", [line_item]])

    def invoice(self, seller_extra=(), item_extra_factory=dict):
        items = [
            self.item(**item_extra_factory())
            for _ in range(self.choice([0, 1, 1, 2, 3, 5, 25]))
        ]
        seller = _drop_absent_fields(
            ssn=self.mostly(SSNS, [*SSNS, ABSENT, ABSENT, []]),
            seller_city=self.mostly([ABSENT], ["Own city", None]),
            seller_lookup_status=self.mostly([ABSENT], ["FOUND"]),
        ) | dict(seller_extra)
        return _drop_absent_fields(
            invoiceId=self.mostly(
                [f"I-{self.randrange(260)}"], ["I-0", "I-1", 7, "7", None, ABSENT]
            ),
            issueDate=self.mostly(DATES, EDGE_CASE_DATES),
            dueDate=self.mostly(DATES, EDGE_CASE_DATES),
            currency=self.mostly(["USD", "USD", "EUR"], ["usd", None, ABSENT, {}]),
            status=self.mostly(["PAID", "PENDING", "OVERDUE"], ["paid", None, ABSENT]),
            seller=self.mostly([seller], [seller, seller, "S-1", None, ABSENT]),
            buyer=self.mostly(
                [{"ssn": self.choice([*SSNS, f"B-{self.randrange(40)}"])}], [ABSENT, {}]
            ),
            items=self.mostly([items], [items, items, ABSENT, None, {"itemId": "HOT"}]),
            subtotal=self.mostly([10, 10.005, 10.006, 25], EDGE_CASE_NUMBERS),
            discount=self.mostly([0, 0, 15], EDGE_CASE_NUMBERS),
            total=self.mostly(AMOUNTS, EDGE_CASE_NUMBERS),
            notes=self.choice([ABSENT, None, "", '{"not": "json"', "né\t\U0001f600"]),
            extra=self.mostly(
                [ABSENT], [{"a.b": 1, "": {"deep": [[{"x": [None, 1.5]}]]}}, {"a": {}}]
            ),
        )

    def invoice_messages(self):
        payloads = [self.encoded(self.invoice()) for _ in range(330)]
        chain = [
            {
                "invoiceId": f"C-{n}",
                "seller": {"ssn": f"L-{n}"},
                "buyer": {"ssn": f"L-{n + step}"},
            }
            for n, step in [*((n, 1) for n in range(12)), (50, 0)]
        ]
        updates = [
            {"invoiceId": "U", "status": status} for status in ("PENDING", "PAID")
        ]
        duplicates = payloads[:10] * 2 + payloads[:1] * 40 + [None, ""] * 4
        return self.topic(
            payloads
            + duplicates
            + [*map(json.dumps, chain + updates)]
            + BROKEN_JSON
            + EDGE_CASE_JSON
        )

    def invoice_files(self):
        contents = (
            [self.encoded(self.invoice()) for _ in range(90)]
            + BROKEN_JSON[1:]
            + EDGE_CASE_JSON
        )
        for index, content in enumerate(contents + contents[:5]):
            suffix = self.mostly(
                [".json"], [".json", " copy.json", ".JSON", ".json.tmp", ".json\n"]
            )
            yield f"_{index}{suffix}", self.time(), content

    def product_messages(self):
        products = (
            _drop_absent_fields(
                sku=self.mostly(
                    SKUS[:14], ["7", 7, "null", "é", "", " ", " ", None, ABSENT, []]
                ),
                name=self.mostly(["Bolt", "Nut"], [None, ABSENT, 5]),
                category=self.mostly(["metal", "wood"], [None, ABSENT, {}]),
            )
            for _ in range(70)
        )
        return self.topic([*map(self.encoded, products), *BROKEN_JSON, *EDGE_CASE_JSON])

    def product_rows(self):
        for index in range(90):
            yield (
                index * 3 - 6,
                self.mostly(SKUS[:13] + ["P-8"], ["", " \t", " ", "p-1", "null"]),
                self.mostly(["Bolt", "Nut"], ["", 'Né "x"']),
                self.mostly(["metal", "wood"], ["", " "]),
                Decimal(self.choice(["0.00", "10.00", "10.00", "12.50"])),
                self.randrange(-2, 9),
                self.time().replace(tzinfo=None)
                + timedelta(hours=self.choice([0, 0, 2.5])),
            )

    def seller_messages(self):
        requests = [
            make_soap_envelope(
                header=self.mostly([""], ["<w:country>HD</w:country>"]),
                ssn=self.choice([*SSNS[:14], "null", "12", None]),
                saleId=self.choice(["a", "b", "c", None]),
                sellerName=self.mostly(["Ann"], NAMES),
                city=self.mostly(CITIES[:3], CITIES),
                country=self.mostly(["XA"], COUNTRIES),
                totalAmount=self.choice(["10.10", "-0.005", "1e2", "true", None]),
                currency=self.choice(["USD", "EUR", None]),
                saleDate=self.mostly(DATES, ["2025-02-30", None]),
            ).encode()
            for _ in range(90)
        ]
        return self.topic(requests + MALFORMED_XML + EDGE_CASE_XML)

    def result_messages(self):
        def make_lookup_status():
            return {
                "product_lookup_status": self.mostly(
                    ["FOUND"], ["NOT_FOUND", "found", ABSENT]
                )
            }

        for offset, key, payload_override, arrived_at in self.topic(
            [ABSENT] * 160 + BROKEN_JSON + EDGE_CASE_JSON
        ):
            millis = int(arrived_at.timestamp()) * 1000 - self.choice(
                [-5, 900, 3_600_000, 3_600_001]
            )
            seller = _drop_absent_fields(
                seller_lookup_status=self.mostly(["FOUND"], ["NOT_FOUND", None]),
                seller_name=self.choice(NAMES),
                seller_city=self.mostly(CITIES, [ABSENT, None, 5]),
                seller_country=self.choice(COUNTRIES),
            )
            record = _drop_absent_fields(
                original_invoice_id=self.mostly(["I-1", "I-2"], [7, None, ABSENT]),
                processed_at=self.mostly(
                    [millis],
                    [str(millis), millis + 0.5, f"{millis}.9", *EDGE_CASE_NUMBERS],
                ),
                status=self.mostly(["PROCESSED"], ["ERROR", "processed", None, ABSENT]),
                total_amount=self.mostly(AMOUNTS, EDGE_CASE_NUMBERS),
                raw_data=self.mostly(
                    [self.invoice(seller, make_lookup_status)],
                    ['{"seller":{"seller_city":"T"}}'],
                ),
            )
            yield offset, key, (
                self.encoded(record) if payload_override is ABSENT else payload_override
            ), arrived_at

    def stored_results(self):
        for index in range(300):
            yield (
                index * 2 - 10,
                self.mostly([f"I-{self.randrange(200)}"], [None, "I-0"]),
                self.choice(NAMES),
                self.choice(CITIES),
                self.choice(COUNTRIES),
                self.mostly(["PROCESSED"], ["ERROR", None]),
                float(self.choice(AMOUNTS)),
                self.mostly(
                    [int(self.time().timestamp() * 1000)], [0, -1, 1_750_000_000_000]
                ),
            )
        for index, (name, amount) in enumerate(
            [("Tie", 5.0), ("Too", 5.004), ("Low", -10.004)]
        ):
            yield 1000 + index, None, name, name, "XZ", "PROCESSED", amount, 1_741_000_000_000

    def dataset(self, name):
        paths = [
            "invoiceId",
            "seller.ssn",
            "extra.a.b",
            "extra..deep",
            "items.itemId",
            "raw_data.notes",
        ]
        fields = [
            self.mostly(
                [{"name": self.choice([*paths, None]), "type": self.choice("AB")}],
                [None, {"name": "status", "type": None}],
            )
            for _ in range(self.choice([0, 2, 6]))
        ]
        dataset = {
            "namespace": self.mostly(["a"], ["b"]),
            "name": name,
            "fields": self.mostly([fields], [None]),
        }
        return self.mostly([dataset], [dataset] * 4 + [None, dataset | {"name": None}])

    def lineage_events(self):
        dataset_names = [INVOICE_TOPIC, RESULT_TOPIC, *(f"d{n:02}" for n in range(28))]
        jobs = [([n], [n + 1]) for n in range(20)]
        jobs += [
            ([5], [3]),
            ([9], [9]),
            ([0, 12], [11, 22, 23]),
            ([], [25]),
            ([26], []),
        ]
        for index, (inputs, outputs) in enumerate(jobs):
            for _ in range(14 if index < 2 else 6):
                event = (
                    f"run-{self.randrange(4)}",
                    self.choice(
                        ["START", "START", "RUNNING", "RUNNING", "COMPLETE", "start"]
                    ),
                    at(minutes=40 * self.randrange(8)),
                    self.mostly(["site"], ["site", "Site"]),
                    f"job-{index}",
                    self.mostly(
                        [[self.dataset(dataset_names[n]) for n in inputs]], [None, []]
                    ),
                    [
                        self.dataset(dataset_names[n])
                        for n in outputs * self.choice([1, 1, 2])
                    ],
                )
                yield from [event] * self.choice([1, 1, 1, 2])

    def metric_samples(self):
        for metric in (WRITE_COUNTER, ERROR_COUNTER, POLL_TIME, RUNNING_RATIO, "other"):
            for connector, task in [("c", "0"), ("c", None), (None, None)]:
                seconds, counter = 0, 0.0
                for _ in range(260 if task else 60):
                    seconds += self.mostly([15], [0, 0, 7.5, 0.000001, 60, 61, 61, 700])
                    counter = self.mostly(
                        [counter + 1, counter + 2.5], [counter, counter, 0.0, 1.0]
                    )
                    gauge = self.mostly([1.0, 2.0, 3.0], [6.0, 6.5, 40.0])
                    reading = (
                        counter if metric in (WRITE_COUNTER, ERROR_COUNTER) else gauge
                    )
                    edge_cases = [reading] * 6 + [
                        float("nan"),
                        float("inf"),
                        float("-inf"),
                    ]
                    yield at(seconds=seconds), metric, connector, task, self.mostly(
                        [reading], edge_cases
                    )

    def log_lines(self):
        for _ in range(300):
            labels = _drop_absent_fields(
                job=self.mostly(["docker"], ["Docker", "docker2", None, ABSENT]),
                container=self.choice(["a", "a", "b", ABSENT]),
                level=self.choice(
                    ["error", "ERROR", "Error", "errors", "error\n", "info", ABSENT]
                ),
            )
            message = f"t - app - {self.choice(['enriched', 'stored'])} invoice=I-{self.randrange(60)}"
            line = self.mostly(
                [message],
                [
                    "",
                    f"{message}\n",
                    f"{message}_",
                    message.upper(),
                    f"{message} {message}x",
                ],
            )
            timestamp = at(
                seconds=30 * self.randrange(90), microseconds=self.choice([0, 0, 1])
            )
            yield from [
                (timestamp, self.mostly([labels], [labels, None]), line)
            ] * self.choice([1, 1, 2])

    def exchange_rates(self):
        for index in range(200):
            currency = self.choice(["EUR", "EUR", "BRL", " eur", "USD", " ", None])
            rate_date = self.mostly([at(days=self.randrange(-9, 120)).date()], [None])
            rate = self.mostly([Decimal(self.randrange(1, 900)) / 100], [None, 0, -1])
            yield 2 * index, currency, rate_date, rate

    def topic_deliveries(self):
        for index in range(400):
            offset = self.choice([0, 32_750, 2**40]) + index // 10 + self.randrange(3)
            yield 2 * index, self.choice("aab"), self.randrange(2), offset, at()
