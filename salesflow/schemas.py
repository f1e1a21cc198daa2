"""Schemas of the input tables and of the message payloads."""

MESSAGES_SCHEMA = (
    "offset_no BIGINT, msg_key STRING, payload STRING, arrived_at TIMESTAMP"
)

INVOICE_FILES_SCHEMA = "file_name STRING, modified_at TIMESTAMP, content STRING"

PRODUCT_ROWS_SCHEMA = """
    id BIGINT, sku STRING, name STRING, category STRING, price_usd DECIMAL(12,2), stock INT,
    created_at TIMESTAMP_NTZ"""

SELLER_REQUESTS_SCHEMA = (
    "offset_no BIGINT, msg_key STRING, body BINARY, arrived_at TIMESTAMP"
)

STORED_RESULTS_SCHEMA = """
    id BIGINT, invoice_id STRING, salesman STRING, city STRING, country STRING, status STRING,
    total_amount DOUBLE, processed_at BIGINT"""

# The consumer also records each row's source message and its product lookup hit and miss counts.
RESULT_TABLE_SCHEMA = f"""{STORED_RESULTS_SCHEMA},
    offset_no BIGINT, msg_key STRING, arrived_at TIMESTAMP,
    lines_found BIGINT, lines_missed BIGINT"""

DATASETS_TYPE = """ARRAY<STRUCT<
    namespace: STRING, name: STRING, fields: ARRAY<STRUCT<name: STRING, type: STRING>>>>"""

LINEAGE_EVENTS_SCHEMA = f"""
    run_id STRING, event_type STRING, event_time TIMESTAMP, job_namespace STRING,
    job_name STRING, inputs {DATASETS_TYPE}, outputs {DATASETS_TYPE}"""

METRIC_SAMPLES_SCHEMA = (
    "ts TIMESTAMP, metric STRING, connector STRING, task STRING, reading DOUBLE"
)

LOG_LINES_SCHEMA = "ts TIMESTAMP, labels MAP<STRING, STRING>, line STRING"

EXCHANGE_RATES_SCHEMA = (
    "quote_id BIGINT, currency STRING, rate_date DATE, units_per_usd DECIMAL(18,6)"
)

TOPIC_DELIVERIES_SCHEMA = """
    delivery_id BIGINT, topic STRING, partition_no BIGINT, offset_no BIGINT, arrived_at TIMESTAMP"""

TABLE_SCHEMAS = {
    "invoice_messages": MESSAGES_SCHEMA,
    "invoice_files": INVOICE_FILES_SCHEMA,
    "product_rows": PRODUCT_ROWS_SCHEMA,
    "product_messages": MESSAGES_SCHEMA,
    "seller_messages": SELLER_REQUESTS_SCHEMA,
    "result_messages": MESSAGES_SCHEMA,
    "stored_results": STORED_RESULTS_SCHEMA,
    "lineage_events": LINEAGE_EVENTS_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "exchange_rates": EXCHANGE_RATES_SCHEMA,
    "topic_deliveries": TOPIC_DELIVERIES_SCHEMA,
}

# The known fields of the JSON payloads. Payloads may contain additional fields.
INVOICE_DOCUMENT_SCHEMA = """
    invoiceId STRING, issueDate STRING, dueDate STRING, currency STRING, status STRING,
    seller STRUCT<ssn: STRING, email: STRING>, buyer STRUCT<ssn: STRING, email: STRING>,
    items ARRAY<STRUCT<itemId: STRING, quantity: DOUBLE, unitPrice: DOUBLE>>,
    subtotal DOUBLE, discount DOUBLE, total DOUBLE, paymentMethod STRING, notes STRING"""

# raw_data is the invoice enriched with lookup fields, or the text of a rejected message.
RESULT_DOCUMENT_SCHEMA = """
    original_invoice_id STRING, processed_at BIGINT, status STRING, total_amount DOUBLE,
    original_status STRING, error_message STRING, raw_data VARIANT,
    `raw_data.seller` STRUCT<seller_lookup_status: STRING,
        seller_name: STRING, seller_city: STRING, seller_country: STRING>,
    `raw_data.items` ARRAY<STRUCT<product_lookup_status: STRING,
        product_name: STRING, product_category: STRING>>"""
