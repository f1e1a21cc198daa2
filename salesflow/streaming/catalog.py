"""Registry that maps each streaming job name to its class and input readers."""

from functools import partial

from salesflow import schemas
from salesflow.sources.folders import watch_documents, watch_request_files, watch_table
from salesflow.sources.topics import TOPIC_SCHEMA, watch_topic
from salesflow.streaming.aggregates import (
    CityLeaderboard,
    FrequentSkus,
    HourlyCountrySales,
    LookupRates,
)
from salesflow.streaming.consumer import ResultConsumer
from salesflow.streaming.end_to_end import SalesFlow, SiteFlow
from salesflow.streaming.grace import SellerGraceLookup
from salesflow.streaming.ingest import (
    InvoiceFileIngest,
    ProductIngest,
    SellerSoapIngest,
)
from salesflow.streaming.kafka import KafkaForwarder
from salesflow.streaming.losses import LostInvoiceMonitor
from salesflow.streaming.monitoring import CounterRates, ErrorBursts
from salesflow.streaming.processor import InvoiceProcessor
from salesflow.streaming.resends import MessageDeduplicator
from salesflow.streaming.upserts import (
    InvoiceStates,
    LatestProducts,
    LatestSellers,
    LineageCatalog,
)

_FILE_INPUT = {"invoice_folder": watch_documents}
_CATALOG_INPUT = {
    "product_rows": partial(watch_table, schema=schemas.PRODUCT_ROWS_SCHEMA)
}
_REQUEST_INPUT = {
    "seller_requests": partial(watch_table, schema=schemas.SELLER_REQUESTS_SCHEMA)
}
_INVOICE_INPUT = {"invoice_topic": watch_topic}
_PRODUCT_INPUT = {"product_topic": watch_topic}
_SELLER_INPUT = {"seller_topic": watch_topic}
_RESULT_INPUT = {"result_topic": watch_topic}
_PUBLISHED_TOPIC_INPUT = {"topic_folder": partial(watch_table, schema=TOPIC_SCHEMA)}
_LINEAGE_INPUT = {
    "lineage_events": partial(watch_table, schema=schemas.LINEAGE_EVENTS_SCHEMA)
}
_METRIC_INPUT = {
    "metric_samples": partial(watch_table, schema=schemas.METRIC_SAMPLES_SCHEMA)
}
_LOG_INPUT = {"log_lines": partial(watch_table, schema=schemas.LOG_LINES_SCHEMA)}

STREAMS = {
    "sales-flow": (SalesFlow, _FILE_INPUT | _CATALOG_INPUT | _REQUEST_INPUT),
    "site-flow": (SiteFlow, _FILE_INPUT | _REQUEST_INPUT),
    "site-flow-from-topic": (SiteFlow, _INVOICE_INPUT | _REQUEST_INPUT),
    "ingest-invoice-files": (InvoiceFileIngest, _FILE_INPUT),
    "ingest-product-rows": (ProductIngest, _CATALOG_INPUT),
    "ingest-seller-requests": (SellerSoapIngest, _REQUEST_INPUT),
    "ingest-seller-files": (SellerSoapIngest, {"request_folder": watch_request_files}),
    "process-invoices": (
        InvoiceProcessor,
        _INVOICE_INPUT | _PRODUCT_INPUT | _SELLER_INPUT,
    ),
    "consume-results": (ResultConsumer, _RESULT_INPUT),
    "forward-to-kafka": (KafkaForwarder, _PUBLISHED_TOPIC_INPUT),
    "latest-products": (LatestProducts, _PRODUCT_INPUT),
    "latest-sellers": (LatestSellers, _SELLER_INPUT),
    "invoice-states": (InvoiceStates, _INVOICE_INPUT),
    "drop-resends": (MessageDeduplicator, _INVOICE_INPUT),
    "wait-for-sellers": (SellerGraceLookup, _INVOICE_INPUT | _SELLER_INPUT),
    "hot-skus": (FrequentSkus, _INVOICE_INPUT),
    "city-leaderboard": (CityLeaderboard, _RESULT_INPUT),
    "hourly-country-sales": (HourlyCountrySales, _RESULT_INPUT),
    "lookup-rates": (LookupRates, _RESULT_INPUT),
    "lineage-catalog": (LineageCatalog, _LINEAGE_INPUT),
    "counter-rates": (CounterRates, _METRIC_INPUT),
    "error-bursts": (ErrorBursts, _LOG_INPUT),
    "lost-invoices": (LostInvoiceMonitor, _LOG_INPUT),
}
