"""Registry of jobs that run on a directory of input tables, indexed by category and by name.

Each job takes a Spark session and the directory path, and returns a DataFrame.
"""

from salesflow.lineage.datasets import (
    lineage_dataset_fields,
    lineage_schema_changes,
    lineage_stale_fields,
)
from salesflow.lineage.export import lineage_event_export
from salesflow.lineage.graph import lineage_downstream_impact, lineage_rebuild_order
from salesflow.lineage.reporting import lineage_run_reporting
from salesflow.lineage.runs import lineage_output_freshness, lineage_run_summary
from salesflow.models.anomalies import invoice_anomaly_scores
from salesflow.models.categories import product_category_model
from salesflow.models.forecast import city_sales_forecast
from salesflow.models.overdue import overdue_risk_model
from salesflow.models.recommendations import buyer_recommendations
from salesflow.models.segments import seller_segments
from salesflow.monitoring.alerts import connector_incidents, poll_time_spikes
from salesflow.monitoring.dashboard import (
    connector_dashboard,
    connector_status,
    metric_downsample,
)
from salesflow.monitoring.logs import invoice_trace_from_logs, select_container_logs
from salesflow.monitoring.templates import log_message_templates
from salesflow.monitoring.topics import partition_delivery_audit, topic_delivery_health
from salesflow.plans.end_to_end import sales_end_to_end
from salesflow.plans.lookups import (
    enrich_items_as_of,
    enrich_seller_as_of,
    invoice_error_records,
    replay_enriched_documents,
)
from salesflow.plans.product_poll import product_table_poll
from salesflow.plans.repairs import late_product_repair, late_seller_repair
from salesflow.plans.result_upkeep import (
    result_archive_by_day,
    salesman_totals_incremental,
)
from salesflow.plans.salvage import rejected_invoice_salvage
from salesflow.plans.seller_history import seller_history
from salesflow.plans.warehouse import sales_warehouse_load
from salesflow.quality.cities import city_name_resolution
from salesflow.quality.invoices import (
    duplicate_invoices,
    invoice_field_profile,
    invoice_validation,
)
from salesflow.quality.products import catalog_drift, unknown_skus
from salesflow.quality.sellers import (
    city_sales_restated,
    namesake_sellers,
    null_city_breakdown,
)
from salesflow.records.invoices import decode_invoices
from salesflow.records.products import key_product_messages
from salesflow.records.sellers import shred_seller_soap
from salesflow.reports.accounting import (
    audit_sample,
    days_to_payment,
    net_city_sales_by_currency,
    receivables_aging,
    seller_reported_vs_invoiced,
)
from salesflow.reports.breakdowns import (
    best_salesman_per_country,
    city_sales_daily_trend,
    sales_rollup,
    salesman_monthly_rank,
)
from salesflow.reports.currencies import (
    city_sales_at_quoted_rates,
    city_sales_in_usd,
    daily_exchange_rates,
    implied_exchange_rates,
)
from salesflow.reports.estimates import (
    approx_amount_quantiles,
    approx_buyers_per_city,
    approx_delivery_delay,
    approx_rolling_active_parties,
)
from salesflow.reports.leaderboards import (
    results_listing,
    top_sales_per_city,
    top_salesman_country,
)
from salesflow.reports.months import buyer_cohort_retention, receivables_rollforward
from salesflow.reports.networks import circular_invoicing, trading_groups
from salesflow.reports.products import (
    category_sales_monthly,
    invoiced_vs_list_price,
    product_price_changes,
    product_stock_cover,
    products_bought_together,
    top_products_per_city,
)
from salesflow.streaming.aggregates import (
    approx_hot_skus_stream,
    city_leaderboard_stream,
    hourly_country_sales_stream,
    lookup_rates_stream,
)
from salesflow.streaming.consumer import result_consumer_stream
from salesflow.streaming.end_to_end import (
    configured_site_flow_stream,
    sales_end_to_end_stream,
    stage_telemetry_stream,
)
from salesflow.streaming.grace import seller_grace_lookup_stream
from salesflow.streaming.ingest import invoice_file_ingest, seller_soap_ingest
from salesflow.streaming.losses import lost_invoices_stream
from salesflow.streaming.monitoring import counter_rates_stream, log_error_bursts_stream
from salesflow.streaming.processor import invoice_processor_stream, record_tap_counts
from salesflow.streaming.resends import invoice_dedup_stream
from salesflow.streaming.upserts import (
    invoice_state_upsert_stream,
    latest_products_stream,
    latest_sellers_stream,
    lineage_catalog_stream,
)

JOBS_BY_CATEGORY = {
    "The whole flow": (
        sales_end_to_end,
        sales_end_to_end_stream,
        configured_site_flow_stream,
    ),
    "Stages of the flow": (
        invoice_file_ingest,
        product_table_poll,
        seller_soap_ingest,
        invoice_processor_stream,
        result_consumer_stream,
        invoice_dedup_stream,
    ),
    "Decoding and lookups": (
        decode_invoices,
        key_product_messages,
        shred_seller_soap,
        latest_products_stream,
        latest_sellers_stream,
        enrich_items_as_of,
        enrich_seller_as_of,
        seller_grace_lookup_stream,
        invoice_error_records,
    ),
    "Repair and upkeep": (
        replay_enriched_documents,
        late_seller_repair,
        late_product_repair,
        rejected_invoice_salvage,
        seller_history,
        invoice_state_upsert_stream,
        salesman_totals_incremental,
        result_archive_by_day,
        sales_warehouse_load,
    ),
    "Sales reports": (
        top_sales_per_city,
        top_salesman_country,
        results_listing,
        city_leaderboard_stream,
        hourly_country_sales_stream,
        best_salesman_per_country,
        sales_rollup,
        city_sales_daily_trend,
        salesman_monthly_rank,
        buyer_cohort_retention,
    ),
    "Accounting": (
        net_city_sales_by_currency,
        implied_exchange_rates,
        city_sales_in_usd,
        daily_exchange_rates,
        city_sales_at_quoted_rates,
        receivables_aging,
        receivables_rollforward,
        days_to_payment,
        seller_reported_vs_invoiced,
        audit_sample,
        trading_groups,
        circular_invoicing,
    ),
    "Products": (
        category_sales_monthly,
        top_products_per_city,
        invoiced_vs_list_price,
        product_price_changes,
        product_stock_cover,
        products_bought_together,
    ),
    "Estimates": (
        approx_buyers_per_city,
        approx_amount_quantiles,
        approx_delivery_delay,
        approx_hot_skus_stream,
        approx_rolling_active_parties,
    ),
    "Data quality": (
        invoice_validation,
        duplicate_invoices,
        invoice_field_profile,
        unknown_skus,
        catalog_drift,
        null_city_breakdown,
        city_sales_restated,
        namesake_sellers,
        city_name_resolution,
    ),
    "Models": (
        overdue_risk_model,
        invoice_anomaly_scores,
        city_sales_forecast,
        seller_segments,
        buyer_recommendations,
        product_category_model,
    ),
    "Lineage": (
        lineage_run_reporting,
        lineage_event_export,
        lineage_catalog_stream,
        lineage_run_summary,
        lineage_output_freshness,
        lineage_dataset_fields,
        lineage_schema_changes,
        lineage_stale_fields,
        lineage_downstream_impact,
        lineage_rebuild_order,
    ),
    "Metrics": (
        connector_dashboard,
        connector_status,
        counter_rates_stream,
        metric_downsample,
        connector_incidents,
        poll_time_spikes,
        record_tap_counts,
        stage_telemetry_stream,
        lookup_rates_stream,
        topic_delivery_health,
        partition_delivery_audit,
    ),
    "Logs": (
        select_container_logs,
        log_error_bursts_stream,
        invoice_trace_from_logs,
        lost_invoices_stream,
        log_message_templates,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
