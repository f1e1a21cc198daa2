WITH points AS (
    SELECT
        CASE metric
            WHEN 'kafka_connect_source_task_metrics_source_record_write_total' THEN 'written'
            WHEN 'kafka_connect_task_error_metrics_total_errors_logged' THEN 'errors'
            WHEN 'kafka_connect_source_task_metrics_poll_batch_avg_time_ms' THEN 'poll'
            WHEN 'kafka_connect_connector_task_metrics_running_ratio' THEN 'running'
        END AS panel,
        connector,
        task,
        date_trunc('minute', ts) AS minute_start,
        epoch_us(ts) AS micros,
        max(reading) AS reading
    FROM metric_samples
    WHERE isfinite(reading) AND panel IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        reading - lag(reading) OVER (
            PARTITION BY panel, connector, task, minute_start ORDER BY micros
        ) AS rise
    FROM points
), minutes AS (
    SELECT
        panel,
        connector,
        task,
        minute_start,
        sum(if(rise < 0, reading, rise)) / nullif((max(micros) - min(micros)) / 1e6, 0) AS rate,
        arg_max(reading, micros) AS latest
    FROM steps
    GROUP BY ALL
)
SELECT
    connector,
    task,
    minute_start,
    max(rate) FILTER (panel = 'written') AS write_rate,
    max(rate) FILTER (panel = 'errors') AS error_rate,
    max(latest) FILTER (panel = 'poll') AS poll_time_ms,
    max(latest) FILTER (panel = 'running') AS running_ratio
FROM minutes
GROUP BY ALL
