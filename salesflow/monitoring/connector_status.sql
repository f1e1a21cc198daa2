WITH points AS (
    SELECT connector, task, ts, metric LIKE '%ratio' AS is_ratio, max(reading) AS reading
    FROM metric_samples
    WHERE isfinite(reading) AND metric IN (
        'kafka_connect_connector_task_metrics_running_ratio',
        'kafka_connect_source_task_metrics_poll_batch_avg_time_ms'
    )
    GROUP BY ALL
), tasks AS (
    SELECT
        connector,
        task,
        arg_max(reading, ts) FILTER (is_ratio) AS running_ratio,
        arg_max(reading, ts) FILTER (NOT is_ratio) AS poll_time_ms,
        max(ts) AS last_seen,
        ((SELECT epoch_us(max(ts)) FROM metric_samples) - epoch_us(max(ts))) / 1e6 AS silent_seconds
    FROM points
    GROUP BY connector, task
)
SELECT *, silent_seconds > 300 AS stale
FROM tasks
