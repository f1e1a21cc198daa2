WITH points AS (
    SELECT connector, task, ts, max(reading) AS poll_time_ms
    FROM metric_samples
    WHERE isfinite(reading) AND metric = 'kafka_connect_source_task_metrics_poll_batch_avg_time_ms'
    GROUP BY ALL
)
SELECT
    *,
    median(poll_time_ms) OVER history AS baseline_ms,
    count(*) OVER history AS history_points
FROM points
WINDOW history AS (
    PARTITION BY connector, task ORDER BY epoch_us(ts)
    RANGE BETWEEN 900000000 PRECEDING AND 1 PRECEDING
)
QUALIFY history_points >= 5 AND poll_time_ms > 3 * baseline_ms
