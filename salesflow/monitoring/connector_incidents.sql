WITH points AS (
    SELECT connector, task, ts, max(reading) AS reading
    FROM metric_samples
    WHERE isfinite(reading) AND metric = 'kafka_connect_task_error_metrics_total_errors_logged'
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(ts) OVER by_time AS since, reading - lag(reading) OVER by_time AS rise
    FROM points
    WINDOW by_time AS (PARTITION BY connector, task ORDER BY ts)
), steps AS (
    SELECT
        *,
        if(rise < 0, reading, rise) AS increase,
        CASE
            WHEN epoch_us(ts) - epoch_us(since) > 60000000 THEN 'silent'
            WHEN increase > 0 THEN 'errors'
        END AS kind
    FROM pairs
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY connector, task ORDER BY ts)
            - row_number() OVER (PARTITION BY connector, task, kind ORDER BY ts) AS run
    FROM steps
)
SELECT
    connector,
    task,
    min(since) AS started_at,
    max(ts) AS ended_at,
    kind,
    count(*) AS steps,
    sum(increase) AS errors
FROM runs
WHERE kind IS NOT NULL
GROUP BY connector, task, kind, run
