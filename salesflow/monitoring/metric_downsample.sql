WITH points AS (
    SELECT metric, connector, task, ts, max(reading) AS reading
    FROM metric_samples
    WHERE isfinite(reading)
    GROUP BY ALL
)
SELECT
    metric,
    connector,
    task,
    to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_start,
    count(*) AS points,
    min(reading) AS min_reading,
    max(reading) AS max_reading,
    avg(reading) AS mean_reading,
    arg_max(reading, ts) AS last_reading
FROM points
GROUP BY ALL
