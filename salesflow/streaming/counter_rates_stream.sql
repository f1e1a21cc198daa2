WITH points AS (
    SELECT
        CASE metric
            WHEN 'kafka_connect_source_task_metrics_source_record_write_total' THEN 'written'
            WHEN 'kafka_connect_task_error_metrics_total_errors_logged' THEN 'errors'
        END AS counter,
        connector,
        task,
        epoch_us(ts) AS micros,
        max(reading) AS reading
    FROM metric_samples
    WHERE isfinite(reading) AND counter IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT *, to_timestamp((floor(micros / 15e6) + unnest([1, 2, 3, 4])) * 15) AS window_end
    FROM points
), steps AS (
    SELECT
        *,
        reading - lag(reading) OVER (
            PARTITION BY counter, connector, task, window_end ORDER BY micros
        ) AS rise
    FROM windows
)
SELECT
    counter,
    connector,
    task,
    window_end,
    count(*) AS points,
    sum(if(rise < 0, reading, rise)) AS increase,
    increase / ((max(micros) - min(micros)) / 1e6) AS rate
FROM steps
GROUP BY counter, connector, task, window_end
HAVING count(*) >= 2
