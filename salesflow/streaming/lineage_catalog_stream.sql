WITH mentions AS (
    SELECT job_namespace, job_name, event_time, 'input' AS direction, unnest(inputs) AS dataset
    FROM lineage_events
    UNION ALL
    SELECT job_namespace, job_name, event_time, 'output', unnest(outputs)
    FROM lineage_events
)
SELECT
    job_namespace,
    job_name,
    direction,
    dataset.namespace AS dataset_namespace,
    dataset.name AS dataset_name,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM mentions
WHERE dataset.namespace IS NOT NULL AND dataset.name IS NOT NULL
GROUP BY ALL
