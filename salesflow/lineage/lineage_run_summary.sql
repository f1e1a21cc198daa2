WITH runs AS (
    SELECT
        job_namespace,
        job_name,
        run_id,
        min(event_time) FILTER (event_type = 'START') AS started_at,
        max(event_time) FILTER (event_type = 'COMPLETE') AS completed_at,
        max(event_time) AS last_event_at,
        (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
        count(*) FILTER (event_type = 'RUNNING') AS records
    FROM lineage_events
    GROUP BY job_namespace, job_name, run_id
)
SELECT
    *,
    CASE
        WHEN completed_at IS NOT NULL THEN 'COMPLETE'
        WHEN EXISTS (
            SELECT 1
            FROM runs other
            WHERE other.job_namespace = run.job_namespace
                AND other.job_name = run.job_name
                AND other.run_id != run.run_id
                AND other.started_at > run.last_event_at
        ) THEN 'ABANDONED'
        ELSE 'RUNNING'
    END AS state
FROM runs run
