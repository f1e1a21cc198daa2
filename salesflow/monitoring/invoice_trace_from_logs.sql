WITH steps AS (
    SELECT
        ts,
        regexp_extract(line, '(enriched|stored) invoice=([A-Za-z0-9-]+)\z', 1) AS step,
        regexp_extract(line, '(enriched|stored) invoice=([A-Za-z0-9-]+)\z', 2) AS invoice_id
    FROM (SELECT DISTINCT ts, line FROM log_lines)
), traces AS (
    SELECT
        invoice_id,
        count(*) FILTER (step = 'enriched') AS enriched,
        count(*) FILTER (step = 'stored') AS "stored",
        min(ts) FILTER (step = 'enriched') AS enriched_at,
        min(ts) FILTER (step = 'stored') AS stored_at
    FROM steps
    WHERE step != ''
    GROUP BY invoice_id
)
SELECT
    *,
    (epoch_us(stored_at) - epoch_us(enriched_at)) / 1e6 AS delay_seconds,
    CASE
        WHEN "stored" = 0 THEN 'LOST'
        WHEN enriched = 0 THEN 'UNTRACED'
        WHEN "stored" > 1 THEN 'REPEATED'
        ELSE 'DELIVERED'
    END AS outcome
FROM traces
