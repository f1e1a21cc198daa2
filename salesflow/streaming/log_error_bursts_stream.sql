WITH instants AS (
    SELECT labels['container'] AS container, ts, count(*) AS lines, min(line) AS line
    FROM log_lines
    WHERE labels['job'] = 'docker' AND lower(labels['level']) = 'error'
    GROUP BY ALL
), gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY container ORDER BY ts)) AS gap
    FROM instants
), bursts AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY container ORDER BY ts) AS burst
    FROM gaps
)
SELECT
    container,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    sum(lines)::BIGINT AS lines,
    arg_min(line, ts) AS first_line
FROM bursts
GROUP BY container, burst
