WITH daily AS (
    SELECT
        city,
        processed_at // 86400000 AS day_no,
        count(*) AS records,
        sum(total_amount::DECIMAL(38, 6)) AS amount
    FROM stored_results
    WHERE processed_at > 0
    GROUP BY city, day_no
), calendar AS (
    SELECT city, unnest(generate_series(min(day_no), max(day_no))) AS day_no
    FROM daily
    GROUP BY city
), filled AS (
    SELECT c.city, c.day_no, coalesce(records, 0) AS records, coalesce(amount, 0) AS amount
    FROM calendar c
    LEFT JOIN daily d ON c.city IS NOT DISTINCT FROM d.city AND c.day_no = d.day_no
)
SELECT
    city,
    DATE '1970-01-01' + day_no::INT AS day,
    records,
    round(amount, 2)::DOUBLE AS day_amount,
    round(sum(amount) OVER (by_day ROWS 6 PRECEDING), 2)::DOUBLE AS week_amount,
    round(sum(amount) OVER by_day, 2)::DOUBLE AS running_amount
FROM filled
WINDOW by_day AS (PARTITION BY city ORDER BY day_no)
