WITH totals AS (
    SELECT salesman, country, round(sum(total_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_amount
    FROM stored_results
    GROUP BY salesman, country
)
SELECT
    row_number() OVER (
        ORDER BY total_amount DESC, salesman NULLS LAST, country NULLS LAST
    ) AS position,
    *
FROM totals
