WITH totals AS (
    SELECT city, round(sum(total_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_amount
    FROM stored_results
    GROUP BY city
)
SELECT row_number() OVER (ORDER BY total_amount DESC, city NULLS LAST) AS position, *
FROM totals
