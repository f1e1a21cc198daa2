WITH totals AS (
    SELECT
        country,
        date_trunc('month', epoch_ms(processed_at))::DATE AS month,
        salesman,
        round(sum(total_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_amount
    FROM stored_results
    WHERE country IS NOT NULL AND salesman IS NOT NULL AND processed_at > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY country, month ORDER BY total_amount DESC) AS sales_rank
    FROM totals
)
SELECT
    this.*,
    earlier.sales_rank AS previous_rank,
    earlier.sales_rank - this.sales_rank AS places_gained
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.country = this.country
    AND earlier.salesman = this.salesman
    AND earlier.month + INTERVAL 1 MONTH = this.month
