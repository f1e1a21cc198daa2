WITH totals AS (
    SELECT country, salesman, sum(total_amount::DECIMAL(38, 6)) AS amount, count(*) AS invoices
    FROM stored_results
    WHERE country IS NOT NULL AND salesman IS NOT NULL
    GROUP BY country, salesman
), winners AS (
    SELECT
        country,
        salesman,
        round(amount, 2)::DOUBLE AS total_amount,
        invoices,
        round(sum(amount) OVER (PARTITION BY country), 2)::DOUBLE AS country_amount
    FROM totals
    QUALIFY rank() OVER (PARTITION BY country ORDER BY round(amount, 2) DESC) = 1
)
SELECT *, total_amount / nullif(country_amount, 0) AS share
FROM winners
