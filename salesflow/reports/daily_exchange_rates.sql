WITH quotes AS (
    SELECT upper(trim(currency)) AS currency, rate_date, quote_id, units_per_usd::DOUBLE AS per_usd
    FROM exchange_rates
    WHERE units_per_usd > 0 AND rate_date IS NOT NULL
)
SELECT currency, rate_date + age::INT AS day, per_usd, rate_date AS quoted_on
FROM quotes, range(8) AS ages (age)
WHERE currency NOT IN ('', 'USD')
QUALIFY row_number() OVER (PARTITION BY currency, day ORDER BY age, quote_id DESC) = 1
