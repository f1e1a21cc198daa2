SELECT
    CASE grouping(country, city, salesman)
        WHEN 0 THEN 'salesman' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all'
    END AS level,
    country,
    city,
    salesman,
    count(*) AS records,
    count(DISTINCT invoice_id) AS invoices,
    coalesce(round(sum(total_amount::DECIMAL(38, 6)), 2), 0)::DOUBLE AS total_amount
FROM stored_results
GROUP BY ROLLUP (country, city, salesman)
