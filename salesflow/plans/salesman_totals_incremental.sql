SELECT
    salesman,
    country,
    count(*) AS records,
    round(sum(total_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_amount,
    max(id) AS last_id,
    max(processed_at) AS last_processed_at
FROM stored_results
GROUP BY salesman, country
