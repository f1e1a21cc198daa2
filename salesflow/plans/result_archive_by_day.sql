SELECT
    CASE WHEN processed_at > 0 THEN epoch_ms(processed_at)::DATE END AS day,
    count(*) AS records,
    count(*) FILTER (status = 'ERROR') AS error_records,
    round(sum(total_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_amount,
    min(id) AS min_id,
    max(id) AS max_id
FROM stored_results
GROUP BY day
