WITH positions AS (
    SELECT 'invoice_messages' AS topic, offset_no, arrived_at FROM invoice_messages
    UNION ALL SELECT 'product_messages', offset_no, arrived_at FROM product_messages
    UNION ALL SELECT 'seller_messages', offset_no, arrived_at FROM seller_messages
    UNION ALL SELECT 'result_messages', offset_no, arrived_at FROM result_messages
), delivered AS (
    SELECT
        topic,
        timezone('UTC', arrived_at)::DATE AS day,
        (epoch_us(max(arrived_at) OVER so_far) - epoch_us(arrived_at)) / 1e6 AS behind,
        offset_no - lag(offset_no) OVER so_far - 1 AS skipped
    FROM positions
    WINDOW so_far AS (PARTITION BY topic ORDER BY offset_no)
)
SELECT
    topic,
    day,
    count(*) AS messages,
    count(*) FILTER (behind > 0) AS late_messages,
    max(behind) AS max_late_seconds,
    coalesce(sum(skipped), 0)::BIGINT AS skipped_offsets
FROM delivered
GROUP BY topic, day
