WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS deliveries, min(delivery_id) AS first_id
    FROM topic_deliveries
    GROUP BY ALL
), compared AS (
    SELECT *,
        coalesce(offset_no - lag(offset_no) OVER rising - 1, 0) AS gap,
        min(first_id) OVER (rising ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS earliest
    FROM offsets
    WINDOW rising AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    sum(deliveries)::BIGINT AS deliveries, sum(gap)::BIGINT AS missing,
    count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap,
    sum(deliveries - 1)::BIGINT AS redelivered, count(*) FILTER (earliest < first_id) AS out_of_order
FROM compared
GROUP BY topic, partition_no
