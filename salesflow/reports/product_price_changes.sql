WITH new_prices AS (
    SELECT *
    FROM product_rows
    WHERE regexp_matches(sku, '[^\t-\r\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}]')
    QUALIFY price_usd IS DISTINCT FROM lag(price_usd) OVER (
        PARTITION BY sku ORDER BY created_at, id
    )
), changes AS (
    SELECT
        id,
        sku,
        created_at AS changed_at,
        lag(price_usd) OVER by_time AS old_price,
        price_usd AS new_price,
        (epoch_us(created_at) - epoch_us(lag(created_at) OVER by_time)) / 1e6 AS held_seconds
    FROM new_prices
    WINDOW by_time AS (PARTITION BY sku ORDER BY created_at, id)
)
SELECT
    * EXCLUDE (held_seconds),
    (new_price - old_price)::DOUBLE / nullif(old_price, 0)::DOUBLE AS change_ratio,
    held_seconds
FROM changes
WHERE old_price IS NOT NULL
