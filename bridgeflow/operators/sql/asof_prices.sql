-- Each priced transfer with the latest printed hour at or before its block time.
WITH t AS (
    SELECT DISTINCT chain, transaction_hash, log_index, lower(token_address) AS token_address, block_timestamp
    FROM token_transfers
    WHERE EXISTS (SELECT 1 FROM hourly_prices p
                  WHERE p.chain = token_transfers.chain AND lower(p.token_address) = lower(token_transfers.token_address))
), p AS (
    SELECT chain, lower(token_address) AS token_address, hour, avg(price_usd) AS price_usd
    FROM hourly_prices WHERE price_usd IS NOT NULL
    GROUP BY chain, lower(token_address), hour
), best AS (
    SELECT t.chain, t.transaction_hash, t.log_index, max(p.hour) AS price_hour
    FROM t LEFT JOIN p ON p.chain = t.chain AND p.token_address = t.token_address AND p.hour <= t.block_timestamp
    GROUP BY t.chain, t.transaction_hash, t.log_index
)
SELECT t.chain, t.transaction_hash, t.log_index, t.token_address, t.block_timestamp, best.price_hour, p.price_usd
FROM t
JOIN best ON best.chain = t.chain AND best.transaction_hash = t.transaction_hash AND best.log_index = t.log_index
LEFT JOIN p ON p.chain = t.chain AND p.token_address = t.token_address AND p.hour = best.price_hour
