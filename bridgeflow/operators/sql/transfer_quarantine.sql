-- Failing transfer keys with the reason.
WITH k AS (
    SELECT chain, transaction_hash, log_index, count(*) AS n_rows,
           any_value(value) AS value, any_value(from_address) AS from_address,
           any_value(to_address) AS to_address, any_value(lower(token_address)) AS token_address
    FROM token_transfers
    GROUP BY chain, transaction_hash, log_index
), c AS (
    SELECT DISTINCT chain, lower(address) AS token_address FROM token_catalog
)
SELECT chain, transaction_hash, log_index, 'bad_value' AS reason, n_rows FROM k
WHERE NOT coalesce(regexp_full_match(value, '[0-9]+'), false)
UNION ALL
SELECT chain, transaction_hash, log_index, 'missing_endpoint', n_rows FROM k
WHERE from_address IS NULL OR to_address IS NULL
UNION ALL
SELECT chain, transaction_hash, log_index, 'unknown_token', n_rows FROM k
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.chain = k.chain AND c.token_address = k.token_address)
UNION ALL
SELECT chain, transaction_hash, log_index, 'repeated', n_rows FROM k WHERE n_rows > 1
