-- Stablecoin transfers (each distinct transfer with each stablecoin catalog row of its
-- chain and address) with the Tokyo day and the exact amount.
SELECT
    day, chain, transaction_hash, log_index, block_timestamp, token_address, token_symbol,
    from_address, to_address, value, decimals,
    CASE
        WHEN NOT (ok_value AND ok_decimals) THEN NULL
        WHEN length(ltrim(ip, '0')) > 15 THEN NULL
        ELSE CAST(ip || '.' || rpad(substr(fp, 1, 18), 18, '0') AS DECIMAL(38, 18))
             + CASE WHEN substr(fp, 19, 1) >= '5' THEN CAST('0.000000000000000001' AS DECIMAL(38, 18))
                    ELSE CAST(0 AS DECIMAL(38, 18)) END
    END AS amount
FROM (
    SELECT *,
        CASE WHEN NOT (ok_value AND ok_decimals) THEN NULL
             WHEN length(v) > d THEN substr(v, 1, CAST(length(v) - d AS INTEGER)) ELSE '0' END AS ip,
        CASE WHEN NOT (ok_value AND ok_decimals) THEN NULL
             WHEN length(v) > d THEN substr(v, CAST(length(v) - d + 1 AS INTEGER))
             ELSE lpad(v, CAST(d AS INTEGER), '0') END AS fp
    FROM (
        SELECT t.*, k.token_symbol, k.decimals,
            coalesce(regexp_full_match(t.value, '[0-9]+'), false) AS ok_value,
            coalesce(regexp_full_match(k.decimals, '[0-9]+'), false) AS ok_decimals,
            ltrim(t.value, '0') AS v,
            TRY_CAST(k.decimals AS BIGINT) AS d
        FROM (
            SELECT DISTINCT
                chain, transaction_hash, log_index, block_timestamp,
                CAST(timezone('Asia/Tokyo', block_timestamp) AS DATE) AS day,
                lower(token_address) AS token_address,
                lower(from_address) AS from_address,
                lower(to_address) AS to_address,
                value
            FROM token_transfers
        ) t
        JOIN ({{token_rows}}) k ON k.chain = t.chain AND k.token_address = t.token_address
    ) j
) s
