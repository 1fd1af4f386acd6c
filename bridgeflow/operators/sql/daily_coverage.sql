-- Raw transfer volume per chain and every Tokyo day between its first and last day.
WITH t AS (
    SELECT DISTINCT chain, transaction_hash, log_index,
           CAST(timezone('Asia/Tokyo', block_timestamp) AS DATE) AS day,
           block_number, NOT coalesce(regexp_full_match(value, '[0-9]+'), false) AS bad
    FROM token_transfers
), d AS (
    SELECT chain, day, count(*) AS n_rows, count(DISTINCT lower(transaction_hash)) AS n_transactions,
           min(block_number) AS first_block, max(block_number) AS last_block,
           CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS bad_values
    FROM t GROUP BY chain, day
), span AS (
    SELECT chain, min(day) AS lo, max(day) AS hi FROM d GROUP BY chain
), cal AS (
    SELECT span.chain, CAST(g.ts AS DATE) AS day
    FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(ts)
)
SELECT cal.chain, cal.day,
       coalesce(d.n_rows, 0) AS n_rows, coalesce(d.n_transactions, 0) AS n_transactions,
       d.first_block, d.last_block, coalesce(d.bad_values, 0) AS bad_values
FROM cal LEFT JOIN d ON d.chain = cal.chain AND d.day = cal.day
