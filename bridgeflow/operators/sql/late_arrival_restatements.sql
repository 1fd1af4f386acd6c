-- Tokyo days with transfers ingested after the day's 07:55 Tokyo (22:55 UTC) flow run.
WITH t AS (
    SELECT DISTINCT chain, transaction_hash, log_index,
           CAST(timezone('Asia/Tokyo', block_timestamp) AS DATE) AS day, ingested_at
    FROM token_transfers
), m AS (
    SELECT *, ingested_at > timezone('UTC', CAST(day AS TIMESTAMP) + INTERVAL 22 HOUR + INTERVAL 55 MINUTE) AS late
    FROM t
)
SELECT chain, day, CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       count(*) AS total_rows, max(CASE WHEN late THEN ingested_at END) AS last_ingested_at
FROM m GROUP BY chain, day
HAVING sum(CASE WHEN late THEN 1 ELSE 0 END) > 0
