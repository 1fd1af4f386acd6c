-- Every log whose first topic is the publication event, with its fields decoded from the
-- standard contract encoding, a validity flag and its position in its transaction.
-- A building block of the registry statements.
SELECT *,
       coalesce(n >= 448 AND day IS NOT NULL AND chain IS NOT NULL AND has_anomaly IS NOT NULL
                AND evidence_rows IS NOT NULL AND model IS NOT NULL AND uri IS NOT NULL, false) AS valid
FROM (
    SELECT *,
           CASE WHEN s0 + 64 <= n AND s0 + 64 + 2 * z0 <= n THEN decode(unhex(substr(body, CAST(s0 + 65 AS INTEGER), CAST(2 * z0 AS INTEGER)))) END AS day,
           CASE WHEN s1 + 64 <= n AND s1 + 64 + 2 * z1 <= n THEN decode(unhex(substr(body, CAST(s1 + 65 AS INTEGER), CAST(2 * z1 AS INTEGER)))) END AS chain,
           CASE WHEN s5 + 64 <= n AND s5 + 64 + 2 * z5 <= n THEN decode(unhex(substr(body, CAST(s5 + 65 AS INTEGER), CAST(2 * z5 AS INTEGER)))) END AS model,
           CASE WHEN s6 + 64 <= n AND s6 + 64 + 2 * z6 <= n THEN decode(unhex(substr(body, CAST(s6 + 65 AS INTEGER), CAST(2 * z6 AS INTEGER)))) END AS uri
    FROM (
        SELECT *,
               least(CASE WHEN regexp_full_match(substr(body, CAST(s0 + 1 AS INTEGER), 64), '0{48}[0-7][0-9a-f]{15}')
                          THEN CAST('0x' || substr(body, CAST(s0 + 49 AS INTEGER), 16) AS BIGINT) END, n + 1) AS z0,
               least(CASE WHEN regexp_full_match(substr(body, CAST(s1 + 1 AS INTEGER), 64), '0{48}[0-7][0-9a-f]{15}')
                          THEN CAST('0x' || substr(body, CAST(s1 + 49 AS INTEGER), 16) AS BIGINT) END, n + 1) AS z1,
               least(CASE WHEN regexp_full_match(substr(body, CAST(s5 + 1 AS INTEGER), 64), '0{48}[0-7][0-9a-f]{15}')
                          THEN CAST('0x' || substr(body, CAST(s5 + 49 AS INTEGER), 16) AS BIGINT) END, n + 1) AS z5,
               least(CASE WHEN regexp_full_match(substr(body, CAST(s6 + 1 AS INTEGER), 64), '0{48}[0-7][0-9a-f]{15}')
                          THEN CAST('0x' || substr(body, CAST(s6 + 49 AS INTEGER), 16) AS BIGINT) END, n + 1) AS z6
        FROM (
            SELECT *,
                   2 * least(CASE WHEN regexp_full_match(substr(body, 1, 64), '0{48}[0-7][0-9a-f]{15}')
                                  THEN CAST('0x' || substr(body, 49, 16) AS BIGINT) END, n + 1) AS s0,
                   2 * least(CASE WHEN regexp_full_match(substr(body, 65, 64), '0{48}[0-7][0-9a-f]{15}')
                                  THEN CAST('0x' || substr(body, 113, 16) AS BIGINT) END, n + 1) AS s1,
                   2 * least(CASE WHEN regexp_full_match(substr(body, 321, 64), '0{48}[0-7][0-9a-f]{15}')
                                  THEN CAST('0x' || substr(body, 369, 16) AS BIGINT) END, n + 1) AS s5,
                   2 * least(CASE WHEN regexp_full_match(substr(body, 385, 64), '0{48}[0-7][0-9a-f]{15}')
                                  THEN CAST('0x' || substr(body, 433, 16) AS BIGINT) END, n + 1) AS s6,
                   '0x' || substr(body, 129, 64) AS summary_hash,
                   CASE WHEN length(substr(body, 193, 64)) = 64 THEN regexp_matches(substr(body, 193, 64), '[1-9a-f]') END
                       AS has_anomaly,
                   CASE WHEN regexp_full_match(substr(body, 257, 64), '0{48}[0-7][0-9a-f]{15}')
                        THEN CAST('0x' || substr(body, 305, 16) AS BIGINT) END AS evidence_rows
            FROM (
                SELECT transaction_hash, block_number, log_index, address,
                       row_number() OVER (PARTITION BY transaction_hash ORDER BY log_index) AS position_in_tx,
                       CASE WHEN regexp_full_match(data, '0[xX]([0-9a-fA-F]{2})*') THEN lower(substr(data, 3)) END AS body,
                       length(CASE WHEN regexp_full_match(data, '0[xX]([0-9a-fA-F]{2})*') THEN substr(data, 3) END) AS n
                FROM registry_logs
                WHERE lower(topics[1]) = '0x5ca32eef640db57722da8ca4806a320ab01549c9d0f2b84899fcdd1c347b11d1'
            ) l
        ) o
    ) z
) s
