-- Chain totals of each calendar day (first flow day to the day after the last) against
-- the previous day and the mean of the prior seven days that have flows.
WITH tot AS (
    SELECT day, chain,
           CAST(sum(in_amount_usd) AS DOUBLE) AS in_usd, CAST(sum(out_amount_usd) AS DOUBLE) AS out_usd,
           CAST(sum(net_amount_usd) AS DOUBLE) AS net_usd,
           CAST(sum(tx_count) AS BIGINT) AS txs, CAST(sum(unique_wallets) AS BIGINT) AS uw
    FROM ({{daily_flows}}) f GROUP BY day, chain
), span AS (
    SELECT chain, min(day) AS lo, max(day) + 1 AS hi FROM tot GROUP BY chain
), cal AS (
    SELECT span.chain, CAST(g.ts AS DATE) AS day
    FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(ts)
), wk AS (
    SELECT cal.day, cal.chain, avg(p.in_usd) AS in7, avg(p.out_usd) AS out7, avg(p.net_usd) AS net7,
           avg(p.txs) AS txs7, avg(p.uw) AS uw7
    FROM cal LEFT JOIN tot p ON p.chain = cal.chain AND p.day BETWEEN cal.day - 7 AND cal.day - 1
    GROUP BY cal.day, cal.chain
)
SELECT '_CHAIN' AS level, '_TOTAL' AS bridge, '_ALL' AS token_symbol, cal.day, cal.chain,
       d.in_usd AS in_usd_d, d.out_usd AS out_usd_d, d.net_usd AS net_usd_d, d.txs AS txs_d, d.uw AS uw_d,
       y.in_usd AS in_usd_p1, y.out_usd AS out_usd_p1, y.net_usd AS net_usd_p1, y.txs AS txs_p1, y.uw AS uw_p1,
       wk.in7 AS in_usd_7avg, wk.out7 AS out_usd_7avg, wk.net7 AS net_usd_7avg,
       CAST(wk.txs7 AS DOUBLE) AS txs_7avg, CAST(wk.uw7 AS DOUBLE) AS uw_7avg,
       CASE WHEN d.net_usd IS NOT NULL AND y.net_usd <> 0 THEN (d.net_usd - y.net_usd) / y.net_usd END AS net_dod_pct,
       CASE WHEN d.net_usd IS NOT NULL AND wk.net7 <> 0 THEN (d.net_usd - wk.net7) / wk.net7 END AS net_vs7d_pct,
       CAST(NULL AS DOUBLE) AS net_share_of_chain
FROM cal
LEFT JOIN tot d ON d.chain = cal.chain AND d.day = cal.day
LEFT JOIN tot y ON y.chain = cal.chain AND y.day = cal.day - 1
JOIN wk ON wk.chain = cal.chain AND wk.day = cal.day
