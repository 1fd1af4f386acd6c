-- Bridge-token flows of each day against the previous day and the prior seven days
-- (their sum), with the share of the chain's net.
WITH f AS ({{daily_flows}}), w AS (
    SELECT c.day, c.chain, c.bridge, c.token_symbol,
           sum(p.in_amount_usd) AS in7, sum(p.out_amount_usd) AS out7, sum(p.net_amount_usd) AS net7,
           count(p.in_amount_usd) AS n_in, count(p.out_amount_usd) AS n_out, count(p.net_amount_usd) AS n_net
    FROM f c LEFT JOIN f p
      ON p.chain = c.chain AND p.bridge = c.bridge AND p.token_symbol = c.token_symbol
     AND p.day BETWEEN c.day - 7 AND c.day - 1
    GROUP BY c.day, c.chain, c.bridge, c.token_symbol
), t AS (
    SELECT day, chain, sum(net_amount_usd) AS chain_net FROM f GROUP BY day, chain
), r AS (
    SELECT c.bridge, c.token_symbol, c.day, c.chain,
           CAST(c.in_amount_usd AS DOUBLE) AS in_usd_d, CAST(c.out_amount_usd AS DOUBLE) AS out_usd_d,
           CAST(c.net_amount_usd AS DOUBLE) AS net_usd_d, c.tx_count AS txs_d, c.unique_wallets AS uw_d,
           CAST(y.in_amount_usd AS DOUBLE) AS in_usd_p1, CAST(y.out_amount_usd AS DOUBLE) AS out_usd_p1,
           CAST(y.net_amount_usd AS DOUBLE) AS net_usd_p1,
           CAST(w.in7 AS DOUBLE) AS in_usd_7avg, CAST(w.out7 AS DOUBLE) AS out_usd_7avg, CAST(w.net7 AS DOUBLE) AS net_usd_7avg,
           CASE WHEN t.chain_net <> 0 THEN CAST(c.net_amount_usd AS DOUBLE) / CAST(t.chain_net AS DOUBLE) END
               AS net_share_of_chain
    FROM f c
    LEFT JOIN f y ON y.chain = c.chain AND y.bridge = c.bridge AND y.token_symbol = c.token_symbol
                 AND y.day = c.day - 1
    JOIN w ON w.day = c.day AND w.chain = c.chain AND w.bridge = c.bridge AND w.token_symbol = c.token_symbol
    JOIN t ON t.day = c.day AND t.chain = c.chain
)
SELECT '_BRIDGE' AS level, bridge, token_symbol, day, chain,
       in_usd_d, out_usd_d, net_usd_d, txs_d, uw_d, in_usd_p1, out_usd_p1, net_usd_p1,
       CAST(NULL AS BIGINT) AS txs_p1, CAST(NULL AS BIGINT) AS uw_p1,
       in_usd_7avg, out_usd_7avg, net_usd_7avg, CAST(NULL AS DOUBLE) AS txs_7avg, CAST(NULL AS DOUBLE) AS uw_7avg,
       CASE WHEN net_usd_d IS NOT NULL AND net_usd_p1 <> 0 THEN (net_usd_d - net_usd_p1) / net_usd_p1 END AS net_dod_pct,
       CASE WHEN net_usd_d IS NOT NULL AND net_usd_7avg <> 0 THEN (net_usd_d - net_usd_7avg) / net_usd_7avg END
           AS net_vs7d_pct,
       net_share_of_chain
FROM r
