-- Flows rolled up at chain, bridge and token level.
WITH f AS ({{daily_flows}})
SELECT 'chain' AS level, day, chain, NULL AS bridge, NULL AS token_symbol,
       CAST(sum(in_amount_usd) AS DECIMAL(38, 18)) AS in_usd, CAST(sum(out_amount_usd) AS DECIMAL(38, 18)) AS out_usd,
       CAST(sum(net_amount_usd) AS DECIMAL(38, 18)) AS net_usd,
       CAST(sum(tx_count) AS BIGINT) AS tx_count, CAST(sum(unique_wallets) AS BIGINT) AS unique_wallets
FROM f GROUP BY day, chain
UNION ALL
SELECT 'bridge', day, chain, bridge, NULL,
       CAST(sum(in_amount_usd) AS DECIMAL(38, 18)), CAST(sum(out_amount_usd) AS DECIMAL(38, 18)),
       CAST(sum(net_amount_usd) AS DECIMAL(38, 18)), CAST(sum(tx_count) AS BIGINT), CAST(sum(unique_wallets) AS BIGINT)
FROM f GROUP BY day, chain, bridge
UNION ALL
SELECT 'token', day, chain, bridge, token_symbol, in_amount_usd, out_amount_usd, net_amount_usd,
       tx_count, unique_wallets
FROM f
