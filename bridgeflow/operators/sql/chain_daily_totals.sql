-- Chain-level daily totals of the stablecoin bridge flows.
SELECT day, chain,
       CAST(sum(in_amount_usd) AS DOUBLE) AS in_usd, CAST(sum(out_amount_usd) AS DOUBLE) AS out_usd,
       CAST(sum(net_amount_usd) AS DOUBLE) AS net_usd,
       CAST(sum(tx_count) AS BIGINT) AS txs, CAST(sum(unique_wallets) AS BIGINT) AS uw,
       count(*) AS n_pairs
FROM ({{daily_flows}}) f
GROUP BY day, chain
