-- Daily stablecoin bridge flows per Tokyo day, chain, bridge and token.
SELECT
    day, chain, bridge, token_symbol,
    CAST(sum(CASE WHEN to_is_bridge THEN amount ELSE 0 END) AS DECIMAL(38, 18)) AS in_amount_usd,
    CAST(sum(CASE WHEN from_is_bridge THEN amount ELSE 0 END) AS DECIMAL(38, 18)) AS out_amount_usd,
    CAST(sum(CASE WHEN to_is_bridge THEN amount ELSE 0 END)
         - sum(CASE WHEN from_is_bridge THEN amount ELSE 0 END) AS DECIMAL(38, 18)) AS net_amount_usd,
    CAST(count(*) AS BIGINT) AS tx_count,
    CAST(count(DISTINCT counterparty) AS BIGINT) AS unique_wallets
FROM ({{stable_legs}}) legs
GROUP BY day, chain, bridge, token_symbol
