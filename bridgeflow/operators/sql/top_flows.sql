-- The twenty largest flows by absolute net of every day and chain, in cents.
SELECT chain, day, bridge, token_symbol, in_usd, out_usd, net_usd, tx_count, unique_wallets,
       CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, chain
                                 ORDER BY abs(net_usd) DESC NULLS LAST, bridge, token_symbol) AS rnk
    FROM (
        SELECT chain, day, bridge, token_symbol,
               CAST(round(in_amount_usd, 2) AS DECIMAL(23, 2)) AS in_usd,
               CAST(round(out_amount_usd, 2) AS DECIMAL(23, 2)) AS out_usd,
               CAST(round(net_amount_usd, 2) AS DECIMAL(23, 2)) AS net_usd,
               tx_count, unique_wallets
        FROM ({{daily_flows}}) f
    ) c
) r
WHERE rnk <= 20
