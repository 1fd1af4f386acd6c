-- Flagged bridges' token flows per day and chain, in cents, up to 200 by absolute net.
SELECT chain, day, bridge, token_symbol, in_usd, out_usd, net_usd, tx_count, unique_wallets,
       CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, chain
                                 ORDER BY abs(net_usd) DESC NULLS LAST, bridge, token_symbol) AS rnk
    FROM (
        SELECT f.chain, f.day, f.bridge, f.token_symbol,
               CAST(round(f.in_amount_usd, 2) AS DECIMAL(23, 2)) AS in_usd,
               CAST(round(f.out_amount_usd, 2) AS DECIMAL(23, 2)) AS out_usd,
               CAST(round(f.net_amount_usd, 2) AS DECIMAL(23, 2)) AS net_usd,
               f.tx_count, f.unique_wallets
        FROM ({{daily_flows}}) f
        WHERE EXISTS (SELECT 1 FROM ({{anomalous_bridges}}) a
                      WHERE a.day = f.day AND a.chain = f.chain AND a.bridge = f.bridge)
    ) c
) r
WHERE rnk <= 200
