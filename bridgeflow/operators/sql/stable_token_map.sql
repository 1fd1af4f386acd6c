-- Token contracts counted as each stablecoin, per chain.
SELECT chain, token_symbol, count(DISTINCT address) AS n_addresses,
       list_sort(list(DISTINCT address)) AS addresses, count(*) AS catalog_rows,
       coalesce(list_sort(list(DISTINCT decimals) FILTER (WHERE decimals IS NOT NULL)), []) AS decimals
FROM (
    SELECT chain, upper(symbol) AS token_symbol, lower(address) AS address, decimals
    FROM token_catalog
    WHERE upper(symbol) IN ('USDT', 'USDC', 'DAI', 'TUSD', 'USDP', 'FRAX', 'USDE')
) s
GROUP BY chain, token_symbol
