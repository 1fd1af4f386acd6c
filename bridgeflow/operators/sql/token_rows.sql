-- Catalog rows counted as stablecoins (repeats kept).  A building block.
SELECT chain, lower(address) AS token_address, upper(symbol) AS token_symbol, decimals
FROM token_catalog
WHERE upper(symbol) IN ('USDT', 'USDC', 'DAI', 'TUSD', 'USDP', 'FRAX', 'USDE')
