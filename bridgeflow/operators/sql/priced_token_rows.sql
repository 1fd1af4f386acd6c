-- Catalog rows of tokens that have hourly prices on their chain (repeats kept, symbol as
-- listed).  A building block.
SELECT c.chain, lower(c.address) AS token_address, c.symbol AS token_symbol, c.decimals
FROM token_catalog c
WHERE EXISTS (SELECT 1 FROM hourly_prices p WHERE p.chain = c.chain AND lower(p.token_address) = lower(c.address))
