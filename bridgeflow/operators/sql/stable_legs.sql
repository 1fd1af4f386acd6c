-- Stablecoin bridge legs: each stablecoin transfer row with each book triple of its chain
-- whose address is either endpoint.  A building block of other statements.
SELECT
    s.day, s.chain, b.bridge, b.bridge_address, s.token_symbol, s.transaction_hash, s.log_index, s.amount,
    coalesce(s.to_address = b.bridge_address, false) AS to_is_bridge,
    coalesce(s.from_address = b.bridge_address, false) AS from_is_bridge,
    CASE WHEN coalesce(s.to_address = b.bridge_address, false) THEN s.from_address ELSE s.to_address END
        AS counterparty
FROM ({{stable_transfers}}) s
JOIN (
    SELECT DISTINCT lower(chain) AS chain, lower(bridge) AS bridge, lower(bridge_address) AS bridge_address
    FROM bridge_address_book
) b ON b.chain = s.chain AND (s.from_address = b.bridge_address OR s.to_address = b.bridge_address)
