-- Bridge legs of stablecoin transfers.
SELECT day, chain, bridge, bridge_address, token_symbol, transaction_hash, log_index, amount,
       to_is_bridge, from_is_bridge, counterparty
FROM ({{stable_legs}}) legs
