-- Raw transfers with repeated export rows removed.
SELECT DISTINCT transaction_hash, log_index, block_number, block_timestamp, chain, token_address,
       from_address, to_address, value, ingested_at
FROM token_transfers
