-- Every valid publication of the registry contract.  A building block.
SELECT lower(transaction_hash) AS txHash, block_number AS blockNumber, log_index AS logIndex,
       day, chain, summary_hash AS summaryHash
FROM ({{publication_fields}}) p
WHERE valid AND lower(address) = '0x7ac3e19b0c44d2f5a83e6b91d0f2c5e4a9d1b3c8'
