-- Every registry publication with its version within its key.
SELECT day, chain, txHash, blockNumber, logIndex, summaryHash, CAST(version AS INTEGER) AS version,
       version = n_versions AS is_current,
       coalesce(summaryHash <> previous_hash, false) AS hash_changed
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, chain ORDER BY blockNumber, logIndex, txHash) AS version,
           count(*) OVER (PARTITION BY day, chain) AS n_versions,
           lag(summaryHash) OVER (PARTITION BY day, chain ORDER BY blockNumber, logIndex, txHash) AS previous_hash
    FROM ({{registry_publications}}) p
) v
