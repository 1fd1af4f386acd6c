-- Current registry contents: the hash of the last publication per day and chain.
SELECT day, chain, summaryHash, publications, blockNumber AS last_block
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, chain ORDER BY blockNumber DESC, logIndex DESC, txHash DESC) AS r,
           count(*) OVER (PARTITION BY day, chain) AS publications
    FROM ({{registry_publications}}) p
) s
WHERE r = 1
