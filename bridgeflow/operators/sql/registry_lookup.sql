-- Published hash of every attested day and chain; 32 zero bytes when never published.
SELECT k.day, k.chain,
       coalesce(s.summaryHash, '0x0000000000000000000000000000000000000000000000000000000000000000') AS summaryHash
FROM (
    SELECT DISTINCT strftime(day, '%Y-%m-%d') AS day, coalesce(chain, 'ethereum') AS chain FROM briefing_archive
) k
LEFT JOIN ({{registry_state}}) s ON s.day = k.day AND s.chain = k.chain
