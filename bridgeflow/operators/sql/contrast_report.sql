-- Chain row first, then the day's bridge-token rows by absolute net.
SELECT *, CAST(row_number() OVER (PARTITION BY day, chain
                                  ORDER BY CASE WHEN level = '_CHAIN' THEN 0 ELSE 1 END,
                                           abs(coalesce(net_usd_d, 0)) DESC, bridge, token_symbol)
               AS INTEGER) AS position
FROM (
    SELECT * FROM ({{chain_contrast}}) c
    UNION ALL
    SELECT * FROM ({{pair_contrast}}) p
) s
