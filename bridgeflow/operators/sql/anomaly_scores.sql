-- Prior-30-day z-score of each bridge's daily net flow (self-join over the prior days).
WITH b AS (
    SELECT day, chain, bridge, CAST(sum(net_amount_usd) AS DOUBLE) AS net_usd
    FROM ({{daily_flows}}) f GROUP BY day, chain, bridge
), s AS (
    SELECT x.day, x.chain, x.bridge, x.net_usd,
           count(y.net_usd) AS n, avg(y.net_usd) AS m, stddev_samp(y.net_usd) AS sd
    FROM b x LEFT JOIN b y
      ON y.chain = x.chain AND y.bridge = x.bridge AND y.day BETWEEN x.day - 30 AND x.day - 1
    GROUP BY x.day, x.chain, x.bridge, x.net_usd
), z AS (
    SELECT day, chain, bridge, net_usd,
           CASE WHEN n >= 7 AND sd <> 0 AND net_usd IS NOT NULL THEN (net_usd - m) / sd END AS zscore_30d
    FROM s
)
SELECT day, chain, bridge, zscore_30d, net_usd, coalesce(abs(zscore_30d) >= 3.0, false) AS is_anom_bridge
FROM z
