-- Flagged bridges per day and chain, strongest first, at most twelve.
SELECT day, chain, bridge, CAST(rnk AS INTEGER) AS rank, zscore_30d, net_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, chain
                                 ORDER BY abs(zscore_30d) DESC, abs(net_usd) DESC, bridge) AS rnk
    FROM ({{anomaly_scores}}) s
    WHERE is_anom_bridge
) r
WHERE rnk <= 12
