-- Bridge-days flagged by the anomaly scores over all transfers.
SELECT day, chain, bridge, zscore_30d, net_usd FROM ({{anomaly_scores}}) s WHERE is_anom_bridge
