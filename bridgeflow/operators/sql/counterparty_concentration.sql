-- Share of each bridge's daily inflow coming from its largest sender.
WITH cp AS (
    SELECT day, chain, bridge, counterparty, CAST(sum(amount) AS DECIMAL(38, 18)) AS sender_in, count(*) AS n
    FROM ({{stable_legs}}) l
    WHERE to_is_bridge AND counterparty IS NOT NULL
    GROUP BY day, chain, bridge, counterparty
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, chain, bridge ORDER BY sender_in DESC NULLS LAST, counterparty) AS r
    FROM cp
)
SELECT day, chain, bridge, CAST(sum(n) AS BIGINT) AS inbound_legs, count(*) AS inbound_wallets,
       max(CASE WHEN r = 1 THEN counterparty END) AS top_counterparty,
       max(CASE WHEN r = 1 THEN sender_in END) AS top_in_usd,
       CAST(sum(sender_in) AS DECIMAL(38, 18)) AS in_usd,
       CASE WHEN sum(sender_in) <> 0
            THEN CAST(max(CASE WHEN r = 1 THEN sender_in END) AS DOUBLE) / CAST(sum(sender_in) AS DOUBLE) END AS top_share
FROM ranked
GROUP BY day, chain, bridge
