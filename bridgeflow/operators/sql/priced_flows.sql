-- Daily bridge flows of priced tokens valued at the as-of hourly price.
WITH legs AS ({{stable_legs|token_rows=priced_token_rows}}), p AS ({{asof_prices}}), v AS (
    SELECT legs.*, CAST(legs.amount AS DOUBLE) * p.price_usd AS value_usd
    FROM legs LEFT JOIN p ON p.chain = legs.chain AND p.transaction_hash = legs.transaction_hash
                         AND p.log_index = legs.log_index
)
SELECT day, chain, bridge, token_symbol,
       sum(CASE WHEN to_is_bridge THEN value_usd ELSE 0 END) AS in_usd,
       sum(CASE WHEN from_is_bridge THEN value_usd ELSE 0 END) AS out_usd,
       sum(CASE WHEN to_is_bridge THEN value_usd ELSE 0 END) - sum(CASE WHEN from_is_bridge THEN value_usd ELSE 0 END)
           AS net_usd,
       count(*) AS tx_count, count(DISTINCT counterparty) AS unique_wallets
FROM v
GROUP BY day, chain, bridge, token_symbol
