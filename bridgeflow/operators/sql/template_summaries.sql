-- Fallback briefing text per requested target: header, conclusion, up to five flow lines
-- (evidence rows on the anomaly route, top flows otherwise) and the action line.
WITH t AS (
    SELECT DISTINCT day, chain FROM ({{briefing_requests_resolved}}) r WHERE status = 'ok'
), a AS (
    SELECT DISTINCT day, chain FROM ({{anomalous_bridges}}) x
), routed AS (
    SELECT t.day, t.chain, CASE WHEN a.day IS NOT NULL THEN 'anomaly' ELSE 'no_anomaly' END AS route
    FROM t LEFT JOIN a ON a.day = t.day AND a.chain = t.chain
), candidates AS (
    SELECT 'anomaly' AS route, * FROM ({{anomaly_evidence}}) e
    UNION ALL
    SELECT 'no_anomaly' AS route, * FROM ({{top_flows}}) f
), lines AS (
    SELECT r.day, r.chain, c.rank,
           '- ' || coalesce(c.chain, 'None') || '/' || coalesce(c.bridge, 'None') || ' '
           || coalesce(c.token_symbol, 'None') || ': net≈' || coalesce(CAST(c.net_usd AS VARCHAR), 'None')
           || ', tx=' || coalesce(CAST(c.tx_count AS VARCHAR), 'None')
           || ', wallets=' || coalesce(CAST(c.unique_wallets AS VARCHAR), 'None') AS line
    FROM routed r JOIN candidates c ON c.route = r.route AND c.day = r.day AND c.chain = r.chain
    WHERE c.rank <= 5
), body AS (
    SELECT day, chain, 'Top flows:' || chr(10) || string_agg(line, chr(10) ORDER BY rank) AS body
    FROM lines GROUP BY day, chain
)
SELECT r.day, r.chain, r.route,
       '[Cross-Chain Flow Briefing | ' || strftime(r.day, '%Y-%m-%d') || ']' || chr(10)
       || 'Conclusion: ' || CASE WHEN r.route = 'anomaly' THEN 'Anomaly detected but model failed (fallback)'
                                 ELSE 'No significant anomaly' END || '.' || chr(10)
       || coalesce(b.body, 'Top flows: none.') || chr(10)
       || 'Action: keep watching major bridges/tokens; set threshold alerts for large addresses.' AS summary
FROM routed r LEFT JOIN body b ON b.day = r.day AND b.chain = r.chain
