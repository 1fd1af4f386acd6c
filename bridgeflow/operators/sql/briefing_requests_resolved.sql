-- Each briefing request's day and chain with the service defaults applied.
SELECT request_id, received_at, day, chain, CASE WHEN day IS NULL THEN 'bad_day' ELSE 'ok' END AS status
FROM (
    SELECT request_id, received_at,
           CASE WHEN day IS NULL OR day = '' THEN CAST(timezone('Asia/Tokyo', received_at) AS DATE) - 1
                WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE)
           END AS day,
           CASE WHEN chain IS NULL OR chain = '' THEN 'ethereum' ELSE lower(chain) END AS chain
    FROM briefing_requests
) r
