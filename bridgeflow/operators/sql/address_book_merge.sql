-- The bridge book merged insert-only into an empty book: per lower-cased key, the notes
-- of its earliest row (undated rows last) and its earliest added_at.
SELECT lower(chain) AS chain, lower(bridge) AS bridge, lower(bridge_address) AS bridge_address,
       arg_min(notes, coalesce(added_at, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS notes,
       min(added_at) AS added_at
FROM bridge_address_book
GROUP BY lower(chain), lower(bridge), lower(bridge_address)
