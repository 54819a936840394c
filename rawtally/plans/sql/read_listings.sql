-- Listing id, state, price and status of every listing line.
WITH l AS (
  SELECT path, "offset", string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM listing_lines
), s AS (
  SELECT path, "offset", f[1] AS listing_id, f[10] AS state, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pt,
    CASE WHEN len(f) < 10 THEN 'short'
         WHEN NOT regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'bad_price'
         ELSE 'ok' END AS status
  FROM l
)
SELECT path, "offset", listing_id, CASE WHEN status <> 'short' THEN state END AS state,
       CASE WHEN status = 'ok' THEN TRY_CAST(pt AS DOUBLE) END AS price, status
FROM s
