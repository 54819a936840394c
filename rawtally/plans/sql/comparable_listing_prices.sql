-- Current price of each listing beside the mean of all others with the same state and bedrooms and an area at most 50 apart.
WITH csv AS (
  SELECT path, "offset", ingested_at, list_transform(
    regexp_extract_all(',' || line, ',((?:[^,"]+|"[^"]*")*)', 1),
    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END
  ) AS f
  FROM listing_lines
  WHERE len(replace(line, '"', '')) % 2 = len(line) % 2
), records AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS listing_id, path, "offset", ingested_at, regexp_replace(replace(replace(f[3], '$', ''), ',', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price,
    lower(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bedrooms, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS area
  FROM csv
), latest AS (
  SELECT * FROM records WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
), listings AS (
  SELECT listing_id, state, bedrooms, CAST(price AS DOUBLE) AS price, CAST(area AS DOUBLE) AS area FROM latest
  WHERE regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(area, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND state != '' AND bedrooms != ''
)
SELECT a.listing_id, a.price, CAST(count(b.listing_id) AS BIGINT) AS n_comparables, avg(b.price) AS comparable_price
FROM listings a LEFT JOIN listings b
  ON a.state = b.state AND a.bedrooms = b.bedrooms AND abs(a.area - b.area) <= 50 AND a.listing_id != b.listing_id
GROUP BY a.listing_id, a.price
