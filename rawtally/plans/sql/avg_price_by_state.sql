-- Mean price per state field as written (ok lines).
WITH l AS (
  SELECT path, "offset", line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM listing_lines
), s AS (
  SELECT path, "offset", line, f[10] AS state, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pt,
    CASE WHEN len(f) < 10 THEN 'short'
         WHEN NOT regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'bad_price'
         ELSE 'ok' END AS status
  FROM l
), ok AS (SELECT state, TRY_CAST(pt AS DOUBLE) AS price FROM s WHERE status = 'ok')
SELECT state, avg(price) AS avg_price FROM ok GROUP BY 1
