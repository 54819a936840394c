-- Case-insensitive base counts and GC fraction per record.
WITH h AS (
  SELECT path, "offset", line, CASE WHEN starts_with(line, '>') THEN regexp_extract(line, '^>(\S*)', 1) END AS header
  FROM sequence_lines
), t AS (
  SELECT path, "offset", line, header,
         last_value(header IGNORE NULLS) OVER (PARTITION BY path ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_id
  FROM h
), s AS (SELECT path, "offset", record_id, line FROM t WHERE header IS NULL), per AS (
  SELECT path, record_id,
    sum(length(line) - length(regexp_replace(line, '[Aa]', '', 'g'))) AS a,
    sum(length(line) - length(regexp_replace(line, '[Cc]', '', 'g'))) AS c,
    sum(length(line) - length(regexp_replace(line, '[Gg]', '', 'g'))) AS g,
    sum(length(line) - length(regexp_replace(line, '[Tt]', '', 'g'))) AS t,
    sum(length(line) - length(regexp_replace(line, '[Nn]', '', 'g'))) AS nn,
    sum(length(line)) AS len
  FROM s WHERE record_id IS NOT NULL GROUP BY 1, 2
), rec AS (
  SELECT DISTINCT path, regexp_extract(line, '^>(\S*)', 1) AS record_id FROM sequence_lines WHERE starts_with(line, '>')
), j AS (
  SELECT rec.path, rec.record_id, coalesce(a, 0) AS a, coalesce(c, 0) AS c, coalesce(g, 0) AS g,
         coalesce(t, 0) AS t, coalesce(nn, 0) AS nn, coalesce(len, 0) AS len
  FROM rec LEFT JOIN per USING (path, record_id)
)
SELECT path, record_id, CAST(a AS BIGINT) AS n_a, CAST(c AS BIGINT) AS n_c, CAST(g AS BIGINT) AS n_g, CAST(t AS BIGINT) AS n_t,
       CAST(nn AS BIGINT) AS n_n, CAST(len - a - c - g - t - nn AS BIGINT) AS n_other,
       CASE WHEN a + c + g + t > 0 THEN (g + c) / (a + c + g + t) END AS gc_fraction
FROM j
