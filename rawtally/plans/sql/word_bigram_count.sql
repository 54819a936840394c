-- Occurrences of each pair of adjacent words within a line.
WITH w AS (SELECT regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Za-z-]+') AS ws FROM prose_lines),
i AS (SELECT ws, unnest(range(1, len(ws))) AS k FROM w WHERE len(ws) >= 2)
SELECT ws[k] AS first, ws[k + 1] AS second, CAST(count(*) AS BIGINT) AS n FROM i GROUP BY 1, 2
