-- Word occurrences per file.
WITH w AS (SELECT path, unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Za-z-]+')) AS word FROM prose_lines)
SELECT path, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY 1, 2
