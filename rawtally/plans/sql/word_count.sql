-- Occurrences of each upper-cased ASCII-letter word.
WITH w AS (SELECT unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Za-z-]+')) AS word FROM prose_lines)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY 1
