-- Lines and files containing each word.
WITH w AS (SELECT DISTINCT path, "offset", unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Za-z-]+')) AS word FROM prose_lines)
SELECT word, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT path) AS BIGINT) AS n_files FROM w GROUP BY 1
