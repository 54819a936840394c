-- Weight of each word in each file: occurrences times ln(files / files with the word).
WITH w AS (SELECT path, unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Za-z-]+')) AS word FROM prose_lines),
counts AS (SELECT path, word, count(*) AS n FROM w GROUP BY 1, 2),
files AS (SELECT word, count(*) AS n_files FROM counts GROUP BY 1)
SELECT path, word, CAST(n AS BIGINT) AS n, CAST(n_files AS BIGINT) AS n_files,
  n * ln((SELECT count(DISTINCT path) FROM prose_lines) / n_files) AS score
FROM counts JOIN files USING (word)
