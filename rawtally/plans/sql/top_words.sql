-- The hundred most frequent words, ties by word.
WITH w AS (SELECT unnest(regexp_extract_all(upper(replace(line, 'ß', 'ss')), '[A-Za-z-]+')) AS word FROM prose_lines),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "C") AS INTEGER) AS rank, word, n FROM c)
SELECT rank, word, n FROM r WHERE rank <= 100
