-- Runs of eight bases in whole records, joined from their lines, with both strands taken together.
WITH marked AS (
  SELECT path, "offset", upper(line) AS line, starts_with(line, '>') AS header,
    sum(CAST(starts_with(line, '>') AS INTEGER)) OVER (PARTITION BY path ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS record
  FROM sequence_lines
), records AS (
  SELECT string_agg(line, '' ORDER BY "offset") AS bases FROM marked WHERE NOT header GROUP BY path, record
), runs AS (
  SELECT substr(bases, CAST(start AS BIGINT), 8) AS run FROM records, unnest(range(1, len(bases) - 6)) AS t(start)
), counted AS (SELECT run, count(*) AS n FROM runs WHERE regexp_full_match(run, '[ACGT]{8}') GROUP BY 1)
SELECT least(run, reverse(translate(run, 'ACGT', 'TGCA'))) AS kmer, CAST(sum(n) AS BIGINT) AS n FROM counted GROUP BY 1
