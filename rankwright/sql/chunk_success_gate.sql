-- Per batch: chunks, chunks without a rule-breaking row, and whether at least 80% passed.
WITH d AS (
  SELECT university_name, scrape_batch_id FROM stored_rankings
  WHERE university_name IS NOT NULL AND scrape_batch_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), r AS (
  SELECT s.scrape_batch_id, (row_number() OVER (PARTITION BY s.scrape_batch_id ORDER BY s.id) - 1) // 1000 + 1 AS chunk_no,
    (s.university_name IS NULL OR length(s.university_name) > 500 OR coalesce(length(s.country) > 100, false)
     OR length(s.scrape_batch_id) > 100 OR d.university_name IS NOT NULL) AS bad
  FROM stored_rankings s LEFT JOIN d ON s.university_name = d.university_name AND s.scrape_batch_id = d.scrape_batch_id
), c AS (SELECT scrape_batch_id, chunk_no, bool_or(bad) AS bad FROM r GROUP BY ALL)
SELECT scrape_batch_id, CAST(count(*) AS INTEGER) AS chunks, CAST(count(*) FILTER (WHERE NOT bad) AS INTEGER) AS ok_chunks,
  count(*) FILTER (WHERE NOT bad) / count(*) >= 0.8 AS passed
FROM c GROUP BY scrape_batch_id
