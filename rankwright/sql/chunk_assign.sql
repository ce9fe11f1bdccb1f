-- 1000-row chunks within each batch in id order, with per-chunk load ids for large batches.
WITH r AS (
  SELECT id, scrape_batch_id, row_number() OVER (PARTITION BY scrape_batch_id ORDER BY id) AS n,
    count(*) OVER (PARTITION BY scrape_batch_id) AS rows FROM stored_rankings
)
SELECT id, scrape_batch_id, CAST((n - 1) // 1000 + 1 AS INTEGER) AS chunk_no,
  CASE WHEN rows <= 1000 THEN scrape_batch_id ELSE scrape_batch_id || '_rankings_' || CAST((n - 1) // 1000 + 1 AS VARCHAR) END AS load_batch_id,
  (n - 1) // 1000 + 1 = 1 AS first_chunk
FROM r
