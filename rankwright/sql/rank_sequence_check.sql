-- Ranked rows whose rank is below the previous ranked row of the batch in id order.
WITH r AS (
  SELECT id, scrape_batch_id, rank_position,
    lag(rank_position) OVER (PARTITION BY scrape_batch_id ORDER BY id) AS prev_rank
  FROM stored_rankings WHERE rank_position IS NOT NULL
)
SELECT id, scrape_batch_id, rank_position, prev_rank FROM r WHERE rank_position < prev_rank
