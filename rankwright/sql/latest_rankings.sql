-- The 100 most recently loaded rows, best rank first within a load time.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, rank_position ASC NULLS LAST, id) AS INTEGER) AS ord,
  id, rank_position, university_name, country, overall_score, created_at, scrape_batch_id
FROM stored_rankings
ORDER BY created_at DESC, rank_position ASC NULLS LAST, id
LIMIT 100
