-- Per institution URL: batches, first and last load, best, first and latest rank, change.
SELECT university_url,
  count(DISTINCT scrape_batch_id) AS batches,
  min(created_at) AS first_seen, max(created_at) AS last_seen,
  min(rank_position) AS best_rank,
  arg_min_null(rank_position, (created_at, id)) AS first_rank,
  arg_max_null(rank_position, (created_at, id)) AS latest_rank,
  arg_max_null(overall_score, (created_at, id)) AS latest_overall,
  arg_min_null(rank_position, (created_at, id)) - arg_max_null(rank_position, (created_at, id)) AS rank_change
FROM stored_rankings WHERE university_url IS NOT NULL AND university_url <> ''
GROUP BY university_url
