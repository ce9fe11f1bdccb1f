-- Rescaled overall score per batch and its band; 0 and out-of-range have none.
WITH f AS (
  SELECT id, scrape_batch_id, coalesce(CAST(overall_score AS DOUBLE), 0.0) AS s FROM stored_rankings
), m AS (SELECT scrape_batch_id, max(s) AS m FROM f GROUP BY scrape_batch_id),
n AS (
  SELECT id, f.scrape_batch_id, CASE WHEN m > 0 THEN round_even(s / m * 100, 1) ELSE s END AS overall_score
  FROM f JOIN m ON f.scrape_batch_id IS NOT DISTINCT FROM m.scrape_batch_id
)
SELECT id, scrape_batch_id, overall_score,
  CASE WHEN overall_score > 0 AND overall_score <= 30 THEN 'Poor'
       WHEN overall_score > 30 AND overall_score <= 50 THEN 'Fair'
       WHEN overall_score > 50 AND overall_score <= 70 THEN 'Good'
       WHEN overall_score > 70 AND overall_score <= 90 THEN 'Very Good'
       WHEN overall_score > 90 AND overall_score <= 100 THEN 'Excellent' END AS score_category
FROM n
