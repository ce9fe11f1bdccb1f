-- Per batch and country: rows, mean overall, best rank, share of rows with any country.
WITH t AS (SELECT scrape_batch_id, count(*) AS n FROM stored_rankings WHERE country IS NOT NULL GROUP BY 1)
SELECT r.scrape_batch_id, country, count(*) AS institutions, avg(CAST(overall_score AS DOUBLE)) AS mean_overall,
  min(rank_position) AS best_rank, count(*) / any_value(t.n) * 100.0 AS share
FROM stored_rankings r JOIN t ON r.scrape_batch_id = t.scrape_batch_id
WHERE country IS NOT NULL AND country <> ''
GROUP BY r.scrape_batch_id, country
