-- Scores more than three sample standard deviations from their batch mean.
WITH l AS (
  SELECT id, scrape_batch_id, c."column", c.value FROM stored_rankings,
  LATERAL (VALUES ('overall_score', CAST(overall_score AS DOUBLE)), ('teaching_score', CAST(teaching_score AS DOUBLE)),
    ('research_score', CAST(research_score AS DOUBLE)), ('citations_score', CAST(citations_score AS DOUBLE)),
    ('industry_income_score', CAST(industry_income_score AS DOUBLE)),
    ('international_outlook_score', CAST(international_outlook_score AS DOUBLE))) AS c("column", value)
  WHERE c.value IS NOT NULL
), s AS (SELECT scrape_batch_id, "column", avg(value) AS mu, stddev_samp(value) AS sd FROM l GROUP BY ALL)
SELECT id, l.scrape_batch_id, l."column", value, (value - mu) / sd AS z
FROM l JOIN s ON l.scrape_batch_id = s.scrape_batch_id AND l."column" = s."column"
WHERE sd IS NOT NULL AND sd <> 0 AND abs((value - mu) / sd) > 3
