-- Per batch: size, countries, URL coverage, overall range (null as 0), first ten names by id.
SELECT scrape_batch_id,
  count(*) AS total_rows,
  count(DISTINCT CASE WHEN country <> '' THEN country END) AS countries,
  count(*) FILTER (WHERE university_url IS NOT NULL AND university_url <> '') AS with_url,
  count(*) FILTER (WHERE university_url IS NOT NULL AND university_url <> '') / count(*) * 100.0 AS url_pct,
  min(coalesce(CAST(overall_score AS DOUBLE), 0.0)) AS min_overall,
  max(coalesce(CAST(overall_score AS DOUBLE), 0.0)) AS max_overall,
  list(university_name ORDER BY id)[1:10] AS first_ten
FROM stored_rankings GROUP BY scrape_batch_id
