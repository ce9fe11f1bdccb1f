-- Stored ranking rows breaking a table rule, one row per rule broken.
WITH d AS (
  SELECT university_name, scrape_batch_id FROM stored_rankings
  WHERE university_name IS NOT NULL AND scrape_batch_id IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
), r AS (
  SELECT s.*, d.university_name IS NOT NULL AS dup FROM stored_rankings s
  LEFT JOIN d ON s.university_name = d.university_name AND s.scrape_batch_id = d.scrape_batch_id
)
SELECT id, 'name_null' AS rule FROM r WHERE university_name IS NULL
UNION ALL SELECT id, 'name_length' FROM r WHERE length(university_name) > 500
UNION ALL SELECT id, 'country_length' FROM r WHERE length(country) > 100
UNION ALL SELECT id, 'batch_length' FROM r WHERE length(scrape_batch_id) > 100
UNION ALL SELECT id, 'duplicate_name_batch' FROM r WHERE dup
