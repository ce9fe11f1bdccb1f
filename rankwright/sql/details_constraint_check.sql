-- Stored profile rows breaking a table rule, one row per rule broken.
WITH d AS (SELECT university_url FROM stored_details WHERE university_url IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT id, 'name_null' AS rule FROM stored_details WHERE university_name IS NULL
UNION ALL SELECT id, 'name_length' FROM stored_details WHERE length(university_name) > 500
UNION ALL SELECT id, 'gender_ratio_length' FROM stored_details WHERE length(gender_ratio) > 100
UNION ALL SELECT id, 'batch_length' FROM stored_details WHERE length(scrape_batch_id) > 100
UNION ALL SELECT id, 'stat_length' FROM stored_details
  WHERE length(student_total) > 50 OR length(international_percentage) > 50 OR length(student_staff_ratio) > 50
UNION ALL SELECT id, 'duplicate_url' FROM stored_details WHERE university_url IN (SELECT university_url FROM d)
