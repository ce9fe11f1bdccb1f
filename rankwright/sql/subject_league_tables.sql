WITH profile AS (
  SELECT university_url, arg_max(coalesce(subjects_data, '[]'), id) AS subjects
  FROM stored_details WHERE university_url <> '' GROUP BY university_url
), taught AS (
  SELECT DISTINCT university_url, trim(s ->> '$.name') AS subject
  FROM (SELECT university_url, unnest(from_json(CASE WHEN json_valid(subjects) THEN subjects ELSE '[]' END, '["JSON"]')) AS s FROM profile)
  WHERE trim(s ->> '$.name') <> ''
), listed AS (
  SELECT * FROM stored_rankings WHERE university_url <> ''
  QUALIFY row_number() OVER (PARTITION BY scrape_batch_id, university_url ORDER BY id) = 1
)
SELECT scrape_batch_id, subject, university_url, university_name, rank_position, overall_score,
       (rank() OVER (PARTITION BY scrape_batch_id, subject
                     ORDER BY rank_position ASC NULLS LAST, overall_score DESC NULLS LAST))::INT AS position
FROM listed JOIN taught USING (university_url)
