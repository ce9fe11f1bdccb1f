-- Per profile load batch: records with metrics, statistics and subjects, and
-- distinct countries (text after the last comma of the location) and subjects.
WITH p AS (
    SELECT
        scrape_batch_id,
        CASE WHEN json_valid(ranking_data) AND json_type(ranking_data) = 'OBJECT'
             THEN len(json_keys(ranking_data)) ELSE 0 END AS n_metrics,
        (student_total IS NOT NULL OR international_percentage IS NOT NULL
         OR gender_ratio IS NOT NULL OR student_staff_ratio IS NOT NULL) AS has_stats,
        CASE WHEN json_valid(subjects_data) AND json_type(subjects_data) = 'ARRAY'
             THEN json_array_length(subjects_data) ELSE 0 END AS n_subjects,
        nullif(regexp_replace(regexp_extract(
            CASE WHEN json_valid(additional_info) THEN additional_info ->> '$.location' END,
            '[^,]*$'), '^\s+|\s+$', '', 'g'), '') AS country,
        subjects_data
    FROM stored_details
),
names AS (
    SELECT scrape_batch_id, count(DISTINCT n) AS subjects
    FROM (SELECT scrape_batch_id, unnest(json_extract_string(subjects_data, '$[*].name')) AS n
          FROM p WHERE n_subjects > 0)
    WHERE n IS NOT NULL
    GROUP BY scrape_batch_id
)
SELECT p.scrape_batch_id,
       count(*) AS total,
       count(*) FILTER (WHERE n_metrics > 0) AS with_metrics,
       count(*) FILTER (WHERE has_stats) AS with_stats,
       count(*) FILTER (WHERE n_subjects > 0) AS with_subjects,
       count(DISTINCT country) AS countries,
       coalesce(any_value(names.subjects), 0) AS subjects
FROM p LEFT JOIN names USING (scrape_batch_id)
GROUP BY p.scrape_batch_id
