-- Per profile load batch: metric entries, statistic entries and subjects.
SELECT scrape_batch_id,
       sum(CASE WHEN json_valid(ranking_data) AND json_type(ranking_data) = 'OBJECT'
                THEN len(json_keys(ranking_data)) ELSE 0 END)::BIGINT AS metric_entries,
       sum((student_total IS NOT NULL)::INT + (international_percentage IS NOT NULL)::INT
           + (gender_ratio IS NOT NULL)::INT + (student_staff_ratio IS NOT NULL)::INT)::BIGINT AS stat_entries,
       sum(CASE WHEN json_valid(subjects_data) AND json_type(subjects_data) = 'ARRAY'
                THEN json_array_length(subjects_data) ELSE 0 END)::BIGINT AS subject_entries
FROM stored_details
GROUP BY scrape_batch_id
