-- One stored profile row per URL, the one with the greatest id.
SELECT university_url, arg_max_null(id, id) AS id, arg_max_null(university_name, id) AS university_name,
  arg_max_null(ranking_data, id) AS ranking_data, arg_max_null(subjects_data, id) AS subjects_data,
  arg_max_null(additional_info, id) AS additional_info, arg_max_null(scrape_batch_id, id) AS scrape_batch_id,
  count(*) AS n_rows
FROM stored_details WHERE university_url IS NOT NULL AND university_url <> ''
GROUP BY university_url
