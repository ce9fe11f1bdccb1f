-- Names listed more than once within a batch, with their ids ascending.
SELECT scrape_batch_id, university_name, count(*) AS n_rows, list(id ORDER BY id) AS ids
FROM stored_rankings WHERE university_name IS NOT NULL
GROUP BY scrape_batch_id, university_name HAVING count(*) > 1
