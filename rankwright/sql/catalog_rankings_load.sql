SELECT scrape_batch_id, count(*) AS records, count(DISTINCT university_name) AS institutions
FROM stored_rankings
GROUP BY scrape_batch_id
