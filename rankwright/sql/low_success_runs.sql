-- Runs with URLs whose success percentage is below 70.
SELECT id, batch_id, scrape_type, successful_scrapes / total_urls * 100.0 AS rate, error_details
FROM scrape_logs WHERE total_urls > 0 AND successful_scrapes / total_urls * 100.0 < 70
