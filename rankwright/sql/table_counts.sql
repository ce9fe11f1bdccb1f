-- Row count of each warehouse table.
SELECT 'university_rankings' AS table_name, count(*) AS row_count FROM stored_rankings
UNION ALL SELECT 'university_details', count(*) FROM stored_details
UNION ALL SELECT 'scraping_logs', count(*) FROM scrape_logs
