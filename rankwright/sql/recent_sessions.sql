-- Runs and mean success rate per type over the 30 days up to the newest run.
SELECT scrape_type, count(*) AS runs, avg(CAST(success_rate AS DOUBLE)) AS avg_success_rate
FROM scrape_logs
WHERE created_at >= (SELECT max(created_at) FROM scrape_logs) - INTERVAL 30 DAY
GROUP BY scrape_type
