-- Per URL: captures, failures, first and last capture, whole days to the newest capture overall.
SELECT url, count(*) AS captures, count(*) FILTER (WHERE html IS NULL OR html = '') AS failed,
  min(captured_at) AS first_at, max(captured_at) AS last_at,
  CAST(floor((epoch_us((SELECT max(captured_at) FROM profile_pages)) - epoch_us(max(captured_at))) / 86400000000.0) AS BIGINT) AS age_days
FROM profile_pages GROUP BY url
