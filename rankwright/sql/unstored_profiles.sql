SELECT url, count(*) AS captures, max(captured_at) AS newest_capture
FROM profile_pages
WHERE html IS NOT NULL AND url IS NOT NULL
  AND url NOT IN (SELECT university_url FROM stored_details WHERE university_url IS NOT NULL)
GROUP BY url
