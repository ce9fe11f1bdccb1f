-- Groups of captures of one URL with identical content.
SELECT url, count(*) AS copies, min(page_id) AS keep_page_id, list(page_id ORDER BY page_id) AS page_ids,
  min(captured_at) AS first_at, max(captured_at) AS last_at
FROM profile_pages WHERE html IS NOT NULL
GROUP BY url, html HAVING count(*) > 1
