-- Each non-blank URL-file line resolved to the newest capture of that exact URL.
WITH l AS (
  SELECT list_id, line_no, regexp_replace(line, '^[\s\pZ\x{85}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS url
  FROM url_lists
), c AS (
  SELECT url, arg_max_null(page_id, (captured_at, page_id)) AS page_id, arg_max_null(captured_at, (captured_at, page_id)) AS captured_at,
    arg_max_null(html IS NULL OR html = '', (captured_at, page_id)) AS failed
  FROM profile_pages GROUP BY url
)
SELECT list_id, line_no, l.url, c.page_id, c.captured_at,
  CASE WHEN c.page_id IS NULL THEN 'missing' WHEN c.failed THEN 'failed' ELSE 'ok' END AS status
FROM l LEFT JOIN c ON l.url = c.url WHERE l.url <> ''
