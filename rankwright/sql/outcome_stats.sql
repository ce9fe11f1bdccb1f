-- Per URL file: URLs requested, resolved and failed, and the success percentage.
WITH l AS (
  SELECT list_id, line_no, regexp_replace(line, '^[\s\pZ\x{85}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS url
  FROM url_lists
), c AS (
  SELECT url, arg_max_null(html IS NULL OR html = '', (captured_at, page_id)) AS failed FROM profile_pages GROUP BY url
), s AS (
  SELECT list_id, count(*) FILTER (WHERE l.url <> '') AS requested,
    count(*) FILTER (WHERE l.url <> '' AND c.failed = false) AS succeeded
  FROM l LEFT JOIN c ON l.url = c.url GROUP BY list_id
)
SELECT list_id, requested, succeeded, requested - succeeded AS failed,
  CASE WHEN requested > 0 THEN succeeded / requested * 100.0 END AS success_pct
FROM s
