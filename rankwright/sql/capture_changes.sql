-- Each capture after the first of its URL, with the previous one and whether content changed.
WITH c AS (
  SELECT page_id, url, captured_at, html,
    lag(page_id) OVER w AS prev_page_id, lag(captured_at) OVER w AS prev_at, lag(html) OVER w AS prev_html,
    row_number() OVER w AS k
  FROM profile_pages WINDOW w AS (PARTITION BY url ORDER BY captured_at, page_id)
)
SELECT page_id, url, prev_page_id, html IS DISTINCT FROM prev_html AS changed,
  CAST(floor((epoch_us(captured_at) - epoch_us(prev_at)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM c WHERE k > 1
