-- Each edition's results URL, its capture count and newest capture.
SELECT e.edition_id, e.year, e.view,
  'https://rankings.example.org/world-university-rankings/' || e.year || '/world-ranking/results?view=' || e.view AS results_url,
  count(p.page_id) AS captures, max(p.captured_at) AS last_captured_at
FROM ranking_editions e LEFT JOIN league_pages p ON p.year = e.year AND p.view = e.view
GROUP BY e.edition_id, e.year, e.view
