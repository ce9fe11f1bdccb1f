-- Ranked profile URLs never captured.
SELECT university_url AS url, count(*) AS n_ranked, max(created_at) AS last_ranked_at
FROM stored_rankings
WHERE university_url IS NOT NULL AND university_url <> ''
  AND university_url NOT IN (SELECT url FROM profile_pages WHERE url IS NOT NULL)
GROUP BY university_url
