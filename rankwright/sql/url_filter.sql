-- URL-file lines that are profile URLs of the rankings site, stripped.
SELECT list_id, line_no, u AS url FROM (
  SELECT list_id, line_no, regexp_replace(line, '^[\s\pZ\x{85}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS u FROM url_lists
) WHERE starts_with(u, 'http') AND contains(u, 'rankings.example.org') AND contains(u, '/world-university-rankings/')
