WITH parsed AS (
  SELECT batch_id, id, CASE WHEN json_valid(error_details) THEN error_details::JSON -> '$.errors' END AS listed FROM scrape_logs
), logged AS (
  SELECT batch_id, flatten(list(
    list_transform(list_filter(from_json(listed, '["JSON"]'), lambda e: json_type(e) = 'VARCHAR'), lambda e: e ->> '$') ORDER BY id)) AS errors
  FROM parsed WHERE json_type(listed) = 'ARRAY' GROUP BY batch_id
)
SELECT l.batch_id, min(start_time) AS start_time, max(end_time) AS end_time,
       CASE WHEN count(*) = count(end_time) THEN 'completed' ELSE 'failed' END AS status,
       list_sort(list(DISTINCT scrape_type)) AS steps,
       sum(total_urls)::BIGINT AS total_urls, sum(successful_scrapes)::BIGINT AS successful_scrapes,
       sum(failed_scrapes)::BIGINT AS failed_scrapes,
       coalesce(list_sort(list(DISTINCT substr(scrape_type, 8)) FILTER (scrape_type LIKE 'export\_%' ESCAPE '\' AND end_time IS NOT NULL)), []) AS exported_to,
       coalesce(any_value(g.errors), []) AS errors
FROM scrape_logs l LEFT JOIN logged g ON l.batch_id IS NOT DISTINCT FROM g.batch_id
GROUP BY l.batch_id
