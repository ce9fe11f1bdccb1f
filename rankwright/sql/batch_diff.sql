-- Institutions added, dropped, moved or unchanged between the two batches
-- loaded last (newest load time first, ties by batch id).
WITH b AS (
    SELECT scrape_batch_id, max(created_at) AS t FROM stored_rankings GROUP BY scrape_batch_id
    ORDER BY t DESC, scrape_batch_id DESC LIMIT 2
),
pick AS (
    SELECT (SELECT scrape_batch_id FROM b ORDER BY t DESC, scrape_batch_id DESC LIMIT 1) AS new_batch,
           coalesce((SELECT scrape_batch_id FROM b ORDER BY t ASC, scrape_batch_id ASC LIMIT 1 OFFSET 0), '') AS old_batch
),
firsts AS (
    SELECT scrape_batch_id, university_url, arg_min_null(rank_position, id) AS rank_position
    FROM stored_rankings
    WHERE university_url IS NOT NULL AND university_url <> ''
    GROUP BY scrape_batch_id, university_url
),
o AS (SELECT university_url, rank_position FROM firsts, pick WHERE scrape_batch_id = old_batch),
n AS (SELECT university_url, rank_position FROM firsts, pick WHERE scrape_batch_id = new_batch)
SELECT coalesce(n.university_url, o.university_url) AS university_url,
       CASE WHEN o.university_url IS NULL THEN 'added'
            WHEN n.university_url IS NULL THEN 'dropped'
            WHEN o.rank_position IS DISTINCT FROM n.rank_position THEN 'moved'
            ELSE 'same' END AS status,
       o.rank_position AS old_rank, n.rank_position AS new_rank,
       o.rank_position - n.rank_position AS delta
FROM o FULL OUTER JOIN n ON o.university_url = n.university_url
