-- Connected groups of stored ranking rows linked by a shared non-empty URL or
-- a shared (name, country); each row gets its group's least id and size.
WITH RECURSIVE keys AS (
    SELECT id, 'u:' || university_url AS k FROM stored_rankings
    WHERE university_url IS NOT NULL AND university_url <> ''
    UNION ALL
    SELECT id, 'n:' || to_json([university_name, country]) FROM stored_rankings
    WHERE country IS NOT NULL
),
edges AS (
    SELECT a.id AS src, b.id AS dst FROM keys a JOIN keys b USING (k)
),
reach(src, dst) AS (
    SELECT id, id FROM stored_rankings
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
lab AS (SELECT src AS id, min(dst) AS institution_id FROM reach GROUP BY src)
SELECT id, institution_id, count(*) OVER (PARTITION BY institution_id) AS group_size FROM lab
