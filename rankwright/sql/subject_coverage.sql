-- Per subject name: institutions teaching it, category headings it appears
-- under and listings, over the latest stored profile of each URL.
WITH latest AS (
    SELECT university_url, arg_max_null(subjects_data, id) AS subjects_data
    FROM stored_details
    WHERE university_url IS NOT NULL AND university_url <> ''
    GROUP BY university_url
),
items AS (
    SELECT university_url,
           unnest(json_extract_string(subjects_data, '$[*].category')) AS category,
           unnest(json_extract_string(subjects_data, '$[*].name')) AS subject
    FROM latest
    WHERE json_valid(subjects_data) AND json_type(subjects_data) = 'ARRAY'
)
SELECT subject,
       count(DISTINCT university_url) AS institutions,
       count(DISTINCT category) AS categories,
       count(*) AS listings
FROM items
WHERE subject IS NOT NULL AND subject <> ''
GROUP BY subject
