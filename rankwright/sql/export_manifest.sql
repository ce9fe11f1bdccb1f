-- One row describing the stored rankings table as exported.
SELECT count(*) AS record_count,
       ['id', 'rank_position', 'university_name', 'country', 'university_url', 'overall_score',
        'teaching_score', 'research_score', 'citations_score', 'industry_income_score',
        'international_outlook_score', 'created_at', 'updated_at', 'scrape_batch_id'] AS column_names,
       ['bigint', 'int', 'string', 'string', 'string', 'decimal(5,2)', 'decimal(5,2)', 'decimal(5,2)',
        'decimal(5,2)', 'decimal(5,2)', 'decimal(5,2)', 'timestamp_ntz', 'timestamp_ntz', 'string'] AS column_types,
       14 AS column_count,
       (SELECT max(updated_at) FROM stored_rankings) AS export_time
FROM stored_rankings
