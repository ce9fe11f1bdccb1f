-- Six scores as doubles, missing ones as 0.0; rank unchanged.
SELECT id, rank_position, coalesce(CAST(overall_score AS DOUBLE), 0.0) AS overall_score, coalesce(CAST(teaching_score AS DOUBLE), 0.0) AS teaching_score, coalesce(CAST(research_score AS DOUBLE), 0.0) AS research_score, coalesce(CAST(citations_score AS DOUBLE), 0.0) AS citations_score, coalesce(CAST(industry_income_score AS DOUBLE), 0.0) AS industry_income_score, coalesce(CAST(international_outlook_score AS DOUBLE), 0.0) AS international_outlook_score
FROM stored_rankings
