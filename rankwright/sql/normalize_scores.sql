-- Scores rescaled per batch so the best is 100, half-even to one decimal.
WITH f AS (
  SELECT id, scrape_batch_id, coalesce(CAST(overall_score AS DOUBLE), 0.0) AS overall_score, coalesce(CAST(teaching_score AS DOUBLE), 0.0) AS teaching_score, coalesce(CAST(research_score AS DOUBLE), 0.0) AS research_score, coalesce(CAST(citations_score AS DOUBLE), 0.0) AS citations_score, coalesce(CAST(industry_income_score AS DOUBLE), 0.0) AS industry_income_score, coalesce(CAST(international_outlook_score AS DOUBLE), 0.0) AS international_outlook_score FROM stored_rankings
), m AS (
  SELECT scrape_batch_id, max(overall_score) AS m_overall_score, max(teaching_score) AS m_teaching_score, max(research_score) AS m_research_score, max(citations_score) AS m_citations_score, max(industry_income_score) AS m_industry_income_score, max(international_outlook_score) AS m_international_outlook_score FROM f GROUP BY scrape_batch_id
)
SELECT id, f.scrape_batch_id, CASE WHEN m_overall_score > 0 THEN round_even(overall_score / m_overall_score * 100, 1) ELSE overall_score END AS overall_score, CASE WHEN m_teaching_score > 0 THEN round_even(teaching_score / m_teaching_score * 100, 1) ELSE teaching_score END AS teaching_score, CASE WHEN m_research_score > 0 THEN round_even(research_score / m_research_score * 100, 1) ELSE research_score END AS research_score, CASE WHEN m_citations_score > 0 THEN round_even(citations_score / m_citations_score * 100, 1) ELSE citations_score END AS citations_score, CASE WHEN m_industry_income_score > 0 THEN round_even(industry_income_score / m_industry_income_score * 100, 1) ELSE industry_income_score END AS industry_income_score, CASE WHEN m_international_outlook_score > 0 THEN round_even(international_outlook_score / m_international_outlook_score * 100, 1) ELSE international_outlook_score END AS international_outlook_score
FROM f JOIN m ON f.scrape_batch_id IS NOT DISTINCT FROM m.scrape_batch_id
