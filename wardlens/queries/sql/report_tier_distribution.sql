-- Hospitals per tier and their share.
SELECT performance_tier, hospital_count, half_up(share, 1) AS percentage
FROM (SELECT performance_tier, count(*) AS hospital_count,
             100 * hospital_count / (SELECT count(*) FROM gold_scorecard) AS share
      FROM gold_scorecard GROUP BY performance_tier)
ORDER BY hospital_count DESC, performance_tier
