-- The listings with fewer stars than at the hospital's last rating.
SELECT *, previous_rating >= 4 AND rating < 4 AS left_high_tier
FROM rating_steps WHERE rating < previous_rating
