SELECT movie_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS days_listed
FROM listing_history
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM detail_history WHERE movie_id IS NOT NULL)
GROUP BY movie_id
