SELECT DISTINCT movie_id FROM detail_history
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM listing_history WHERE movie_id IS NOT NULL)
