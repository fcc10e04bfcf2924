SELECT movie_id, date, count(*)::BIGINT AS counts FROM listing_history
WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
