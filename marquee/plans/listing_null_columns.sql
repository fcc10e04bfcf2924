SELECT column_name, null_count FROM (
  SELECT 'movie_id' AS column_name, count(*) FILTER (WHERE movie_id IS NULL) AS null_count FROM listing_history
  UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM listing_history
  UNION ALL SELECT 'vote_average', count(*) FILTER (WHERE vote_average IS NULL) FROM listing_history
  UNION ALL SELECT 'vote_count', count(*) FILTER (WHERE vote_count IS NULL) FROM listing_history
  UNION ALL SELECT 'popularity', count(*) FILTER (WHERE popularity IS NULL) FROM listing_history
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM listing_history
  UNION ALL SELECT '_load_id', count(*) FILTER (WHERE _load_id IS NULL) FROM listing_history
  UNION ALL SELECT '_pos', count(*) FILTER (WHERE _pos IS NULL) FROM listing_history
) WHERE null_count > 0
