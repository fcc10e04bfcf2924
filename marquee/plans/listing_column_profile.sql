SELECT * FROM (VALUES
  ('movie_id', 'bigint', (SELECT count(*) FILTER (WHERE movie_id IS NULL) FROM listing_history)),
  ('title', 'string', (SELECT count(*) FILTER (WHERE title IS NULL) FROM listing_history)),
  ('vote_average', 'double', (SELECT count(*) FILTER (WHERE vote_average IS NULL) FROM listing_history)),
  ('vote_count', 'bigint', (SELECT count(*) FILTER (WHERE vote_count IS NULL) FROM listing_history)),
  ('popularity', 'double', (SELECT count(*) FILTER (WHERE popularity IS NULL) FROM listing_history)),
  ('date', 'string', (SELECT count(*) FILTER (WHERE date IS NULL) FROM listing_history)),
  ('_load_id', 'bigint', (SELECT count(*) FILTER (WHERE _load_id IS NULL) FROM listing_history)),
  ('_pos', 'int', (SELECT count(*) FILTER (WHERE _pos IS NULL) FROM listing_history))
) AS t(column_name, data_type, null_count)
