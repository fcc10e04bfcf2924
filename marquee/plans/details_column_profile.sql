SELECT * FROM (VALUES
  ('movie_id', 'bigint', (SELECT count(*) FILTER (WHERE movie_id IS NULL) FROM detail_history)),
  ('title', 'string', (SELECT count(*) FILTER (WHERE title IS NULL) FROM detail_history)),
  ('runtime', 'bigint', (SELECT count(*) FILTER (WHERE runtime IS NULL) FROM detail_history)),
  ('budget', 'bigint', (SELECT count(*) FILTER (WHERE budget IS NULL) FROM detail_history)),
  ('genres', 'array<struct<id:bigint,name:string>>', (SELECT count(*) FILTER (WHERE genres IS NULL) FROM detail_history)),
  ('imdb_id', 'string', (SELECT count(*) FILTER (WHERE imdb_id IS NULL) FROM detail_history)),
  ('homepage', 'string', (SELECT count(*) FILTER (WHERE homepage IS NULL) FROM detail_history)),
  ('origin_countries', 'array<string>', (SELECT count(*) FILTER (WHERE origin_countries IS NULL) FROM detail_history)),
  ('original_language', 'string', (SELECT count(*) FILTER (WHERE original_language IS NULL) FROM detail_history)),
  ('production_companies', 'array<struct<id:bigint,name:string>>', (SELECT count(*) FILTER (WHERE production_companies IS NULL) FROM detail_history)),
  ('release_date', 'string', (SELECT count(*) FILTER (WHERE release_date IS NULL) FROM detail_history))
) AS t(column_name, data_type, null_count)
