SELECT * FROM detail_history
WHERE movie_id IS NULL OR title IS NULL OR runtime IS NULL OR budget IS NULL OR genres IS NULL OR imdb_id IS NULL
   OR homepage IS NULL OR origin_countries IS NULL OR original_language IS NULL OR production_companies IS NULL
   OR release_date IS NULL
