WITH films AS (SELECT * FROM detail_history WHERE movie_id IN (SELECT movie_id FROM id_ledger))
SELECT DISTINCT f.movie_id, f.original_language, k.Language
FROM films f LEFT JOIN language_codes k ON k.ISO_code = f.original_language
