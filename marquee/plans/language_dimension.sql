SELECT d.original_language, k.Language, count(DISTINCT d.movie_id)::BIGINT AS films
FROM detail_history d LEFT JOIN language_codes k ON k.ISO_code = d.original_language
WHERE d.movie_id IS NOT NULL AND d.original_language IS NOT NULL GROUP BY 1, 2
