SELECT movie_id FROM id_ledger UNION SELECT movie_id FROM detail_history WHERE movie_id IS NOT NULL
