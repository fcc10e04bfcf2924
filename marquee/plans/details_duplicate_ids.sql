SELECT count(*)::BIGINT AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM detail_history))::BIGINT AS distinct_ids,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM detail_history)))::BIGINT AS duplicate_ids
FROM detail_history
