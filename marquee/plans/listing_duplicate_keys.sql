SELECT count(*)::BIGINT AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT movie_id, date FROM listing_history))::BIGINT AS distinct_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT movie_id, date FROM listing_history)))::BIGINT AS duplicate_keys
FROM listing_history
