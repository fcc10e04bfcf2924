WITH days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no
  FROM (SELECT DISTINCT date FROM listing_history WHERE date IS NOT NULL)
), fd AS (
  SELECT DISTINCT l.movie_id, d.day_no FROM listing_history l JOIN days d USING (date) WHERE l.movie_id IS NOT NULL
), per AS (
  SELECT d.day_no, d.date,
         (SELECT count(*) FROM fd WHERE fd.day_no = d.day_no) AS listed,
         (SELECT count(*) FROM fd a JOIN fd b ON a.movie_id = b.movie_id AND b.day_no = a.day_no - 1
           WHERE a.day_no = d.day_no) AS stayed
  FROM days d
)
SELECT date, listed::BIGINT AS listed, (listed - stayed)::BIGINT AS entered,
       (coalesce(lag(listed) OVER (ORDER BY day_no), 0) - stayed)::BIGINT AS "left"
FROM per
