-- Path length and neighbourhood sizes from the number of test buckets.
WITH n AS (SELECT count(DISTINCT time_id)::BIGINT AS buckets FROM book_test)
SELECT buckets,
  (CASE WHEN buckets BETWEEN 2 AND 5 THEN buckets ELSE 6 END)::INTEGER AS path_length,
  (CASE WHEN buckets = 1 OR buckets >= 100 THEN [20, 50, 100]
        WHEN buckets <= 6 THEN []
        WHEN buckets <= 23 THEN [buckets]
        WHEN buckets <= 47 THEN [round_even(buckets / 2, 0), buckets]
        ELSE [round_even(buckets / 4, 0), round_even(buckets / 2, 0), buckets] END)::INTEGER[] AS sizes
FROM n
