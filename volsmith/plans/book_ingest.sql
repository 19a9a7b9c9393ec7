-- Distinct book rows of both splits that pass the snapshot rules.
WITH d AS (SELECT DISTINCT * FROM (SELECT * FROM book_train UNION ALL SELECT * FROM book_test))
SELECT * FROM d
WHERE seconds_in_bucket BETWEEN 0 AND 599
  AND bid_price1 > 0 AND ask_price1 > 0
  AND coalesce(bid_price2 > 0, true) AND coalesce(ask_price2 > 0, true)
  AND NOT coalesce(ask_price1 < bid_price1, false)
