-- Rows breaking each data rule, per tick table.
WITH
bt AS (SELECT 'book_train' AS tbl, * FROM book_train UNION ALL SELECT 'book_test', * FROM book_test),
bd AS (SELECT DISTINCT * FROM bt),
br AS (
  SELECT tbl,
    count(*) FILTER (WHERE seconds_in_bucket NOT BETWEEN 0 AND 599) AS second_out_of_range,
    count(*) FILTER (WHERE bid_price1 <= 0 OR ask_price1 <= 0 OR bid_price2 <= 0 OR ask_price2 <= 0) AS nonpositive_price,
    count(*) FILTER (WHERE ask_price1 < bid_price1) AS crossed_book,
    count(*) FILTER (WHERE ask_price1 = bid_price1) AS locked_book,
    count(*) FILTER (WHERE bid_size1 = 0 AND ask_size1 = 0) AS empty_level1,
    count(*) FILTER (WHERE bid_price2 IS NULL OR ask_price2 IS NULL OR bid_size2 IS NULL OR ask_size2 IS NULL) AS missing_level2,
    count(*) AS n
  FROM bd GROUP BY tbl
),
bn AS (SELECT tbl, count(*) AS raw FROM bt GROUP BY tbl),
tt AS (SELECT 'trade_train' AS tbl, * FROM trade_train UNION ALL SELECT 'trade_test', * FROM trade_test),
td AS (SELECT DISTINCT * FROM tt),
tr AS (
  SELECT tbl,
    count(*) FILTER (WHERE seconds_in_bucket NOT BETWEEN 0 AND 599) AS second_out_of_range,
    count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
    count(*) FILTER (WHERE size <= 0) AS nonpositive_size,
    count(*) FILTER (WHERE order_count IS NULL) AS missing_order_count,
    count(*) AS n
  FROM td GROUP BY tbl
),
tn AS (SELECT tbl, count(*) AS raw FROM tt GROUP BY tbl)
SELECT tbl AS "table", rule, rows::BIGINT AS rows FROM (
  SELECT br.tbl, 'repeat' AS rule, bn.raw - br.n AS rows FROM br JOIN bn USING (tbl)
  UNION ALL SELECT tbl, 'second_out_of_range', second_out_of_range FROM br
  UNION ALL SELECT tbl, 'nonpositive_price', nonpositive_price FROM br
  UNION ALL SELECT tbl, 'crossed_book', crossed_book FROM br
  UNION ALL SELECT tbl, 'locked_book', locked_book FROM br
  UNION ALL SELECT tbl, 'empty_level1', empty_level1 FROM br
  UNION ALL SELECT tbl, 'missing_level2', missing_level2 FROM br
  UNION ALL SELECT tr.tbl, 'repeat', tn.raw - tr.n FROM tr JOIN tn USING (tbl)
  UNION ALL SELECT tbl, 'second_out_of_range', second_out_of_range FROM tr
  UNION ALL SELECT tbl, 'nonpositive_price', nonpositive_price FROM tr
  UNION ALL SELECT tbl, 'nonpositive_size', nonpositive_size FROM tr
  UNION ALL SELECT tbl, 'missing_order_count', missing_order_count FROM tr
)
