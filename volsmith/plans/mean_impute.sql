-- Bucket volatilities with nulls filled by their training means, in both splits.
WITH bb AS (
  SELECT DISTINCT 'train' AS split, * FROM book_train UNION ALL SELECT DISTINCT 'test' AS split, * FROM book_test
),
bw AS (SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1 FROM bb),
br AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END
    - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER (PARTITION BY split, stock_id, time_id ORDER BY seconds_in_bucket) AS r
  FROM bw
),
bv AS (SELECT split, stock_id, time_id, sqrt(coalesce(sum(r * r), 0)) AS rv1 FROM br GROUP BY split, stock_id, time_id),
tt AS (
  SELECT DISTINCT 'train' AS split, * FROM trade_train UNION ALL SELECT DISTINCT 'test' AS split, * FROM trade_test
),
tr AS (
  SELECT *, CASE WHEN price > 0 THEN ln(price) END
    - lag(CASE WHEN price > 0 THEN ln(price) END) OVER (PARTITION BY split, stock_id, time_id ORDER BY seconds_in_bucket) AS r
  FROM tt
),
tv AS (SELECT split, stock_id, time_id, sqrt(coalesce(sum(r * r), 0)) AS trade_rv FROM tr GROUP BY split, stock_id, time_id),
keys AS (
  SELECT DISTINCT stock_id, time_id, 'train' AS split FROM vol_targets
  UNION ALL SELECT DISTINCT stock_id, time_id, 'test' AS split FROM test_requests
),
x AS (
  SELECT k.stock_id, k.time_id, k.split, bv.rv1, tv.trade_rv
  FROM keys k LEFT JOIN bv USING (split, stock_id, time_id) LEFT JOIN tv USING (split, stock_id, time_id)
),
m AS (SELECT avg(rv1) AS m1, avg(trade_rv) AS m2 FROM x WHERE split = 'train')
SELECT stock_id, time_id, split, coalesce(rv1, m1) AS rv1, coalesce(trade_rv, m2) AS trade_rv FROM x CROSS JOIN m
