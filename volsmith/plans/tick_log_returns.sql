-- Log returns of wap1 and wap2 between consecutive distinct snapshots.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (
  SELECT *,
    (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
    (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2
  FROM b
),
l AS (SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END AS l1, CASE WHEN wap2 > 0 THEN ln(wap2) END AS l2 FROM w)
SELECT stock_id, time_id, seconds_in_bucket,
  l1 - lag(l1) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS log_return1,
  l2 - lag(l2) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS log_return2
FROM l
