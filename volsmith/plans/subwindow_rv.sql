-- Realized volatility of wap1 and wap2 returns in each of six 100-second windows.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (
  SELECT *,
    (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
    (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2,
    seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased
  FROM b
),
r AS (
  SELECT *,
    CASE WHEN wap1 > 0 THEN ln(wap1) END - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER o AS r1,
    CASE WHEN wap2 > 0 THEN ln(wap2) END - lag(CASE WHEN wap2 > 0 THEN ln(wap2) END) OVER o AS r2,
    CASE WHEN rebased BETWEEN 0 AND 599 THEN CAST(floor(rebased / 100) AS INTEGER) END AS win
  FROM w WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
),
k AS (SELECT DISTINCT stock_id, time_id FROM b),
g AS (SELECT k.stock_id, k.time_id, x.window FROM k CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x)
SELECT g.stock_id, g.time_id, g.window,
  sqrt(coalesce(sum(r.r1 * r.r1), 0)) AS rv1, sqrt(coalesce(sum(r.r2 * r.r2), 0)) AS rv2
FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
GROUP BY g.stock_id, g.time_id, g.window
