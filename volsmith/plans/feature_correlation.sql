-- Pearson correlation of six bucket values over the labelled stock-buckets, pairwise complete.
WITH b AS (SELECT DISTINCT * FROM book_train),
t AS (SELECT DISTINCT * FROM trade_train),
w AS (
  SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
    (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2
  FROM b
),
r AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER o AS r1,
    CASE WHEN wap2 > 0 THEN ln(wap2) END - lag(CASE WHEN wap2 > 0 THEN ln(wap2) END) OVER o AS r2
  FROM w WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
),
bk AS (
  SELECT stock_id, time_id, sqrt(coalesce(sum(r1 * r1), 0)) AS rv1, sqrt(coalesce(sum(r2 * r2), 0)) AS rv2,
    coalesce(sum(bid_size1 + ask_size1 + bid_size2 + ask_size2), 0)::DOUBLE AS total_volume_sum
  FROM r GROUP BY stock_id, time_id
),
tl AS (
  SELECT *, CASE WHEN price > 0 THEN ln(price) END
    - lag(CASE WHEN price > 0 THEN ln(price) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS lr
  FROM t
),
tk AS (SELECT stock_id, time_id, sqrt(coalesce(sum(lr * lr), 0)) AS trade_rv, sum(size)::DOUBLE AS trade_size_sum FROM tl GROUP BY stock_id, time_id),
j AS (
  SELECT bk.rv1, bk.rv2, l.target, bk.total_volume_sum, tk.trade_rv, tk.trade_size_sum
  FROM (SELECT DISTINCT * FROM vol_targets) l LEFT JOIN bk USING (stock_id, time_id) LEFT JOIN tk USING (stock_id, time_id)
),
n AS (
  SELECT 'rv1' AS name, 1 AS i UNION ALL SELECT 'rv2', 2 UNION ALL SELECT 'target', 3
  UNION ALL SELECT 'total_volume_sum', 4 UNION ALL SELECT 'trade_rv', 5 UNION ALL SELECT 'trade_size_sum', 6
),
long AS (
  SELECT row_number() OVER () AS rid, * FROM j
),
vals AS (
  SELECT rid, 'rv1' AS name, rv1 AS v FROM long UNION ALL SELECT rid, 'rv2', rv2 FROM long
  UNION ALL SELECT rid, 'target', target FROM long UNION ALL SELECT rid, 'total_volume_sum', total_volume_sum FROM long
  UNION ALL SELECT rid, 'trade_rv', trade_rv FROM long UNION ALL SELECT rid, 'trade_size_sum', trade_size_sum FROM long
),
pairs AS (
  SELECT a.name AS feature_a, b.name AS feature_b, a.v AS x, b.v AS y
  FROM vals a JOIN vals b ON a.rid = b.rid AND a.name < b.name
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
p AS (SELECT a.name AS feature_a, b.name AS feature_b FROM n a JOIN n b ON a.name < b.name)
SELECT p.feature_a, p.feature_b,
  CASE WHEN count(pairs.x) >= 2 AND var_pop(pairs.x) > 0 AND var_pop(pairs.y) > 0 THEN corr(pairs.x, pairs.y) END AS corr,
  count(pairs.x)::BIGINT AS rows
FROM p LEFT JOIN pairs USING (feature_a, feature_b)
GROUP BY p.feature_a, p.feature_b
