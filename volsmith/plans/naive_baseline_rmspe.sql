-- RMSPE of forecasting each labelled bucket by its own book realized volatility.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1 FROM b),
r AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END
            - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS r
  FROM w
),
v AS (SELECT stock_id, time_id, sqrt(coalesce(sum(r * r), 0)) AS rv1 FROM r GROUP BY stock_id, time_id),
j AS (
  SELECT l.stock_id, l.target, v.rv1, (l.target > 0 AND v.rv1 IS NOT NULL) AS ok
  FROM (SELECT DISTINCT * FROM vol_targets) l LEFT JOIN v USING (stock_id, time_id)
)
SELECT 'all' AS scope, NULL::INTEGER AS stock_id, count(*) FILTER (WHERE ok)::BIGINT AS rows,
  sqrt(avg(CASE WHEN ok THEN ((target - rv1) / target) * ((target - rv1) / target) END)) AS rmspe FROM j
UNION ALL
SELECT 'stock', stock_id, count(*) FILTER (WHERE ok)::BIGINT,
  sqrt(avg(CASE WHEN ok THEN ((target - rv1) / target) * ((target - rv1) / target) END)) FROM j GROUP BY stock_id
