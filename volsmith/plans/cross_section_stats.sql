-- Per labelled bucket: mean, sample std, max and min of five trend values across its labelled stocks.
WITH b AS (SELECT DISTINCT * FROM book_train),
t AS (SELECT DISTINCT * FROM trade_train),
w AS (
  SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
    seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased
  FROM b
),
r AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END
    - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS r1,
    CASE WHEN rebased BETWEEN 0 AND 599 THEN CAST(floor(rebased / 100) AS INTEGER) END AS win
  FROM w
),
o AS (SELECT stock_id, time_id, min(seconds_in_bucket) AS off FROM b GROUP BY stock_id, time_id),
tr AS (
  SELECT t.*, CASE WHEN t.seconds_in_bucket - o.off BETWEEN 0 AND 599 THEN CAST(floor((t.seconds_in_bucket - o.off) / 100) AS INTEGER) END AS win
  FROM t LEFT JOIN o USING (stock_id, time_id)
),
l AS (SELECT DISTINCT stock_id, time_id FROM vol_targets),
g AS (SELECT l.stock_id, l.time_id, x.window FROM l CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x),
bv AS (
  SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i, sqrt(coalesce(sum(r.r1 * r.r1), 0)) AS y
  FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
  GROUP BY g.stock_id, g.time_id, g.window
),
tv AS (
  SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i, coalesce(sum(tr.order_count), 0)::DOUBLE AS y
  FROM g LEFT JOIN tr ON tr.stock_id = g.stock_id AND tr.time_id = g.time_id AND tr.win = g.window
  GROUP BY g.stock_id, g.time_id, g.window
),
bf AS (
  SELECT stock_id, time_id, regr_intercept(y, i) + 3 * regr_slope(y, i) AS a, regr_slope(y, i) AS s,
    greatest(regr_syy(y, i) - regr_sxy(y, i) * regr_sxy(y, i) / regr_sxx(y, i), 0) AS e
  FROM bv GROUP BY stock_id, time_id
),
tf AS (
  SELECT stock_id, time_id, regr_intercept(y, i) + 3 * regr_slope(y, i) AS a, regr_slope(y, i) AS s
  FROM tv GROUP BY stock_id, time_id
),
f AS (SELECT bf.time_id, bf.a AS v1, bf.s AS v2, bf.e AS v3, tf.a AS v4, tf.s AS v5 FROM bf JOIN tf USING (stock_id, time_id))
SELECT time_id,
  avg(v1) AS log_return1_realized_volatility_intercept_mean_time, stddev_samp(v1) AS log_return1_realized_volatility_intercept_std_time,
  max(v1) AS log_return1_realized_volatility_intercept_max_time, min(v1) AS log_return1_realized_volatility_intercept_min_time,
  avg(v2) AS log_return1_realized_volatility_slope_mean_time, stddev_samp(v2) AS log_return1_realized_volatility_slope_std_time,
  max(v2) AS log_return1_realized_volatility_slope_max_time, min(v2) AS log_return1_realized_volatility_slope_min_time,
  avg(v3) AS log_return1_realized_volatility_error_mean_time, stddev_samp(v3) AS log_return1_realized_volatility_error_std_time,
  max(v3) AS log_return1_realized_volatility_error_max_time, min(v3) AS log_return1_realized_volatility_error_min_time,
  avg(v4) AS trade_order_count_sum_intercept_mean_time, stddev_samp(v4) AS trade_order_count_sum_intercept_std_time,
  max(v4) AS trade_order_count_sum_intercept_max_time, min(v4) AS trade_order_count_sum_intercept_min_time,
  avg(v5) AS trade_order_count_sum_slope_mean_time, stddev_samp(v5) AS trade_order_count_sum_slope_std_time,
  max(v5) AS trade_order_count_sum_slope_max_time, min(v5) AS trade_order_count_sum_slope_min_time
FROM f GROUP BY time_id
