-- The 45 simple features on every label row: book and trade blocks plus cross-stock statistics.
SELECT k.stock_id, k.time_id, k.target, k.row_id,
  bk.wap1_realized_quadpower_quarticity,
  bk.wap1_count_unique,
  bk.wap2_count_unique,
  bk.log_return1_sum,
  bk.log_return1_amin,
  bk.log_return1_amax,
  bk.log_return2_sum,
  bk.price_spread_mean,
  bk.price_spread_amax,
  bk.price_spread2_mean,
  bk.price_spread2_amax,
  bk.total_volume_sum,
  bk.log_return1_realized_volatility_intercept,
  bk.log_return1_realized_volatility_slope,
  bk.log_return1_realized_volatility_error,
  bk.log_return2_realized_volatility_intercept,
  bk.log_return2_realized_volatility_slope,
  bk.log_return2_realized_volatility_error,
  tr.trade_price_energy,
  tr.trade_price_abs_diff,
  tr.trade_log_return_realized_volatility,
  tr.trade_size_sum_intercept,
  tr.trade_order_count_sum_intercept,
  tr.trade_order_count_sum_slope,
  tr.trade_order_count_sum_error,
  cs.log_return1_realized_volatility_intercept_mean_time,
  cs.log_return1_realized_volatility_intercept_std_time,
  cs.log_return1_realized_volatility_intercept_max_time,
  cs.log_return1_realized_volatility_intercept_min_time,
  cs.log_return1_realized_volatility_slope_mean_time,
  cs.log_return1_realized_volatility_slope_std_time,
  cs.log_return1_realized_volatility_slope_max_time,
  cs.log_return1_realized_volatility_slope_min_time,
  cs.log_return1_realized_volatility_error_mean_time,
  cs.log_return1_realized_volatility_error_std_time,
  cs.log_return1_realized_volatility_error_max_time,
  cs.log_return1_realized_volatility_error_min_time,
  cs.trade_order_count_sum_intercept_mean_time,
  cs.trade_order_count_sum_intercept_std_time,
  cs.trade_order_count_sum_intercept_max_time,
  cs.trade_order_count_sum_intercept_min_time,
  cs.trade_order_count_sum_slope_mean_time,
  cs.trade_order_count_sum_slope_std_time,
  cs.trade_order_count_sum_slope_max_time,
  cs.trade_order_count_sum_slope_min_time
FROM (SELECT DISTINCT stock_id, time_id, target, CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR) AS row_id FROM vol_targets) k
LEFT JOIN (
  WITH b AS (SELECT DISTINCT * FROM book_train),
  w AS (
    SELECT *,
      (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
      (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2,
      (ask_price1 - bid_price1) / NULLIF((ask_price1 + bid_price1) / 2, 0) AS price_spread,
      (ask_price2 - bid_price2) / NULLIF((ask_price2 + bid_price2) / 2, 0) AS price_spread2,
      bid_size1 + ask_size1 + bid_size2 + ask_size2 AS total_volume,
      seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased
    FROM b
  ),
  r AS (
    SELECT *,
      CASE WHEN wap1 > 0 THEN ln(wap1) END - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER o AS r1,
      CASE WHEN wap2 > 0 THEN ln(wap2) END - lag(CASE WHEN wap2 > 0 THEN ln(wap2) END) OVER o AS r2,
      wap1 * lag(wap1, 1) OVER o * lag(wap1, 2) OVER o * lag(wap1, 3) OVER o AS q,
      CASE WHEN rebased BETWEEN 0 AND 599 THEN CAST(floor(rebased / 100) AS INTEGER) END AS win
    FROM w WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
  ),
  a AS (
    SELECT stock_id, time_id,
      CASE WHEN count(*) >= 4 AND count(wap1) = count(*) THEN count(*) * pi() * pi() / 4 * sum(q) END AS wap1_realized_quadpower_quarticity,
      count(DISTINCT wap1)::BIGINT AS wap1_count_unique, count(DISTINCT wap2)::BIGINT AS wap2_count_unique,
      coalesce(sum(r1), 0) AS log_return1_sum, min(r1) AS log_return1_amin, max(r1) AS log_return1_amax,
      coalesce(sum(r2), 0) AS log_return2_sum,
      avg(price_spread) AS price_spread_mean, max(price_spread) AS price_spread_amax,
      avg(price_spread2) AS price_spread2_mean, max(price_spread2) AS price_spread2_amax,
      coalesce(sum(total_volume), 0)::BIGINT AS total_volume_sum
    FROM r GROUP BY stock_id, time_id
  ),
  k AS (SELECT DISTINCT stock_id, time_id FROM b),
  g AS (SELECT k.stock_id, k.time_id, x.window FROM k CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x),
  v AS (
    SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i,
      sqrt(coalesce(sum(r.r1 * r.r1), 0)) AS y1, sqrt(coalesce(sum(r.r2 * r.r2), 0)) AS y2
    FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
    GROUP BY g.stock_id, g.time_id, g.window
  ),
  t AS (
    SELECT stock_id, time_id,
      regr_intercept(y1, i) + 3 * regr_slope(y1, i) AS i1, regr_slope(y1, i) AS s1,
      greatest(regr_syy(y1, i) - regr_sxy(y1, i) * regr_sxy(y1, i) / regr_sxx(y1, i), 0) AS e1,
      regr_intercept(y2, i) + 3 * regr_slope(y2, i) AS i2, regr_slope(y2, i) AS s2,
      greatest(regr_syy(y2, i) - regr_sxy(y2, i) * regr_sxy(y2, i) / regr_sxx(y2, i), 0) AS e2
    FROM v GROUP BY stock_id, time_id
  ),
  l AS (SELECT DISTINCT stock_id, time_id FROM vol_targets)
  SELECT l.stock_id, l.time_id, a.wap1_realized_quadpower_quarticity, a.wap1_count_unique, a.wap2_count_unique,
    a.log_return1_sum, a.log_return1_amin, a.log_return1_amax, a.log_return2_sum,
    a.price_spread_mean, a.price_spread_amax, a.price_spread2_mean, a.price_spread2_amax, a.total_volume_sum,
    coalesce(t.i1, 0) AS log_return1_realized_volatility_intercept, coalesce(t.s1, 0) AS log_return1_realized_volatility_slope,
    coalesce(t.e1, 0) AS log_return1_realized_volatility_error, coalesce(t.i2, 0) AS log_return2_realized_volatility_intercept,
    coalesce(t.s2, 0) AS log_return2_realized_volatility_slope, coalesce(t.e2, 0) AS log_return2_realized_volatility_error
  FROM l LEFT JOIN a USING (stock_id, time_id) LEFT JOIN t USING (stock_id, time_id)
) bk USING (stock_id, time_id)
LEFT JOIN (
  WITH b AS (SELECT DISTINCT * FROM book_train),
  t AS (SELECT DISTINCT * FROM trade_train),
  o AS (SELECT stock_id, time_id, min(seconds_in_bucket) AS off FROM b GROUP BY stock_id, time_id),
  r AS (
    SELECT t.*,
      avg(price) OVER (PARTITION BY t.stock_id, t.time_id) AS mu,
      CASE WHEN price > 0 THEN ln(price) END
        - lag(CASE WHEN price > 0 THEN ln(price) END) OVER (PARTITION BY t.stock_id, t.time_id ORDER BY t.seconds_in_bucket) AS lr,
      CASE WHEN t.seconds_in_bucket - o.off BETWEEN 0 AND 599 THEN CAST(floor((t.seconds_in_bucket - o.off) / 100) AS INTEGER) END AS win
    FROM t LEFT JOIN o USING (stock_id, time_id)
  ),
  a AS (
    SELECT stock_id, time_id, avg(price * price) AS trade_price_energy, median(abs(price - mu)) AS trade_price_abs_diff,
      sqrt(coalesce(sum(lr * lr), 0)) AS trade_log_return_realized_volatility
    FROM r GROUP BY stock_id, time_id
  ),
  k AS (SELECT DISTINCT stock_id, time_id FROM t),
  g AS (SELECT k.stock_id, k.time_id, x.window FROM k CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x),
  v AS (
    SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i,
      coalesce(sum(r.size), 0)::DOUBLE AS ys, coalesce(sum(r.order_count), 0)::DOUBLE AS yo
    FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
    GROUP BY g.stock_id, g.time_id, g.window
  ),
  f AS (
    SELECT stock_id, time_id,
      regr_intercept(ys, i) + 3 * regr_slope(ys, i) AS si, regr_slope(ys, i) AS ss,
      greatest(regr_syy(ys, i) - regr_sxy(ys, i) * regr_sxy(ys, i) / regr_sxx(ys, i), 0) AS se,
      regr_intercept(yo, i) + 3 * regr_slope(yo, i) AS oi, regr_slope(yo, i) AS os,
      greatest(regr_syy(yo, i) - regr_sxy(yo, i) * regr_sxy(yo, i) / regr_sxx(yo, i), 0) AS oe
    FROM v GROUP BY stock_id, time_id
  ),
  l AS (SELECT DISTINCT stock_id, time_id FROM vol_targets)
  SELECT l.stock_id, l.time_id, a.trade_price_energy, a.trade_price_abs_diff, a.trade_log_return_realized_volatility,
    coalesce(f.si, 0) AS trade_size_sum_intercept, coalesce(f.ss, 0) AS trade_size_sum_slope, coalesce(f.se, 0) AS trade_size_sum_error,
    coalesce(f.oi, 0) AS trade_order_count_sum_intercept, coalesce(f.os, 0) AS trade_order_count_sum_slope,
    coalesce(f.oe, 0) AS trade_order_count_sum_error
  FROM l LEFT JOIN a USING (stock_id, time_id) LEFT JOIN f USING (stock_id, time_id)
) tr USING (stock_id, time_id)
LEFT JOIN (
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
) cs USING (time_id)
