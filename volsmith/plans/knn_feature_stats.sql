-- Stats of three of a stock's features over its bucket's 20, 50 and 100 nearest buckets (self included).
WITH e AS (
  WITH b AS (SELECT DISTINCT * FROM book_train),
  r AS (SELECT *, seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased FROM b),
  k AS (SELECT DISTINCT stock_id, time_id FROM b),
  g AS (SELECT stock_id, time_id, s.range::INTEGER AS second FROM k CROSS JOIN range(600) s),
  m AS (
    SELECT g.stock_id, g.time_id, g.second, max(r.rebased) AS src
    FROM g JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.rebased <= g.second
    GROUP BY g.stock_id, g.time_id, g.second
  ),
  f AS (
    SELECT m.stock_id, m.time_id, m.second, r.ask_price1, r.ask_price2, r.bid_price1, r.bid_price2
    FROM m JOIN r ON r.stock_id = m.stock_id AND r.time_id = m.time_id AND r.rebased = m.src
  ),
  s AS (
    SELECT *,
      abs(ask_price1 - lag(ask_price1) OVER o) AS d1, abs(ask_price2 - lag(ask_price2) OVER o) AS d2,
      abs(bid_price1 - lag(bid_price1) OVER o) AS d3, abs(bid_price2 - lag(bid_price2) OVER o) AS d4
    FROM f WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY second)
  ),
  t AS (
    SELECT stock_id, time_id,
      avg(CASE WHEN second < 60 THEN (ask_price1 + bid_price1) / 2 END) AS s_mid,
      avg((ask_price1 + bid_price1) / 2) AS a_mid,
      avg(CASE WHEN second >= 540 THEN (ask_price1 + bid_price1) / 2 END) AS e_mid,
      least(
        min(CASE WHEN d1 <> 0 THEN d1 END), min(CASE WHEN d2 <> 0 THEN d2 END),
        min(CASE WHEN d3 <> 0 THEN d3 END), min(CASE WHEN d4 <> 0 THEN d4 END),
        nullif(abs(max(CASE WHEN second = 0 THEN ask_price2 END) - max(CASE WHEN second = 599 THEN ask_price1 END)), 0),
        nullif(abs(max(CASE WHEN second = 0 THEN bid_price1 END) - max(CASE WHEN second = 599 THEN ask_price2 END)), 0),
        nullif(abs(max(CASE WHEN second = 0 THEN bid_price2 END) - max(CASE WHEN second = 599 THEN bid_price1 END)), 0)) AS tick
    FROM s GROUP BY stock_id, time_id
  ),
  prices AS (
    SELECT stock_id, time_id, s_mid * 0.01 / tick AS start_price, a_mid * 0.01 / tick AS avg_price, e_mid * 0.01 / tick AS end_price FROM t
  ),
  u AS (SELECT count(DISTINCT time_id) AS n FROM b),
  priced AS (SELECT * FROM prices WHERE start_price IS NOT NULL AND avg_price IS NOT NULL AND end_price IS NOT NULL),
  kept AS (
    SELECT stock_id, min(least(start_price, avg_price, end_price)) AS lo, max(greatest(start_price, avg_price, end_price)) AS hi
    FROM priced GROUP BY stock_id HAVING count(*) = (SELECT n FROM u)
  ),
  panel AS (
    SELECT p.stock_id, p.time_id,
      CASE WHEN k.hi <> k.lo THEN (p.start_price - k.lo) / (k.hi - k.lo) END AS "start",
      CASE WHEN k.hi <> k.lo THEN (p.avg_price - k.lo) / (k.hi - k.lo) END AS "avg",
      CASE WHEN k.hi <> k.lo THEN (p.end_price - k.lo) / (k.hi - k.lo) END AS "end"
    FROM priced p JOIN kept k USING (stock_id)
  ),
  pairs AS (
    SELECT a.time_id, b2.time_id AS nbr_time_id,
      sqrt(sum(CASE WHEN a."avg" IS NOT NULL AND b2."avg" IS NOT NULL THEN (a."avg" - b2."avg") * (a."avg" - b2."avg") ELSE 0 END)) AS dist
    FROM panel a JOIN panel b2 ON a.stock_id = b2.stock_id
    GROUP BY a.time_id, b2.time_id
  ),
  ranked AS (
    SELECT time_id, nbr_time_id, dist,
      row_number() OVER (PARTITION BY time_id ORDER BY (nbr_time_id <> time_id), dist, nbr_time_id) AS rank
    FROM pairs
  )
  SELECT time_id, rank::INTEGER AS rank, nbr_time_id, dist FROM ranked WHERE rank <= 100
),
bm AS (
  WITH b AS (SELECT DISTINCT * FROM book_train),
  w AS (
    SELECT *,
      (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
      (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2,
      (ask_price1 - bid_price1) / NULLIF((ask_price1 + bid_price1) / 2, 0) AS price_spread,
      (ask_price2 - bid_price2) / NULLIF((ask_price2 + bid_price2) / 2, 0) AS price_spread2,
      bid_price1 - bid_price2 AS bid_spread, ask_price1 - ask_price2 AS ask_spread,
      abs((bid_price1 - bid_price2) - (ask_price1 - ask_price2)) AS bid_ask_spread,
      bid_size1 + ask_size1 + bid_size2 + ask_size2 AS total_volume,
      abs(ask_size1 + ask_size2 - bid_size1 - bid_size2) AS volume_imbalance,
      seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased
    FROM b
  ),
  r AS (
    SELECT *, abs(wap1 - wap2) AS wap_balance,
      CASE WHEN wap1 > 0 THEN ln(wap1) END - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER o AS r1,
      CASE WHEN wap2 > 0 THEN ln(wap2) END - lag(CASE WHEN wap2 > 0 THEN ln(wap2) END) OVER o AS r2,
      wap1 * lag(wap1, 1) OVER o * lag(wap1, 2) OVER o * lag(wap1, 3) OVER o AS q1,
      wap2 * lag(wap2, 1) OVER o * lag(wap2, 2) OVER o * lag(wap2, 3) OVER o AS q2,
      CASE WHEN rebased BETWEEN 0 AND 599 THEN CAST(floor(rebased / 100) AS INTEGER) END AS win
    FROM w WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
  ),
  a AS (
    SELECT stock_id, time_id,
      avg(wap1) AS wap1_mean,
      CASE WHEN count(*) >= 4 AND count(wap1) = count(*) THEN count(*) * pi() * pi() / 4 * sum(q1) END AS wap1_realized_quadpower_quarticity,
      count(DISTINCT wap1)::BIGINT AS wap1_count_unique,
      avg(wap2) AS wap2_mean,
      CASE WHEN count(*) >= 4 AND count(wap2) = count(*) THEN count(*) * pi() * pi() / 4 * sum(q2) END AS wap2_realized_quadpower_quarticity,
      count(DISTINCT wap2)::BIGINT AS wap2_count_unique,
      coalesce(sum(r1), 0) AS log_return1_sum, min(r1) AS log_return1_amin, max(r1) AS log_return1_amax,
      coalesce(sum(r2), 0) AS log_return2_sum,
      avg(wap_balance) AS wap_balance_mean, max(wap_balance) AS wap_balance_amax,
      avg(price_spread) AS price_spread_mean, max(price_spread) AS price_spread_amax,
      avg(price_spread2) AS price_spread2_mean, max(price_spread2) AS price_spread2_amax,
      avg(bid_spread) AS bid_spread_mean, max(bid_spread) AS bid_spread_amax,
      avg(ask_spread) AS ask_spread_mean, max(ask_spread) AS ask_spread_amax,
      avg(bid_ask_spread) AS bid_ask_spread_mean, max(bid_ask_spread) AS bid_ask_spread_amax,
      coalesce(sum(total_volume), 0)::BIGINT AS total_volume_sum, avg(volume_imbalance) AS volume_imbalance_mean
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
      regr_intercept(y1, i) + 6 * regr_slope(y1, i) AS i1, regr_slope(y1, i) AS s1,
      greatest(regr_syy(y1, i) - regr_sxy(y1, i) * regr_sxy(y1, i) / regr_sxx(y1, i), 0) AS e1,
      regr_intercept(y2, i) + 6 * regr_slope(y2, i) AS i2, regr_slope(y2, i) AS s2,
      greatest(regr_syy(y2, i) - regr_sxy(y2, i) * regr_sxy(y2, i) / regr_sxx(y2, i), 0) AS e2
    FROM v GROUP BY stock_id, time_id
  ),
  l AS (SELECT DISTINCT stock_id, time_id FROM book_train UNION SELECT DISTINCT stock_id, time_id FROM trade_train)
  SELECT l.stock_id, l.time_id, a.wap1_mean, a.wap1_realized_quadpower_quarticity, a.wap1_count_unique,
    a.wap2_mean, a.wap2_realized_quadpower_quarticity, a.wap2_count_unique,
    a.log_return1_sum, a.log_return1_amin, a.log_return1_amax, a.log_return2_sum,
    a.wap_balance_mean, a.wap_balance_amax, a.price_spread_mean, a.price_spread_amax,
    a.price_spread2_mean, a.price_spread2_amax, a.bid_spread_mean, a.bid_spread_amax,
    a.ask_spread_mean, a.ask_spread_amax, a.bid_ask_spread_mean, a.bid_ask_spread_amax,
    a.total_volume_sum, a.volume_imbalance_mean,
    coalesce(t.i1, 0) AS log_return1_realized_volatility_intercept, coalesce(t.s1, 0) AS log_return1_realized_volatility_slope,
    coalesce(t.e1, 0) AS log_return1_realized_volatility_error, coalesce(t.i2, 0) AS log_return2_realized_volatility_intercept,
    coalesce(t.s2, 0) AS log_return2_realized_volatility_slope, coalesce(t.e2, 0) AS log_return2_realized_volatility_error
  FROM l LEFT JOIN a USING (stock_id, time_id) LEFT JOIN t USING (stock_id, time_id)
),
tm AS (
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
    SELECT stock_id, time_id, min(price * size) AS trade_amount_amin, median(abs(price - mu)) AS trade_price_abs_diff,
      avg(price * price) AS trade_price_energy, quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS trade_price_iqr
    FROM r GROUP BY stock_id, time_id
  ),
  k AS (SELECT DISTINCT stock_id, time_id FROM t),
  g AS (SELECT k.stock_id, k.time_id, x.window FROM k CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x),
  v AS (
    SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i, sqrt(coalesce(sum(r.lr * r.lr), 0)) AS yr,
      coalesce(sum(r.order_count), 0)::DOUBLE AS yo, coalesce(sum(r.size), 0)::DOUBLE AS ys
    FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
    GROUP BY g.stock_id, g.time_id, g.window
  ),
  f AS (
    SELECT stock_id, time_id,
      regr_intercept(yr, i) + 6 * regr_slope(yr, i) AS ri, regr_slope(yr, i) AS rs,
      greatest(regr_syy(yr, i) - regr_sxy(yr, i) * regr_sxy(yr, i) / regr_sxx(yr, i), 0) AS re,
      regr_intercept(yo, i) + 6 * regr_slope(yo, i) AS oi, regr_slope(yo, i) AS os,
      greatest(regr_syy(yo, i) - regr_sxy(yo, i) * regr_sxy(yo, i) / regr_sxx(yo, i), 0) AS oe,
      regr_intercept(ys, i) + 6 * regr_slope(ys, i) AS si, regr_slope(ys, i) AS ss,
      greatest(regr_syy(ys, i) - regr_sxy(ys, i) * regr_sxy(ys, i) / regr_sxx(ys, i), 0) AS se
    FROM v GROUP BY stock_id, time_id
  ),
  l AS (SELECT DISTINCT stock_id, time_id FROM book_train UNION SELECT DISTINCT stock_id, time_id FROM trade_train)
  SELECT l.stock_id, l.time_id, coalesce(a.trade_amount_amin, 0) AS trade_amount_amin, a.trade_price_abs_diff, a.trade_price_energy,
    coalesce(a.trade_price_iqr, 0) AS trade_price_iqr,
    coalesce(f.ri, 0) AS trade_log_return_realized_volatility_intercept, coalesce(f.rs, 0) AS trade_log_return_realized_volatility_slope,
    coalesce(f.re, 0) AS trade_log_return_realized_volatility_error,
    coalesce(f.oi, 0) AS trade_order_count_sum_intercept, coalesce(f.os, 0) AS trade_order_count_sum_slope,
    coalesce(f.oe, 0) AS trade_order_count_sum_error,
    coalesce(f.si, 0) AS trade_size_sum_intercept, coalesce(f.ss, 0) AS trade_size_sum_slope, coalesce(f.se, 0) AS trade_size_sum_error
  FROM l LEFT JOIN a USING (stock_id, time_id) LEFT JOIN f USING (stock_id, time_id)
),
n AS (
  SELECT l.stock_id, l.time_id, e.rank,
    coalesce(bm.log_return1_realized_volatility_intercept, 0) AS log_return1_realized_volatility_intercept, bm.total_volume_sum::DOUBLE AS total_volume_sum, coalesce(tm.trade_log_return_realized_volatility_intercept, 0) AS trade_log_return_realized_volatility_intercept
  FROM (SELECT DISTINCT stock_id, time_id FROM vol_targets) l
  JOIN e ON e.time_id = l.time_id
  LEFT JOIN bm ON bm.stock_id = l.stock_id AND bm.time_id = e.nbr_time_id
  LEFT JOIN tm ON tm.stock_id = l.stock_id AND tm.time_id = e.nbr_time_id
),
s AS (
  SELECT n.stock_id, n.time_id,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 20 THEN n.log_return1_realized_volatility_intercept END) END AS prox_20_log_return1_realized_volatility_intercept_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 20 THEN n.log_return1_realized_volatility_intercept END) END AS prox_20_log_return1_realized_volatility_intercept_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN min(CASE WHEN n.rank <= 20 THEN n.log_return1_realized_volatility_intercept END) END AS prox_20_log_return1_realized_volatility_intercept_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN max(CASE WHEN n.rank <= 20 THEN n.log_return1_realized_volatility_intercept END) END AS prox_20_log_return1_realized_volatility_intercept_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.total_volume_sum IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 20 THEN n.total_volume_sum END) END AS prox_20_total_volume_sum_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.total_volume_sum IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 20 THEN n.total_volume_sum END) END AS prox_20_total_volume_sum_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.total_volume_sum IS NULL) = 0 THEN min(CASE WHEN n.rank <= 20 THEN n.total_volume_sum END) END AS prox_20_total_volume_sum_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.total_volume_sum IS NULL) = 0 THEN max(CASE WHEN n.rank <= 20 THEN n.total_volume_sum END) END AS prox_20_total_volume_sum_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 20 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_20_trade_log_return_realized_volatility_intercept_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 20 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_20_trade_log_return_realized_volatility_intercept_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN min(CASE WHEN n.rank <= 20 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_20_trade_log_return_realized_volatility_intercept_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 20 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN max(CASE WHEN n.rank <= 20 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_20_trade_log_return_realized_volatility_intercept_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 50 THEN n.log_return1_realized_volatility_intercept END) END AS prox_50_log_return1_realized_volatility_intercept_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 50 THEN n.log_return1_realized_volatility_intercept END) END AS prox_50_log_return1_realized_volatility_intercept_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN min(CASE WHEN n.rank <= 50 THEN n.log_return1_realized_volatility_intercept END) END AS prox_50_log_return1_realized_volatility_intercept_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN max(CASE WHEN n.rank <= 50 THEN n.log_return1_realized_volatility_intercept END) END AS prox_50_log_return1_realized_volatility_intercept_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.total_volume_sum IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 50 THEN n.total_volume_sum END) END AS prox_50_total_volume_sum_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.total_volume_sum IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 50 THEN n.total_volume_sum END) END AS prox_50_total_volume_sum_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.total_volume_sum IS NULL) = 0 THEN min(CASE WHEN n.rank <= 50 THEN n.total_volume_sum END) END AS prox_50_total_volume_sum_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.total_volume_sum IS NULL) = 0 THEN max(CASE WHEN n.rank <= 50 THEN n.total_volume_sum END) END AS prox_50_total_volume_sum_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 50 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_50_trade_log_return_realized_volatility_intercept_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 50 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_50_trade_log_return_realized_volatility_intercept_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN min(CASE WHEN n.rank <= 50 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_50_trade_log_return_realized_volatility_intercept_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 50 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN max(CASE WHEN n.rank <= 50 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_50_trade_log_return_realized_volatility_intercept_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 100 THEN n.log_return1_realized_volatility_intercept END) END AS prox_100_log_return1_realized_volatility_intercept_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 100 THEN n.log_return1_realized_volatility_intercept END) END AS prox_100_log_return1_realized_volatility_intercept_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN min(CASE WHEN n.rank <= 100 THEN n.log_return1_realized_volatility_intercept END) END AS prox_100_log_return1_realized_volatility_intercept_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.log_return1_realized_volatility_intercept IS NULL) = 0 THEN max(CASE WHEN n.rank <= 100 THEN n.log_return1_realized_volatility_intercept END) END AS prox_100_log_return1_realized_volatility_intercept_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.total_volume_sum IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 100 THEN n.total_volume_sum END) END AS prox_100_total_volume_sum_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.total_volume_sum IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 100 THEN n.total_volume_sum END) END AS prox_100_total_volume_sum_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.total_volume_sum IS NULL) = 0 THEN min(CASE WHEN n.rank <= 100 THEN n.total_volume_sum END) END AS prox_100_total_volume_sum_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.total_volume_sum IS NULL) = 0 THEN max(CASE WHEN n.rank <= 100 THEN n.total_volume_sum END) END AS prox_100_total_volume_sum_amax,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN avg(CASE WHEN n.rank <= 100 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_100_trade_log_return_realized_volatility_intercept_mean,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN stddev_pop(CASE WHEN n.rank <= 100 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_100_trade_log_return_realized_volatility_intercept_std,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN min(CASE WHEN n.rank <= 100 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_100_trade_log_return_realized_volatility_intercept_amin,
    CASE WHEN count(*) FILTER (WHERE n.rank <= 100 AND n.trade_log_return_realized_volatility_intercept IS NULL) = 0 THEN max(CASE WHEN n.rank <= 100 THEN n.trade_log_return_realized_volatility_intercept END) END AS prox_100_trade_log_return_realized_volatility_intercept_amax
  FROM n GROUP BY n.stock_id, n.time_id
)
SELECT l.stock_id, l.time_id, prox_20_log_return1_realized_volatility_intercept_mean, prox_20_log_return1_realized_volatility_intercept_std, prox_20_log_return1_realized_volatility_intercept_amin, prox_20_log_return1_realized_volatility_intercept_amax, prox_20_total_volume_sum_mean, prox_20_total_volume_sum_std, prox_20_total_volume_sum_amin, prox_20_total_volume_sum_amax, prox_20_trade_log_return_realized_volatility_intercept_mean, prox_20_trade_log_return_realized_volatility_intercept_std, prox_20_trade_log_return_realized_volatility_intercept_amin, prox_20_trade_log_return_realized_volatility_intercept_amax, prox_50_log_return1_realized_volatility_intercept_mean, prox_50_log_return1_realized_volatility_intercept_std, prox_50_log_return1_realized_volatility_intercept_amin, prox_50_log_return1_realized_volatility_intercept_amax, prox_50_total_volume_sum_mean, prox_50_total_volume_sum_std, prox_50_total_volume_sum_amin, prox_50_total_volume_sum_amax, prox_50_trade_log_return_realized_volatility_intercept_mean, prox_50_trade_log_return_realized_volatility_intercept_std, prox_50_trade_log_return_realized_volatility_intercept_amin, prox_50_trade_log_return_realized_volatility_intercept_amax, prox_100_log_return1_realized_volatility_intercept_mean, prox_100_log_return1_realized_volatility_intercept_std, prox_100_log_return1_realized_volatility_intercept_amin, prox_100_log_return1_realized_volatility_intercept_amax, prox_100_total_volume_sum_mean, prox_100_total_volume_sum_std, prox_100_total_volume_sum_amin, prox_100_total_volume_sum_amax, prox_100_trade_log_return_realized_volatility_intercept_mean, prox_100_trade_log_return_realized_volatility_intercept_std, prox_100_trade_log_return_realized_volatility_intercept_amin, prox_100_trade_log_return_realized_volatility_intercept_amax
FROM (SELECT DISTINCT stock_id, time_id FROM vol_targets) l LEFT JOIN s USING (stock_id, time_id)
