-- Main-variant trade features for every labelled stock-bucket (trend level at i = 6).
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
l AS (SELECT DISTINCT stock_id, time_id FROM vol_targets)
SELECT l.stock_id, l.time_id, coalesce(a.trade_amount_amin, 0) AS trade_amount_amin, a.trade_price_abs_diff, a.trade_price_energy,
  coalesce(a.trade_price_iqr, 0) AS trade_price_iqr,
  coalesce(f.ri, 0) AS trade_log_return_realized_volatility_intercept, coalesce(f.rs, 0) AS trade_log_return_realized_volatility_slope,
  coalesce(f.re, 0) AS trade_log_return_realized_volatility_error,
  coalesce(f.oi, 0) AS trade_order_count_sum_intercept, coalesce(f.os, 0) AS trade_order_count_sum_slope,
  coalesce(f.oe, 0) AS trade_order_count_sum_error,
  coalesce(f.si, 0) AS trade_size_sum_intercept, coalesce(f.ss, 0) AS trade_size_sum_slope, coalesce(f.se, 0) AS trade_size_sum_error
FROM l LEFT JOIN a USING (stock_id, time_id) LEFT JOIN f USING (stock_id, time_id)
