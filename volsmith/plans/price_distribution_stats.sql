-- Energy, median absolute deviation from the mean, IQR and counts around the mean of trade prices.
WITH t AS (SELECT DISTINCT * FROM trade_train),
m AS (SELECT *, avg(price) OVER (PARTITION BY stock_id, time_id) AS mu FROM t)
SELECT stock_id, time_id, avg(price * price) AS price_energy, median(abs(price - mu)) AS price_abs_diff,
  quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS price_iqr,
  count(*) FILTER (WHERE price - mu > 1e-12 * abs(mu))::BIGINT AS above_mean,
  count(*) FILTER (WHERE mu - price > 1e-12 * abs(mu))::BIGINT AS below_mean
FROM m GROUP BY stock_id, time_id
