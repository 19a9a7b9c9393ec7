-- Real price at the first and last snapshot, for every book stock and book bucket.
WITH b AS (SELECT DISTINCT * FROM book_train),
s AS (
  SELECT stock_id, time_id,
    abs(ask_price1 - lag(ask_price1) OVER o) AS d1, abs(ask_price2 - lag(ask_price2) OVER o) AS d2,
    abs(bid_price1 - lag(bid_price1) OVER o) AS d3, abs(bid_price2 - lag(bid_price2) OVER o) AS d4,
    first_value(ask_price2) OVER a AS f2, last_value(ask_price1) OVER a AS l1,
    first_value(bid_price1) OVER a AS f3, last_value(ask_price2) OVER a AS l2,
    first_value(bid_price2) OVER a AS f4, last_value(bid_price1) OVER a AS l3,
    first_value((ask_price1 + bid_price1) / 2) OVER a AS first_mid, last_value((ask_price1 + bid_price1) / 2) OVER a AS last_mid
  FROM b
  WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket),
         a AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
t AS (
  SELECT stock_id, time_id, max(first_mid) AS first_mid, max(last_mid) AS last_mid, least(
    min(CASE WHEN d1 <> 0 THEN d1 END), min(CASE WHEN d2 <> 0 THEN d2 END),
    min(CASE WHEN d3 <> 0 THEN d3 END), min(CASE WHEN d4 <> 0 THEN d4 END),
    nullif(abs(max(f2) - max(l1)), 0), nullif(abs(max(f3) - max(l2)), 0), nullif(abs(max(f4) - max(l3)), 0)) AS tick
  FROM s GROUP BY stock_id, time_id
),
g AS (SELECT s.stock_id, u.time_id FROM (SELECT DISTINCT stock_id FROM b) s CROSS JOIN (SELECT DISTINCT time_id FROM b) u)
SELECT g.stock_id, g.time_id, t.first_mid * 0.01 / t.tick AS start_price, t.last_mid * 0.01 / t.tick AS end_price
FROM g LEFT JOIN t USING (stock_id, time_id)
