-- k = min(100, buckets) nearest buckets by scaled average price vectors, self first (brute force).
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
