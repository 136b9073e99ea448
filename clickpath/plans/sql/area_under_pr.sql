-- Trapezoid area under each advertiser's PR curve starting at (0, 1).
WITH u AS (
  SELECT advertiser_acct_id, probability, CASE WHEN label > 0.5 THEN 1 ELSE 0 END AS pos
  FROM holdout_scores WHERE probability IS NOT NULL AND label IS NOT NULL
),
s AS (
  SELECT advertiser_acct_id, probability AS threshold, sum(pos) AS dtp, sum(1 - pos) AS dfp
  FROM u GROUP BY advertiser_acct_id, probability
),
t AS (
  SELECT advertiser_acct_id, threshold, dtp, dfp,
    CAST(sum(dtp) OVER w AS BIGINT) AS tp, CAST(sum(dfp) OVER w AS BIGINT) AS fp,
    row_number() OVER w AS point,
    CAST(sum(dtp) OVER (PARTITION BY advertiser_acct_id) AS BIGINT) AS P,
    CAST(sum(dfp) OVER (PARTITION BY advertiser_acct_id) AS BIGINT) AS N
  FROM s WINDOW w AS (PARTITION BY advertiser_acct_id ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
prc AS (
  SELECT advertiser_acct_id, 0 AS point, 0.0 AS x, 1.0 AS y FROM t WHERE point = 1
  UNION ALL
  SELECT advertiser_acct_id, point, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END, tp / (tp + fp) FROM t
),
seg AS (
  SELECT advertiser_acct_id,
    (x - lag(x) OVER (PARTITION BY advertiser_acct_id ORDER BY point)) * (y + lag(y) OVER (PARTITION BY advertiser_acct_id ORDER BY point)) / 2 AS a
  FROM prc
)
SELECT advertiser_acct_id, sum(a) AS area FROM seg GROUP BY advertiser_acct_id
