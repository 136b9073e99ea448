-- F1 at every distinct score threshold, from precision and recall.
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
pr AS (SELECT *, tp / (tp + fp) AS prec, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS rec FROM t)
SELECT advertiser_acct_id, threshold, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM pr
