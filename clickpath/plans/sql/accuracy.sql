-- Share of usable held-out rows whose given prediction equals the label.
SELECT advertiser_acct_id,
  CAST(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS accuracy
FROM holdout_scores WHERE probability IS NOT NULL AND label IS NOT NULL
GROUP BY advertiser_acct_id
