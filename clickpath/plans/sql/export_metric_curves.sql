-- Every point of the six curves of each advertiser as a row.
SELECT advertiser_acct_id, 'precision' AS curve,
  CAST(row_number() OVER (PARTITION BY advertiser_acct_id ORDER BY threshold DESC) AS INTEGER) AS point,
  threshold AS x, precision AS y
FROM @precision_by_threshold@
UNION ALL
SELECT advertiser_acct_id, 'recall' AS curve,
  CAST(row_number() OVER (PARTITION BY advertiser_acct_id ORDER BY threshold DESC) AS INTEGER) AS point,
  threshold AS x, recall AS y
FROM @recall_by_threshold@
UNION ALL
SELECT advertiser_acct_id, 'f1Score' AS curve,
  CAST(row_number() OVER (PARTITION BY advertiser_acct_id ORDER BY threshold DESC) AS INTEGER) AS point,
  threshold AS x, f1 AS y
FROM @f1_by_threshold@
UNION ALL
SELECT advertiser_acct_id, 'f2Score' AS curve,
  CAST(row_number() OVER (PARTITION BY advertiser_acct_id ORDER BY threshold DESC) AS INTEGER) AS point,
  threshold AS x, f2 AS y
FROM @f2_by_threshold@
UNION ALL
SELECT advertiser_acct_id, 'prc', point, recall, precision FROM @pr_curve@
UNION ALL
SELECT advertiser_acct_id, 'roc', point, fpr, tpr FROM @roc_curve@
