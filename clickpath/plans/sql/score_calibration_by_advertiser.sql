-- Predicted and observed install rates per advertiser and tenth of probability.
SELECT advertiser_acct_id,
  CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda b: b <= probability)) AS INTEGER) AS band,
  count(*) AS n, avg(probability) AS mean_probability,
  avg(CASE WHEN label > 0.5 THEN 1.0 ELSE 0.0 END) AS install_rate
FROM holdout_scores WHERE probability IS NOT NULL AND label IS NOT NULL
GROUP BY ALL
