-- Config 1 identity with each advertiser's accuracy and ROC and PR areas.
SELECT a.advertiser_acct_id,
  (SELECT product FROM model_configs WHERE config_id = 1) AS product,
  (SELECT version FROM model_configs WHERE config_id = 1) AS version,
  (SELECT name FROM model_configs WHERE config_id = 1) AS name,
  a.accuracy, r.area AS areaUnderROC, p.area AS areaUnderPRC
FROM @accuracy@ a
JOIN @area_under_roc@ r USING (advertiser_acct_id)
JOIN @area_under_pr@ p USING (advertiser_acct_id)
