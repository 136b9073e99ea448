-- Distinct clicks labelled 1.0 when they won a conversion.
WITH a AS @attribute_conversions@,
clk AS (SELECT DISTINCT click_id, ad_id, advertiser_acct_id FROM ad_clicks)
SELECT clk.click_id, clk.ad_id, clk.advertiser_acct_id,
  CASE WHEN clk.click_id IN (SELECT click_id FROM a WHERE click_id IS NOT NULL) THEN 1.0 ELSE 0.0 END AS label
FROM clk
