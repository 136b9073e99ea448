-- Distinct clicks, attributed conversions and their ratio per ad.
WITH a AS @attribute_conversions@,
clk AS (SELECT DISTINCT click_id, ad_id FROM ad_clicks),
c AS (SELECT ad_id, count(*) AS clicks FROM clk WHERE ad_id IS NOT NULL GROUP BY ad_id),
w AS (SELECT k.ad_id, count(DISTINCT a.conversion_id) AS conversions
      FROM a JOIN clk k ON a.click_id = k.click_id GROUP BY k.ad_id)
SELECT c.ad_id, c.clicks, CAST(coalesce(w.conversions, 0) AS BIGINT) AS conversions,
  coalesce(w.conversions, 0) / c.clicks AS conversion_rate
FROM c LEFT JOIN w ON c.ad_id = w.ad_id
