-- Distinct clicks, conversions won by those clicks and their ratio per ad and click hour.
WITH a AS @attribute_conversions@,
clk AS (
  SELECT DISTINCT click_id, ad_id, make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour_start
  FROM ad_clicks WHERE ts_ms IS NOT NULL AND ad_id IS NOT NULL
),
c AS (SELECT ad_id, hour_start, count(*) AS clicks FROM clk GROUP BY ad_id, hour_start),
w AS (SELECT k.ad_id, k.hour_start, count(DISTINCT a.conversion_id) AS conversions
      FROM a JOIN clk k ON a.click_id = k.click_id GROUP BY k.ad_id, k.hour_start)
SELECT c.ad_id, c.hour_start, c.clicks, CAST(coalesce(w.conversions, 0) AS BIGINT) AS conversions,
  coalesce(w.conversions, 0) / c.clicks AS conversion_rate
FROM c LEFT JOIN w ON c.ad_id = w.ad_id AND c.hour_start = w.hour_start
