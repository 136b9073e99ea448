-- Distinct clicks per ad and UTC hour of click time.
SELECT ad_id, make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour_start, count(DISTINCT click_id) AS clicks
FROM ad_clicks WHERE ts_ms IS NOT NULL AND ad_id IS NOT NULL
GROUP BY ad_id, ts_ms // 3600000
