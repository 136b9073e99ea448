-- Attribution with each parsable log line as a click.
WITH ad_clicks AS (
  SELECT DISTINCT l.line_id AS click_id, a.ad_id, u.user_agent, l.client_ip AS ip, epoch_ms(l.logged_at) AS ts_ms, b.bid
  FROM ad_log_lines l
  JOIN (SELECT DISTINCT * FROM @extract_ad_id@) a USING (line_id)
  JOIN (SELECT DISTINCT * FROM @extract_user_agent@) u USING (line_id)
  JOIN (SELECT DISTINCT * FROM @extract_bid@) b USING (line_id)
  WHERE a.ad_id <> -1
),
conv AS (
  SELECT conversion_id, ad_id FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY received_at) AS n FROM ad_conversions) WHERE n = 1
)
SELECT r.conversion_id, o.advertiser_acct_id, r.click_id AS line_id, r.distance, c.bid, r.is_ipv4
FROM @attribute_conversions@ r
JOIN conv USING (conversion_id)
LEFT JOIN ad_clicks c ON c.click_id = r.click_id
LEFT JOIN ad_catalog o ON o.ad_id = conv.ad_id
