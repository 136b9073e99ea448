-- Three addresses with most distinct clicks per ad, ties by address text.
SELECT ad_id, CAST(ip_rank AS INTEGER) AS ip_rank, ip, clicks FROM (
  SELECT ad_id, ip, clicks,
    row_number() OVER (PARTITION BY ad_id ORDER BY clicks DESC, ip) AS ip_rank
  FROM (SELECT ad_id, ip, count(DISTINCT click_id) AS clicks FROM ad_clicks
        WHERE ad_id IS NOT NULL AND ip IS NOT NULL GROUP BY ad_id, ip)
) WHERE ip_rank <= 3
