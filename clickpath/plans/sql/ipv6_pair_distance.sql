-- Weighted segment edit distance of every comparable non-IPv4 pair.
WITH conv AS (
  SELECT conversion_id, ts_ms, ip, ad_id, user_agent FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY received_at, ts_ms NULLS FIRST,
      ip NULLS FIRST, ad_id NULLS FIRST, user_agent NULLS FIRST) AS first_arrival
    FROM ad_conversions
  ) WHERE first_arrival = 1
),
cv AS (
  SELECT *,
    coalesce(regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}'), false) AS v4,
    CASE WHEN ip IS NULL THEN NULL
         WHEN regexp_replace(ip, ':+$', '') = '' AND ip <> '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(ip, ':+$', ''), ':') END AS parts
  FROM conv
),
clk AS (
  SELECT DISTINCT click_id, ts_ms, ip, ad_id, user_agent FROM ad_clicks
  WHERE click_id IS NOT NULL AND ts_ms IS NOT NULL AND ip IS NOT NULL
    AND ad_id IS NOT NULL AND user_agent IS NOT NULL
),
ck AS (
  SELECT *,
    coalesce(regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}'), false) AS v4,
    CASE WHEN regexp_replace(ip, ':+$', '') = '' AND ip <> '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(ip, ':+$', ''), ':') END AS parts
  FROM clk
),
allpairs AS (
  SELECT v.conversion_id, c.click_id, v.v4 AS is_ipv4, v.ip AS vip, c.ip AS cip, v.parts AS vp, c.parts AS cp
  FROM cv v JOIN ck c
    ON v.ad_id = c.ad_id AND v.user_agent = c.user_agent AND c.ts_ms < v.ts_ms AND v.v4 = c.v4
   AND v.ip IS NOT NULL
)
SELECT conversion_id, click_id, CAST(10000000 * coalesce(levenshtein(vp[1], cp[1]), 0) + 1000000 * coalesce(levenshtein(vp[2], cp[2]), 0) + 100000 * coalesce(levenshtein(vp[3], cp[3]), 0) + 10000 * coalesce(levenshtein(vp[4], cp[4]), 0) + 1000 * coalesce(levenshtein(vp[5], cp[5]), 0) + 100 * coalesce(levenshtein(vp[6], cp[6]), 0) + 10 * coalesce(levenshtein(vp[7], cp[7]), 0) + 1 * coalesce(levenshtein(vp[8], cp[8]), 0) AS DOUBLE) / 10000 AS distance
FROM allpairs WHERE NOT is_ipv4 AND len(vp) = len(cp)
