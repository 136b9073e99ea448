-- Closest earlier matching click per distinct conversion, by brute force over all pairs.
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
pairs AS (
  SELECT v.conversion_id, c.click_id, v.v4,
    CASE WHEN v.v4 THEN
      1000 * (CAST(split_part(v.ip, '.', 1) AS BIGINT) - CAST(split_part(c.ip, '.', 1) AS BIGINT)) ** 2
      + 100 * (CAST(split_part(v.ip, '.', 2) AS BIGINT) - CAST(split_part(c.ip, '.', 2) AS BIGINT)) ** 2
      + 10 * (CAST(split_part(v.ip, '.', 3) AS BIGINT) - CAST(split_part(c.ip, '.', 3) AS BIGINT)) ** 2
      + (CAST(split_part(v.ip, '.', 4) AS BIGINT) - CAST(split_part(c.ip, '.', 4) AS BIGINT)) ** 2
    ELSE
      10000000 * coalesce(levenshtein(v.parts[1], c.parts[1]), 0)
      + 1000000 * coalesce(levenshtein(v.parts[2], c.parts[2]), 0)
      + 100000 * coalesce(levenshtein(v.parts[3], c.parts[3]), 0)
      + 10000 * coalesce(levenshtein(v.parts[4], c.parts[4]), 0)
      + 1000 * coalesce(levenshtein(v.parts[5], c.parts[5]), 0)
      + 100 * coalesce(levenshtein(v.parts[6], c.parts[6]), 0)
      + 10 * coalesce(levenshtein(v.parts[7], c.parts[7]), 0)
      + coalesce(levenshtein(v.parts[8], c.parts[8]), 0)
    END AS rk
  FROM cv v JOIN ck c
    ON v.ad_id = c.ad_id AND v.user_agent = c.user_agent AND c.ts_ms < v.ts_ms
   AND v.v4 = c.v4 AND (v.v4 OR len(v.parts) = len(c.parts))
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY rk, click_id) AS rn FROM pairs
)
SELECT cv.conversion_id, b.click_id,
  CASE WHEN b.click_id IS NULL THEN NULL
       WHEN b.v4 THEN sqrt(CAST(b.rk AS DOUBLE)) ELSE CAST(b.rk AS DOUBLE) / 10000 END AS distance,
  cv.v4 AS is_ipv4
FROM cv LEFT JOIN best b ON b.conversion_id = cv.conversion_id AND b.rn = 1
