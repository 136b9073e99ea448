-- Share of each ad's distinct conversions that attribution tied to a click.
WITH a AS @attribute_conversions@,
conv AS (SELECT DISTINCT conversion_id, ad_id FROM ad_conversions)
SELECT conv.ad_id, count(*) AS conversions, count(a.click_id) AS attributed,
  count(a.click_id) / count(*) AS coverage
FROM conv LEFT JOIN a ON a.conversion_id = conv.conversion_id
GROUP BY conv.ad_id
