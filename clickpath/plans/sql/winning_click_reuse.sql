-- Conversions credited to each winning click.
WITH a AS @attribute_conversions@
SELECT click_id, count(DISTINCT conversion_id) AS conversions_won FROM a
WHERE click_id IS NOT NULL GROUP BY click_id
