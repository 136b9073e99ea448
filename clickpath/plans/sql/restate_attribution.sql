-- Conversions that are new since 2026-03-16 00:00 UTC or whose winning click changed.
SELECT n.conversion_id,
  CASE WHEN o.conversion_id IS NULL THEN 'new' WHEN o.click_id IS NULL THEN 'gained' ELSE 'replaced' END AS change,
  o.click_id AS old_click_id, n.click_id AS new_click_id, n.distance
FROM @attribute_conversions@ n LEFT JOIN @attribute_conversions_as_of@ o ON o.conversion_id = n.conversion_id
WHERE o.conversion_id IS NULL OR o.click_id IS DISTINCT FROM n.click_id
