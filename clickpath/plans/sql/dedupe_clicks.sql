-- One row per click id (copies are identical).
SELECT DISTINCT * FROM ad_clicks
