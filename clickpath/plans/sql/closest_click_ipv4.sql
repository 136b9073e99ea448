-- Closest eligible click of every conversion with an IPv4 address.
SELECT a.conversion_id, a.click_id, a.distance FROM @attribute_conversions@ a WHERE a.is_ipv4
