-- The scraped pages that are one JSON object.
SELECT pos, infobox::JSON AS body
FROM infoboxes
WHERE CASE WHEN json_valid(infobox) THEN json_type(infobox) = 'OBJECT' END
