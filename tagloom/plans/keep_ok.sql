-- Listing pages fetched with status 200.
SELECT page_id, url, status, html FROM listing_pages WHERE status = 200
