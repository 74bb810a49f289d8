-- The largest centred square (x0 = w//2 - s//2, y0 = h//2 - s//2) of every valid image, bytes unchanged.
WITH p AS (
    SELECT photo_id, image.height AS h, image.width AS w, image.nChannels AS c, hex(image.data) AS hx,
           least(image.height, image.width) AS s,
           coalesce(octet_length(image.data) = image.height * image.width * image.nChannels, false) AS ok
    FROM photos),
q AS (SELECT *, ok AND s > 0 AS good, w // 2 - s // 2 AS x0, h // 2 - s // 2 AS y0 FROM p)
SELECT photo_id,
       CASE WHEN good THEN s END AS side, CASE WHEN good THEN CAST(x0 AS INTEGER) END AS x0,
       CASE WHEN good THEN CAST(y0 AS INTEGER) END AS y0,
       CASE WHEN good THEN unhex(array_to_string(
           list_transform(range(s), lambda y: substr(hx, 2 * ((y0 + y) * w + x0) * c + 1, 2 * s * c)), '')) END AS data,
       NOT good AS has_error
FROM q
