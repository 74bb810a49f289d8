-- EXIF orientation applied to whole pixels: transpose (5-8), then flip top-bottom (3, 4, 7, 8),
-- then flip left-right (2, 3, 6, 7). Each output pixel is read from its source position.
WITH p AS (
    SELECT photo_id, image.height AS h, image.width AS w, image.nChannels AS c, hex(image.data) AS hx,
           coalesce(octet_length(image.data) = image.height * image.width * image.nChannels, false) AS ok,
           coalesce(orientation IN (5, 6, 7, 8), false) AS tr, coalesce(orientation IN (3, 4, 7, 8), false) AS tb,
           coalesce(orientation IN (2, 3, 6, 7), false) AS lr,
           image.data IS NULL OR image.height IS NULL OR image.width IS NULL OR image.nChannels IS NULL AS missing
    FROM photos),
q AS (SELECT *, CASE WHEN tr THEN w ELSE h END AS oh, CASE WHEN tr THEN h ELSE w END AS ow FROM p)
SELECT photo_id, CASE WHEN ok THEN oh END AS height, CASE WHEN ok THEN ow END AS width,
       CASE WHEN ok THEN c END AS nChannels,
       CASE WHEN ok THEN unhex(array_to_string(list_transform(range(oh * ow), lambda k:
           substr(hx, 2 * c * (
               CASE WHEN tr THEN (CASE WHEN lr THEN ow - 1 - k % ow ELSE k % ow END) * w
                                 + (CASE WHEN tb THEN oh - 1 - k // ow ELSE k // ow END)
                    ELSE (CASE WHEN tb THEN oh - 1 - k // ow ELSE k // ow END) * w
                         + (CASE WHEN lr THEN ow - 1 - k % ow ELSE k % ow END) END) + 1, 2 * c)), '')) END AS data,
       CASE WHEN missing THEN 'null image' WHEN NOT ok THEN 'data length is not height*width*nChannels' END AS error
FROM q
