-- First and third byte of every pixel swapped for valid three-channel images; others are errors.
WITH p AS (
    SELECT photo_id, image, coalesce(image.nChannels = 3 AND octet_length(image.data) = image.height * image.width * 3,
                                     false) AS ok
    FROM photos)
SELECT photo_id,
       CASE WHEN ok THEN image.height END AS height, CASE WHEN ok THEN image.width END AS width,
       CASE WHEN ok THEN unhex(regexp_replace(hex(image.data), '(..)(..)(..)', '\3\2\1', 'g')) END AS data,
       NOT ok AS has_error
FROM p
