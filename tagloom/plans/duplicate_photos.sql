-- Groups of photos with byte-identical pixels and sizes.
SELECT sha256(image.data) AS image_hash, image.height AS height, image.width AS width, image.nChannels AS nChannels,
       count(*) AS n_photos, list_sort(list(photo_id)) AS photo_ids
FROM photos WHERE image.data IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
