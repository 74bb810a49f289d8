-- Format fields, whole frames and PCM of every stored WAV clip, or the reason it is not one.
-- Bytes are read from the hex text of each file; multi-byte fields are little-endian.
WITH RECURSIVE c AS (
    SELECT clip_id, content IS NULL AS is_null, hex(content) AS hx, coalesce(octet_length(content), 0) AS n
    FROM audio_clips),
riff AS (SELECT * FROM c WHERE n >= 12 AND substr(hx, 1, 8) = '52494646' AND substr(hx, 17, 8) = '57415645'),
walk(clip_id, pos) AS (
    SELECT clip_id, 12 FROM riff
    UNION ALL
    SELECT w.clip_id,
           w.pos + 8 + ('0x' || substr(r.hx, 2 * w.pos + 15, 2) || substr(r.hx, 2 * w.pos + 13, 2)
                        || substr(r.hx, 2 * w.pos + 11, 2) || substr(r.hx, 2 * w.pos + 9, 2))::UBIGINT
                 + ('0x' || substr(r.hx, 2 * w.pos + 9, 2))::UBIGINT % 2
    FROM walk w JOIN riff r USING (clip_id) WHERE w.pos + 8 <= r.n),
chunks AS (
    SELECT w.clip_id, w.pos, substr(r.hx, 2 * w.pos + 1, 8) AS cid, r.hx, r.n,
           ('0x' || substr(r.hx, 2 * w.pos + 15, 2) || substr(r.hx, 2 * w.pos + 13, 2)
                 || substr(r.hx, 2 * w.pos + 11, 2) || substr(r.hx, 2 * w.pos + 9, 2))::UBIGINT AS size
    FROM walk w JOIN riff r USING (clip_id) WHERE w.pos + 8 <= r.n),
fmt AS (
    SELECT clip_id, pos AS fmt_pos, size >= 16 AND pos + 24 <= n AS fmt_ok,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 19, 2) || substr(hx, 2 * pos + 17, 2))::UBIGINT END AS tag,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 23, 2) || substr(hx, 2 * pos + 21, 2))::UBIGINT END AS channels,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 31, 2) || substr(hx, 2 * pos + 29, 2)
                 || substr(hx, 2 * pos + 27, 2) || substr(hx, 2 * pos + 25, 2))::UBIGINT END AS rate,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 47, 2) || substr(hx, 2 * pos + 45, 2))::UBIGINT END AS bits,
           CASE WHEN size >= 40 AND pos + 34 <= n
                THEN ('0x' || substr(hx, 2 * pos + 67, 2) || substr(hx, 2 * pos + 65, 2))::UBIGINT END AS subformat
    FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY pos) AS k FROM chunks WHERE cid = '666D7420') WHERE k = 1),
dat AS (
    SELECT clip_id, pos AS data_pos, size, pos + 8 + size <= n AS data_ok
    FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY pos) AS k FROM chunks WHERE cid = '64617461') WHERE k = 1),
clips AS (
    SELECT c.clip_id, c.is_null, c.n, c.hx, f.fmt_pos, f.fmt_ok, d.data_pos, d.data_ok, d.size,
           CAST(f.channels AS INTEGER) AS channels, CAST(f.rate AS INTEGER) AS rate,
           CAST((f.bits + 7) // 8 AS INTEGER) AS width,
           CASE WHEN f.tag = 65534 AND f.subformat IS NOT NULL THEN f.subformat ELSE f.tag END AS fmt_tag,
           c.n >= 12 AND substr(c.hx, 1, 8) = '52494646' AND substr(c.hx, 17, 8) = '57415645' AS is_riff
    FROM c LEFT JOIN fmt f USING (clip_id) LEFT JOIN dat d USING (clip_id)),
e AS (
    SELECT *, CASE
        WHEN is_null THEN 'null content'
        WHEN n = 0 THEN 'empty content'
        WHEN NOT is_riff THEN 'not a RIFF/WAVE file'
        WHEN fmt_pos IS NOT NULL AND NOT fmt_ok AND (data_pos IS NULL OR data_ok OR fmt_pos < data_pos)
            THEN 'short fmt chunk'
        WHEN data_pos IS NOT NULL AND NOT data_ok THEN 'fewer bytes than the data chunk declares'
        WHEN fmt_pos IS NULL THEN 'no fmt chunk'
        WHEN data_pos IS NULL THEN 'no data chunk'
        WHEN fmt_tag != 1 THEN 'not PCM'
        WHEN channels <= 0 OR width <= 0 OR rate <= 0 THEN 'invalid format fields' END AS error
    FROM clips)
SELECT clip_id,
       CASE WHEN error IS NULL THEN rate END AS sample_rate, CASE WHEN error IS NULL THEN channels END AS channels,
       CASE WHEN error IS NULL THEN width END AS sample_width,
       CASE WHEN error IS NULL THEN CAST(size // (channels * width) AS BIGINT) END AS n_frames,
       CASE WHEN error IS NULL THEN CAST(size // (channels * width) * 1000 // rate AS BIGINT) END AS duration_ms,
       CASE WHEN error IS NULL THEN unhex(substr(hx, 2 * (data_pos + 8) + 1,
                                                 CAST(2 * (size // (channels * width)) * channels * width AS BIGINT))) END AS pcm,
       error
FROM e
