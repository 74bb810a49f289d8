-- Per device: clips, valid RIFF/WAVE PCM clips (fmt and complete data chunk), their total
-- duration and the clips that are mono 16-bit at 8 or 16 kHz. Bytes are read from the hex text
-- of each file; multi-byte fields are little-endian.
WITH RECURSIVE c AS (
    SELECT clip_id, device, hex(content) AS hx, coalesce(octet_length(content), 0) AS n FROM audio_clips),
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
    SELECT clip_id, size >= 16 AND pos + 24 <= n AS fmt_ok,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 19, 2) || substr(hx, 2 * pos + 17, 2))::UBIGINT END AS tag,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 23, 2) || substr(hx, 2 * pos + 21, 2))::UBIGINT END AS channels,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 31, 2) || substr(hx, 2 * pos + 29, 2)
                 || substr(hx, 2 * pos + 27, 2) || substr(hx, 2 * pos + 25, 2))::UBIGINT END AS rate,
           CASE WHEN pos + 24 <= n THEN ('0x' || substr(hx, 2 * pos + 47, 2) || substr(hx, 2 * pos + 45, 2))::UBIGINT END AS bits,
           CASE WHEN size >= 40 AND pos + 34 <= n
                THEN ('0x' || substr(hx, 2 * pos + 67, 2) || substr(hx, 2 * pos + 65, 2))::UBIGINT END AS subformat
    FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY pos) AS k FROM chunks WHERE cid = '666D7420') WHERE k = 1),
dat AS (
    SELECT clip_id, size, pos + 8 + size <= n AS data_ok
    FROM (SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY pos) AS k FROM chunks WHERE cid = '64617461') WHERE k = 1),
clips AS (
    SELECT c.clip_id, c.device, f.fmt_ok, d.data_ok, f.channels, f.rate, (f.bits + 7) // 8 AS width, d.size,
           CASE WHEN f.tag = 65534 AND f.subformat IS NOT NULL THEN f.subformat ELSE f.tag END AS fmt_tag
    FROM c LEFT JOIN fmt f USING (clip_id) LEFT JOIN dat d USING (clip_id)),
v AS (
    SELECT *, coalesce(fmt_ok AND data_ok AND fmt_tag = 1 AND channels > 0 AND width > 0 AND rate > 0, false) AS valid
    FROM clips)
SELECT device, count(*) AS n_clips, count(*) FILTER (WHERE valid) AS n_valid,
       CAST(coalesce(sum(CASE WHEN valid THEN (size // (channels * width)) * 1000 // rate END), 0) AS BIGINT) AS total_ms,
       count(*) FILTER (WHERE valid AND channels = 1 AND width = 2 AND rate IN (8000, 16000)) AS n_mono16k_ready
FROM v GROUP BY device
