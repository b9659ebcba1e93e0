-- Needs texts (side, id, text).
hashed_tokens AS (
    SELECT side, id, lower(run) AS token, md5(lower(run)) AS digest,
           (('0x' || digest[7:8] || digest[5:6] || digest[3:4] || digest[1:2])::BIGINT % 384)::INT AS bucket,
           1 - 2 * (('0x' || digest[9:10])::INT % 2) AS sign
    FROM (SELECT side, id, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS run FROM texts)),
entries AS (SELECT side, id, bucket, sum(sign)::DOUBLE AS weight, count(*) AS n FROM hashed_tokens GROUP BY ALL),
sparse AS (
    SELECT side, id, sum(n) AS n_tokens, count(*) FILTER (weight <> 0) AS n_nonzero, sqrt(sum(weight * weight)) AS norm,
           map(list(bucket), list(weight)) AS weights
    FROM entries GROUP BY ALL),
dense AS (
    SELECT * EXCLUDE (weights), [coalesce(weights[i::INT] / nullif(norm, 0), 0) FOR i IN range(384)] AS vector
    FROM sparse)
