WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, round(list_cosine_similarity(a.vector, b.vector), 9) + 0 AS similarity
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbor_id)::INT AS rank_no,
       neighbor_id, similarity
FROM pairs
QUALIFY rank_no <= 8
