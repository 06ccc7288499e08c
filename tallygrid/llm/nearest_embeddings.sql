WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asker.vec_id AS query_id, other.vec_id, list_inner_product(asker.vector, other.vector)::BIGINT AS score
    FROM vectors AS asker
    JOIN vectors AS other ON asker.vec_id <> other.vec_id
    WHERE asker.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
