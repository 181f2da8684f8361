-- For every fiftieth embedding, the five others with the highest inner product of the components times 256.
WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.value * other.value)::BIGINT AS score
    FROM components query JOIN components other USING (place)
    WHERE query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
