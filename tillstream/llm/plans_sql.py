"""DuckDB reference queries for the plans in `tillstream.llm.plans` that are expressible in SQL."""

BEST_MATCHING_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, candidate.vec_id,
            list_inner_product(query.steps, candidate.steps)::BIGINT AS score
        FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 5"""

URL_VERDICTS = """
    WITH parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT *,
        CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
            WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/' END AS rule,
        if(rule IN ('example.org/en/1', 'example.org/es/', 'com/de/'), 'block', 'allow') AS verdict
    FROM parts"""
