"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS first_id, b.doc_id AS second_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT first_id, second_id
    FROM shared JOIN sizes a ON a.doc_id = first_id JOIN sizes b ON b.doc_id = second_id
    WHERE 100 * n >= 85 * (a.size + b.size - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, second_id FROM reached JOIN links ON other = first_id
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_SEARCH_RESULTS = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS length, count(*) OVER () AS n_documents, sum(sum(tf)) OVER () AS total_length
    FROM counts GROUP BY doc_id
), holders AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // total_length))))::BIGINT
           AS score
    FROM (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark))
    JOIN counts USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

# One k-means iteration: reads ``centroids_<before>`` and produces ``nearest_<before>`` and ``centroids_<after>``.
_KMEANS_ITERATION_SQL = """nearest_{before} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids_{before} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), centroids_{after} AS MATERIALIZED (
    SELECT cluster, place, coalesce(mean, centre) AS centre
    FROM centroids_{before} LEFT JOIN (
        SELECT cluster, place, (sum(x) // count(*) - (sum(x) % count(*) < 0)::INTEGER)::BIGINT AS mean
        FROM components JOIN nearest_{before} USING (vec_id) GROUP BY ALL) USING (cluster, place)
)"""

EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
), centroids_0 AS MATERIALIZED (
    SELECT cluster, place, x AS centre
    FROM (SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster FROM usable)
    JOIN components USING (vec_id) WHERE cluster < 40
), {", ".join(_KMEANS_ITERATION_SQL.format(before=iteration, after=iteration + 1) for iteration in range(6))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest_5 JOIN (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster) USING (cluster)
"""
