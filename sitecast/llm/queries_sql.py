"""Reference DuckDB SQL for the corpus queries, where SQL can express them. Written for clarity rather than speed."""

# Texts are hex-encoded, with two digits per byte.
REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents),
bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS ahead
    FROM bytes),
judged AS (SELECT *, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

LICENSE_NAME_MATCHES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
ahead AS (
    SELECT doc_id, place - 1 AS word,
        string_agg(one, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM (SELECT doc_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM texts)),
names(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')),
places AS (SELECT doc_id, word, label FROM ahead JOIN names ON starts_with(four || ' ', phrase || ' '))
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

# Water-filling: sort sources by how soon they reach their cap. Capping each prefix gives a candidate level for the
# remaining sources, and the true level is the maximum of those candidates.
MIX_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))::DOUBLE
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)),
targets AS (SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source"""

FINITE_EMBEDDINGS = """(
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""

TOP_INNER_PRODUCTS = f"""
WITH rounded AS (SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM {FINITE_EMBEDDINGS}),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM rounded query JOIN rounded other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

# Exact nearest neighbours. Approximate search is expected to recall most of them.
NEAREST_EMBEDDINGS = f"""
WITH usable AS (SELECT * FROM {FINITE_EMBEDDINGS} WHERE list_inner_product(vector, vector) > 0),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""
