"""Naive DuckDB reference implementations of the corpus queries expressible in SQL, used to validate the operators."""

_WORDS = r"""
split AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total FROM lowered)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= total),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_of AS (
    SELECT a.doc_id AS member, b.doc_id AS neighbour, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT member, neighbour FROM overlaps_of JOIN sizes a ON a.doc_id = member JOIN sizes b ON b.doc_id = neighbour
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, neighbour FROM reached JOIN links USING (member))
SELECT doc_id, n_shingles, min(member) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

REPEATED_PASSAGES = f"""
WITH {_WORDS},
windows AS (
    SELECT *, if(place + 20 <= total, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           CAST(list_inner_product(asked.vector, found.vector) AS BIGINT) AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 20 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""
