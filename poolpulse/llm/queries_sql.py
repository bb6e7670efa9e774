"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

SIMILARITY_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id != y.doc_id GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size
    FROM pieces
), counted AS MATERIALIZED (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)])
        FROM worded
    ) uses(lang, words)
    GROUP BY ALL
), candidates AS MATERIALIZED (
    FROM counted WHERE len(words) > 1 AND a >= 10
), weakest AS (
    SELECT c.lang, c.words, c.a, x.a AS l, y.a AS r,
           (1000000::HUGEINT * c.a * c.a // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counted x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counted y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), kept AS (
    SELECT w.*, array_to_string(w.words, ' ') AS phrase
    FROM weakest w ANTI JOIN (
        SELECT lang, unnest([words[:2], words[2:]]) AS part, a FROM candidates WHERE len(words) = 3
    ) longer ON longer.lang = w.lang AND part = w.words AND 100 * longer.a >= 50 * w.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept
JOIN (SELECT lang, sum(a)::BIGINT AS n FROM counted WHERE len(words) = 1 GROUP BY 1) USING (lang)
QUALIFY rank <= 2000
"""
