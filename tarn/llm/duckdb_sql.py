"""Reference implementations of five queries in plain DuckDB SQL, used as test oracles."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"


def _connected_components_sql(nodes: str) -> str:
    """Build CTEs that map each node to its minimum reachable id over symmetric ``links(a, b)``."""
    return f"""
reached(node, other) AS (
    SELECT id, id FROM {nodes} UNION SELECT node, b FROM reached JOIN links ON a = other
), components AS (
    SELECT node AS id, min(other) AS component_id FROM reached GROUP BY node
)"""


EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id AS id, embedding::double[] AS v FROM embeddings
), usable AS (
    SELECT * FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x != 0)) > 0
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id != y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END
), {_connected_components_sql("vectors")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM vectors JOIN components USING (id)
"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD}) AS w
    FROM documents
), sets AS (
    SELECT id, list_distinct(list_transform(
        range(1, greatest(len(w) - 2, sign(len(w))) + 1), lambda i: array_to_string(w[i:i + 2], ' ')
    )) AS shingles
    FROM texts
), members AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT x.id AS a, y.id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), {_connected_components_sql("texts")}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id FROM sets JOIN components USING (id)
"""

SUBSTRING_DEDUP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 13 AS is_whole, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
), repeats AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (SELECT lang, unnest(regexp_split_to_array(
              translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]'
          )) AS piece FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest([array_to_string(w[i:i + size - 1], ' ')
                                     FOR i IN range(1, len(w) - size + 2)]) AS phrase
          FROM pieces, range(1, 4) sizes(size))
    GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 10
), nested AS (
    SELECT lang, unnest([w[1] || ' ' || w[2], w[2] || ' ' || w[3]]) AS phrase, f
    FROM candidates WHERE size = 3
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r,
           (1000000::hugeint * a * a // (l::hugeint * r))::bigint AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(w[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(w[k + 1:], ' ')
    WHERE NOT EXISTS (FROM nested WHERE (lang, phrase) = (c.lang, c.phrase) AND 2 * f >= c.f)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::bigint AS n FROM counts WHERE size = 1 GROUP BY lang)
     USING (lang)
QUALIFY rank <= 2000
"""

EXACT_TOP_K = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::double)::bigint FOR x IN embedding] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::int AS rank,
       vec_id, score::bigint AS score
FROM scores QUALIFY rank <= 5
"""
