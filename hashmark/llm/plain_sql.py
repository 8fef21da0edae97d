"""Brute-force reference implementations of selected queries in DuckDB SQL, for small tables."""

_WORDS_SQL = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

REPEATED_PASSAGES_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
judged AS (
    SELECT doc_id, place, word,
        count(passage) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS removed
    FROM placed LEFT JOIN later USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""

# Connected components. Expects the CTEs `ids` (id) and `links` (id, other), with each link in both directions.
_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
classes AS (
    SELECT id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached
    GROUP BY id
)"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
ids AS (SELECT doc_id AS id FROM documents),
shingles AS (
    SELECT DISTINCT doc_id AS id,
        unnest([array_to_string(words[first : first + 4], ' ') FOR first IN range(1, greatest(2, len(words) - 3))])
            AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT one.id, other.id AS other
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.id != other.id
    GROUP BY one.id, other.id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),{_COMPONENTS_SQL}
SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes"""

SIMILAR_VECTORS_SQL = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT one.id, other.id AS other
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector) AND one.id != other.id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
),{_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes"""
