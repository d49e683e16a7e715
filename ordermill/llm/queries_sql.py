"""Naive reference implementations of the `queries` that can be expressed in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_NORMALIZED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_DEDUP = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256({_NORMALIZED}) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY {_NORMALIZED})
"""

JACCARD_JOIN = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all({_NORMALIZED}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 1, 2)), lambda n: array_to_string(words[n:n + 2], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
            GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 90 * (a.size + b.size - shared)
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
           (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""
