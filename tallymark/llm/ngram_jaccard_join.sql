WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' ')))) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) = greatest(a.size, b.size) AS is_copy
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, links.b FROM reach JOIN links ON links.a = reach.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    coalesce((SELECT min(b) FROM links WHERE a = sets.doc_id AND is_copy), doc_id) AS original_id
FROM sets
