"""Reference implementations of some of the queries in plain DuckDB SQL, written for clarity rather than speed."""

PAGE_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                                      lead(word, 3) OVER along, lead(word, 4) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sized a ON a.row_no = one JOIN sized b ON b.row_no = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(row_no, reached_id) AS (
    SELECT row_no, doc_id FROM sized
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sized JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
"""
