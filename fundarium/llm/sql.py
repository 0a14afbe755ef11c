"""DuckDB SQL reference implementations of corpus jobs over the ``documents`` table, used to check results in tests."""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents),
sets AS (
    SELECT doc_id, len(shingles) AS n_shingles, shingles FROM (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 2, sign(len(words)))), lambda i: array_to_string(words[i + 1 : i + 3], ' ')
        )) AS shingles FROM split)),
held AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""

INFILLING_DIGESTS = r"""
WITH drawn AS (
    SELECT doc_id, ifnull(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256(concat('7:', doc_id)), i, 8))::BIGINT) AS h
    FROM documents),
cut AS (
    SELECT doc_id, whole, n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        ifnull(array_to_string(lines[: cuts[1]], ''), '') AS prefix,
        ifnull(array_to_string(lines[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
        ifnull(array_to_string(lines[cuts[2] + 1 :], ''), '') AS suffix,
        if(whole = '' OR regexp_matches(whole, '<[PSM]>'), 'plain', if(h[4] % 100 < 50, 'spm', 'psm')) AS form
    FROM drawn)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut"""
