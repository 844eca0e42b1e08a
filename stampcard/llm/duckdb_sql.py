"""DuckDB reference queries that the tests compare the corpus jobs against."""

JACCARD_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [words[n : n + 3] FOR n IN generate_series(1, greatest(1, len(words) - 3))]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other, a.size, 2 * count(*) = a.size + b.size AS is_same
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
       coalesce((SELECT min(size) FROM links WHERE doc_id = d.doc_id), 0) AS n_shingles,
       coalesce((SELECT min(other) FROM reached WHERE doc_id = d.doc_id), doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE doc_id = d.doc_id AND is_same), doc_id)
           AS same_set_as
FROM documents d
"""

QUALITY_VERDICTS = r"""
WITH pages AS (
    SELECT doc_id, source, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           string_split(content, chr(10)) AS all_lines
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS form
    FROM (SELECT doc_id, source, unnest(all_lines) AS line,
                 unnest(range(len(all_lines)))::INTEGER AS line_no
          FROM pages)
    WHERE len(words) > 0
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies,
           list(line_no ORDER BY line_no) FILTER (is_boilerplate) AS removed,
           sum(len(words)) FILTER (is_boilerplate) AS removed_words
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, form) > 5 AS is_boilerplate
          FROM lines)
    GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
                 unnest([words[n : n + 7] FOR n IN range(1, len(words) - 6)]) AS run
          FROM pages)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND words_left >= greatest(20, 0.25 * n_words) AS kept,
       words_left AS n_kept_words,
       coalesce(removed, []) AS removed_lines
FROM (SELECT *, (len(words) - coalesce(removed_words, 0))::BIGINT AS words_left
      FROM pages LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id))
"""
