"""Brute-force DuckDB reference queries for the corpus jobs with exact results, used to test them on small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _build_word_ctes(text_expr: str) -> str:
    """Build the ``docs`` and ``words`` CTEs. Rows are keyed by ``row_no``, since ids may be null or duplicated."""
    return rf"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+') AS listed
    FROM documents),
words AS (SELECT row_no, generate_subscripts(listed, 1) AS place, unnest(listed) AS word FROM docs)"""


REPEATED_PASSAGES = f"""
WITH {_build_word_ctes("text")},
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT row_no, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_build_word_ctes(_LOWERCASE_TEXT_SQL)},
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 3),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT ours.row_no, theirs.row_no AS other
    FROM sized AS ours JOIN sized AS theirs USING (shingle)
    GROUP BY ours.row_no, theirs.row_no, ours.size, theirs.size
    HAVING 100 * count(*) >= 85 * (ours.size + theirs.size - count(*))),
reached(row_no, id) AS (SELECT row_no, doc_id FROM docs UNION SELECT other, id FROM reached JOIN links USING (row_no))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.row_no = docs.row_no) AS n_shingles,
       component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN (SELECT row_no, min(id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

SPELLING_VARIANTS = rf"""
WITH RECURSIVE vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[a-z\xC0-\xFF]+')) AS word FROM documents)
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
shortened AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM vocabulary)),
near AS (
    SELECT ours.word, theirs.word AS other
    FROM shortened AS ours JOIN shortened AS theirs USING (place, rest) WHERE ours.word <> theirs.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM vocabulary)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM vocabulary)),
nearest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN vocabulary ON vocabulary.word = other GROUP BY near.word),
formed AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 2 * n THEN best END AS form, CASE WHEN best_n >= 2 * n THEN best_n END AS form_n
    FROM vocabulary LEFT JOIN nearest USING (word)),
rooted(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON rooted.word = form)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, words[start:start + width - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces))
    WHERE start + width - 1 <= len(words) GROUP BY 1, 2 HAVING f >= 30),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * cuts.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) AS cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM scored AS longer
    WHERE longer.lang = scored.lang AND longer.phrase <> scored.phrase AND 100 * longer.a >= 80 * scored.a
      AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000
"""
