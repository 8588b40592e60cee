"""DuckDB reference queries that the tests use to verify report output.

The queries expect ``documents``, ``pages``, ``benchmark`` and ``embeddings`` views with unique ids. They use
brute force, materializing every shingle, window and pair that the optimized operators avoid.
"""

import string

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_EXPR = "coalesce(text, '')"
_LOWERCASE_TEXT_EXPR = (
    f"translate({_TEXT_EXPR}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _runs(table: str, id_col: str, ngram_size: int) -> str:
    """Build SQL for the n-gram (``run``) at each position (``place``) of ``words``, truncated at the end of the text."""
    return f"""
    SELECT {id_col}, place, list(word) OVER (
        PARTITION BY {id_col} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (SELECT {id_col}, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM {table})"""


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_NON_WHITESPACE_PATTERN}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_runs("texts", "doc_id", 5)}) WHERE len(run) = 5 OR place = 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT one.doc_id, two.doc_id AS other, count(*) AS shared
    FROM shingles one JOIN shingles two USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT pairs.doc_id, other
    FROM pairs JOIN sizes one ON one.doc_id = pairs.doc_id JOIN sizes two ON two.doc_id = other
    WHERE 100 * shared >= 75 * (one.n_shingles + two.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

LICENSE_NAMES_SQL = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}') AS words FROM documents),
phrases(license, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])),
places AS (
    SELECT doc_id, place, license
    FROM ({_runs("texts", "doc_id", 3)}) JOIN phrases ON run[1] = phrase[1] AND run[1:len(phrase)] = phrase)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

ARCHIVE_RECORDS_SQL = """
WITH
bodies AS (SELECT page_id, coalesce(html, '') AS body FROM pages),
linked AS (
    SELECT *, if(strlen(body) >= 100, nullif(min(page_id) OVER (PARTITION BY body), page_id), NULL) AS refers_to
    FROM bodies)
SELECT page_id, strlen(body) AS payload_bytes, sha256(body) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

EXACT_CONTAMINATION_SQL = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}') AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}') AS words FROM benchmark),
windows AS (
    SELECT item, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM ({_runs("items", "item", 10)}) WHERE len(run) = 10 OR place = 0),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM ({_runs("texts", "doc_id", 10)})),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, array_to_string(run[1:size], ' ') AS phrase FROM sized) JOIN windows USING (size, phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""

TEXT_STATISTICS_SQL = f"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT_EXPR}, '{_NON_WHITESPACE_PATTERN}') AS words,
        len(regexp_extract_all({_TEXT_EXPR}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT_EXPR}, chr(10)) IF regexp_matches(line, '{_NON_WHITESPACE_PATTERN}')] AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, place FROM ({_runs("texts", "doc_id", 3)})
    WHERE len(run) = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeats) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BEST_MATCHES_SQL = f"""
WITH
counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}')) AS term FROM documents)
    GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS own_terms FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS size, sum(own_terms) AS all_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, size),
relative AS (SELECT doc_id, 25 + 75 * own_terms * size // all_terms AS relative_length FROM lengths, corpus),
asked AS (SELECT item_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_ALPHANUMERIC_PATTERN}')) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * relative_length)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN relative USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

HARD_NEGATIVES_SQL = """
WITH
usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)]), 0)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id != other.vec_id WHERE anchor.vec_id % 100 = 0),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score QUALIFY rank <= 10
"""
