"""The corpus queries that have one right answer, stated plainly for DuckDB. The tests compare the two."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BACKOFF_SCORES = f"""
WITH texts AS (SELECT doc_id, ['^', '^', '^'] || {_ALPHANUMERIC_WORDS} AS words FROM documents),
positions AS (
    SELECT doc_id, unnest(words[1:-3]) AS w1, unnest(words[2:-2]) AS w2, unnest(words[3:]) AS w3,
           unnest(range(len(words) - 2)) AS place
    FROM texts
),
counted AS (
    SELECT doc_id, place,
           count(nullif(place, 0)) OVER () - count(nullif(place, 0)) OVER (PARTITION BY doc_id) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY doc_id, w3) AS c1,
           count(*) OVER (PARTITION BY w2, w3) - count(*) OVER (PARTITION BY doc_id, w2, w3) AS c2,
           count(*) OVER (PARTITION BY w1, w2, w3) - count(*) OVER (PARTITION BY doc_id, w1, w2, w3) AS c3
    FROM positions
),
scored AS (
    SELECT *, CASE WHEN place = 0 THEN 1
                   WHEN c3 > 0 THEN c3 / lag(c2) OVER along
                   WHEN c2 > 0 THEN 0.4 * (c2 / lag(c1) OVER along)
                   ELSE 0.16 * (greatest(c1, 1) / greatest(c0, 1)) END AS score
    FROM counted
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, max(place) AS n_words,
       count(*) FILTER (place > 0 AND c3 = 0) AS n_backed_off, count(*) FILTER (place > 0 AND c1 = 0) AS n_unknown,
       sum(log10(score)) AS log10_score, power(10, -sum(log10(score)) / nullif(max(place), 0)) AS perplexity
FROM scored
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SIMILARITY_CLASSES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * overlap >= 80 * (one.size + other.size - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""
