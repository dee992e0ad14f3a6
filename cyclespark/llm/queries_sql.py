"""DuckDB SQL reference implementations of the corpus queries, used to verify them in tests.

Each statement returns only the columns of its query that do not depend on a fitted model.
"""

_LOWER = (
    "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
).format
_WORDS = rf"regexp_extract_all({_LOWER('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TOKENS = rf"regexp_extract_all({_LOWER('text')}, '[^\x20\x09-\x0D]+')"

LICENSE_SCAN = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license'
            THEN 'gpl'
    END AS label
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (SELECT * FROM named WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

# DuckDB has no CRC-32, so this query also requires a `folds` table with `doc_id` and `held_out`.
LANGUAGE_MODEL_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_TOKENS}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[place + 1:place + size], ' ') AS phrase
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS place FROM items WHERE size > 0)
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM placed
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT *, array_to_string(run[1:size], ' ') AS phrase
        FROM runs, (SELECT DISTINCT size FROM windows)
    ) JOIN windows USING (phrase, size)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id, {_LOWER("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
    coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
