WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, array_to_string(words[place : place + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM split WHERE doc_id IS NULL)
    WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, place, size, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE doc_id NOT NULL),
        (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM stretches JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
