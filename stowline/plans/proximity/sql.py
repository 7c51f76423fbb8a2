"""DuckDB reference SQL for the word proximity queries, by brute force over occurrence pairs."""

_LOOKUPS_CTE = """items AS (
    SELECT list_id, unnest(words) AS word, CAST(generate_subscripts(words, 1) - 1 AS INT) AS pos
    FROM word_lists
), lookups AS (
    SELECT list_id, CAST(pair_no - 1 AS INT) AS pair_no, pair.first_word, pair.second_word
    FROM (
        SELECT list_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS pair_no
        FROM word_lists)
), occurrences AS (
    SELECT l.*, a.pos AS first_pos, b.pos AS second_pos FROM lookups l
    LEFT JOIN items a ON a.list_id = l.list_id AND a.word = l.first_word
    LEFT JOIN items b ON b.list_id = l.list_id AND b.word = l.second_word)"""

_TOKENS_CTE = r"""split AS (
    SELECT doc_id, lang, regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, lang, unnest(words) AS word,
        CAST(generate_subscripts(words, 1) - 1 AS INT) AS pos
    FROM split)"""

WORD_MIN_DISTANCE = f"""
WITH {_LOOKUPS_CTE}
SELECT list_id, pair_no, first_word, second_word,
    coalesce(min(abs(first_pos - second_pos)), -1) AS distance
FROM occurrences GROUP BY ALL"""

WORD_DISTANCE_FROM_INDEX = WORD_MIN_DISTANCE

WORD_LAST_DISTANCE = f"""
WITH {_LOOKUPS_CTE}
SELECT list_id, pair_no, coalesce(abs(max(first_pos) - max(second_pos)), -1) AS distance
FROM occurrences GROUP BY ALL"""

WORD_RUNNING_GAP = f"""
WITH {_LOOKUPS_CTE}
SELECT list_id, pair_no, pos,
    max(if(word = first_word, pos, NULL)) OVER so_far AS first_pos,
    max(if(word = second_word, pos, NULL)) OVER so_far AS second_pos,
    abs(first_pos - second_pos) AS gap
FROM lookups JOIN items USING (list_id) WHERE word IN (first_word, second_word)
WINDOW so_far AS (PARTITION BY list_id, pair_no ORDER BY pos)"""

WORD_POSITION_INDEX = f"""
WITH {_LOOKUPS_CTE}
SELECT word, list_id, CAST(count(*) AS INT) AS occurrences, list(pos ORDER BY pos) AS positions
FROM items WHERE word IS NOT NULL GROUP BY ALL"""

DOCUMENT_WORD_DISTANCE = f"""
WITH {_TOKENS_CTE}, distances AS (
    SELECT doc_id, min(abs(a.pos - b.pos)) AS smallest, abs(max(a.pos) - max(b.pos)) AS latest
    FROM tokens a JOIN tokens b USING (doc_id) WHERE a.word = 'the' AND b.word = 'of' GROUP BY ALL)
SELECT doc_id, CAST(len(words) AS INT) AS word_count,
    coalesce(smallest, -1) AS min_distance, coalesce(latest, -1) AS last_distance
FROM split LEFT JOIN distances USING (doc_id)"""

DOCUMENT_PROXIMITY_SEARCH = f"""
WITH {_TOKENS_CTE}, pairs (first_word, second_word) AS (
    VALUES ('the', 'of'), ('was', 'with'), ('de', 'pour'), ('auf', 'sich')
), hits AS MATERIALIZED (
    SELECT * FROM pairs JOIN tokens ON word IN (first_word, second_word)
), closest AS (
    SELECT first_word, second_word, doc_id, abs(a.pos - b.pos) AS distance,
        least(a.pos, b.pos) AS start_pos
    FROM hits a JOIN hits b USING (first_word, second_word, doc_id) WHERE a.word < b.word
    QUALIFY row_number() OVER (PARTITION BY first_word, doc_id ORDER BY distance, start_pos) = 1)
SELECT first_word, second_word,
    CAST(row_number() OVER (PARTITION BY first_word ORDER BY distance, doc_id) AS INT) AS hit_rank,
    doc_id, distance, start_pos,
    array_to_string(words[start_pos + 1:start_pos + distance + 1], ' ') AS passage
FROM closest JOIN split USING (doc_id) QUALIFY hit_rank <= 100"""

DOCUMENT_PAIR_DISTANCE_MATRIX = f"""
WITH {_TOKENS_CTE}, frequent AS (
    SELECT lang, word FROM tokens GROUP BY lang, word
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) <= 20
), hits AS (
    SELECT t.* FROM tokens t JOIN frequent f ON f.word = t.word
        AND f.lang IS NOT DISTINCT FROM t.lang
), distances AS (
    SELECT doc_id, a.lang, a.word AS first_word, b.word AS second_word,
        min(abs(a.pos - b.pos)) AS distance
    FROM hits a JOIN hits b USING (doc_id) WHERE a.word < b.word GROUP BY ALL)
SELECT lang, first_word, second_word, count(*) AS document_count, min(distance) AS min_distance,
    max(distance) AS max_distance, avg(distance) AS mean_distance
FROM distances GROUP BY ALL"""

CORPUS_NEAREST_WORD_DISTANCES = f"""
WITH {_TOKENS_CTE}, corpus AS (
    SELECT word, row_number() OVER (ORDER BY doc_id, pos) - 1 AS pos FROM tokens
), measured AS (
    SELECT *, least(
        pos - max(if(word = 'of', pos, NULL)) OVER (ORDER BY pos),
        min(if(word = 'of', pos, NULL)) OVER (ORDER BY pos DESC) - pos) AS nearest
    FROM corpus WHERE word IN ('the', 'of'))
SELECT coalesce(nearest, -1) AS distance, count(*) AS occurrences, min(pos) AS first_pos
FROM measured WHERE word = 'the' GROUP BY ALL"""
