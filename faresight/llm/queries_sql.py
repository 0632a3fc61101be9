"""DuckDB reference implementations of selected queries, used in tests."""

# The columns of ``quality_verdicts`` that do not depend on the model.
DOCUMENT_STATISTICS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, word, lead(word) OVER onward AS second,
               lead(word, 2) OVER onward AS third
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE third IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) AS steps(step) GROUP BY doc_id
    )
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""

FORMATTED_CHATS = r"""
    WITH messages AS (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations
    ), written AS (
        SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS piece,
               sum(length(piece)) OVER (
                   PARTITION BY conv_id ORDER BY turn NULLS FIRST, md5(md5(role) || text)
               )::BIGINT AS upto
        FROM messages
    ), chats AS (
        SELECT conv_id, count(*) AS n_turns, string_agg(piece, '' ORDER BY upto) AS chat,
               list({'start': upto - length(text || '<|im_end|>') - 1, 'end': upto - 1}
                    ORDER BY upto) FILTER (role = 'assistant') AS spans
        FROM written GROUP BY conv_id
    )
    SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, n_turns, count(*) AS n_copies, chat AS text,
           coalesce(spans, []) AS trained_spans
    FROM chats
    WHERE NOT EXISTS (
        FROM chats AS longer WHERE longer.n_turns > chats.n_turns AND longer.chat ^@ chats.chat
    )
    GROUP BY n_turns, chat, spans
"""
