"""DuckDB SQL reference implementations of corpus operators, used to verify results in tests."""

EXACT_DEDUP_MAX_ID_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id,
    max(doc_id) OVER (PARTITION BY content) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
"""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations),
whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS listed,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learnt
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(listed) AS turns_sha256,
    length(learnt) AS loss_chars, sha256(learnt) AS loss_sha256
FROM whole
"""
