"""DuckDB queries for the columns of :mod:`footfall.llm.queries` that can be expressed in SQL."""

# Bitwise CRC-32: XOR in each digit of the id, then apply eight shift steps (marked -1).
_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT, -1, -1, -1, -1, -1, -1, -1, -1]
             for digit in string_split(doc_id::VARCHAR, '')]),
    lambda sum, step: if(step >= 0, xor(sum, step), xor(sum >> 1, (sum & 1) * 3988292384)),
    4294967295))"""

# The end-of-sequence token is represented as ' ', which cannot collide with any word.
WORD_BASELINE = rf"""
    WITH lowered AS (
        SELECT doc_id, {_CRC32_SQL} % 10 = 0 AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    tokens AS (
        SELECT doc_id, held_out,
               unnest(list_append(regexp_extract_all(text, '[^ \t-\r]+'), ' ')) AS token
        FROM lowered),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n"""
