"""DuckDB reference queries for the results of ``jobs``, where they can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from tickerloom.llm.jobs import URL_RULES


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_ascii_lower_sql("text")} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

EXACT_NEIGHBOURS = """
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
           AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id,
             list_dot_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
      FROM embeddings q JOIN embeddings c ON c.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0)
QUALIFY rank <= 20
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}), places AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT p.*, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def build_chat_digests_sql(turns_table: str) -> str:
    """Build the query for the expected ``audit_chats`` output after formatting plain-text turns."""
    return rf"""
    WITH chats AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
               coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '')
                   AS loss
        FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
              FROM {turns_table})
        GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars,
           sha256(loss) AS loss_sha256,
           length(said) + n_turns * (length('<|turn|><|content|><|end|>') - 2)
               + len(regexp_extract_all(said, '<\\*(\||/?s>)|\[\\*/?INST\]')) AS formatted_chars,
           0::BIGINT AS attachment_tokens
    FROM chats
    """


CHAT_DIGESTS = build_chat_digests_sql("conversations")
