"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result in plain SQL over the raw tables
(``click_edges``, ``article_lines``, ``word_vectors``, ``topic_labels``) so
tests can check the Spark jobs against an independent engine. It is written
for DuckDB.
"""


def valid_count_sql(col: str = "n", bits: int = 32) -> str:
    """A click count: spaces trimmed, optional sign and ASCII digits, fitting
    a signed ``bits``-bit integer; otherwise NULL."""
    target = "INTEGER" if bits == 32 else "BIGINT"
    return (f"(CASE WHEN regexp_full_match(trim({col}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({col}, ' ') AS {target}) END)")


VALID_N32 = valid_count_sql("n", 32)
VALID_N64 = valid_count_sql("n", 64)

# Silver clickstream rows.
SILVER_CLICKS_SQL = """
SELECT p AS prev_id, c AS curr_id, trim(n, ' ') AS n, trim(prev_title, ' ') AS prev_title,
       trim(curr_title, ' ') AS curr_title, trim(type, ' ') AS type, snapshot, source_file, loaded_at
FROM (
  SELECT regexp_replace(prev_id, '[^0-9]', '', 'g') AS p, regexp_replace(curr_id, '[^0-9]', '', 'g') AS c,
         n, prev_title, curr_title, type, snapshot, source_file, loaded_at
  FROM click_edges
  WHERE prev_id IS NOT NULL AND curr_id IS NOT NULL AND n IS NOT NULL AND prev_title IS NOT NULL
    AND curr_title IS NOT NULL AND type IS NOT NULL
) d
WHERE p <> '' AND c <> '' AND TRY_CAST(p AS INTEGER) IS NOT NULL AND TRY_CAST(c AS INTEGER) IS NOT NULL
"""

# Bronze article rows: one per line that is a JSON object.
BRONZE_ARTICLES_SQL = """
SELECT json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.title') AS title,
       json_extract_string(line, '$.text') AS text, json_extract_string(line, '$.url') AS url,
       TRY_CAST(json_extract(line, '$.rev_id') AS BIGINT) AS rev_id,
       json_extract_string(line, '$.rev_ts') AS rev_ts, source_file, line_no
FROM article_lines
WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'
"""

# Silver articles with lineage (revision, file, line).
SILVER_ARTICLE_DETAIL_SQL = f"""
SELECT id, trim(text, ' ') AS text, trim(title, ' ') AS title, url, rev_id, rev_ts, source_file, line_no
FROM (
  SELECT regexp_replace(id, '[^0-9]', '', 'g') AS id, text, title, url, rev_id, rev_ts, source_file, line_no
  FROM ({BRONZE_ARTICLES_SQL}) b
  WHERE id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL AND url IS NOT NULL
) c
WHERE id <> '' AND TRY_CAST(id AS INTEGER) IS NOT NULL
"""

SILVER_ARTICLES_SQL = f"SELECT id, text, title FROM ({SILVER_ARTICLE_DETAIL_SQL}) a"
