"""Reference SQL builders for the topic jobs (DuckDB dialect).

DuckDB's ``lower`` has no final-sigma rule, so the builders add it; its
``\\s`` also lacks the vertical tab, so the separator class is spelled out.
"""

from __future__ import annotations

from clicklens.plans.sql_fragments import SILVER_ARTICLE_DETAIL_SQL

# Length of the supplied word vectors.
SUPPLIED_DIM = 32

_SEP = r"[ \t\n\r\f\x0B]"


def lower_sql(x: str) -> str:
    """Lower-casing with a capital sigma ending a word mapped to ``ς``."""
    return rf"regexp_replace(lower({x}), '(\pL)σ(\PL|$)', '\1ς\2', 'g')"


def tokens_sql(x: str) -> str:
    low = lower_sql(x)
    stripped = f"regexp_replace({low}, '{_SEP}+$', '')"
    return (f"(CASE WHEN {low} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split_regex({stripped}, '{_SEP}') END)")


def _sum_cols(dim: int, weight: str = "") -> str:
    return ", ".join(f"sum({weight}w.vector[{i + 1}]::DOUBLE) AS s{i}" for i in range(dim))


def embedded_sql(source: str, key: str, text: str, dim: int = SUPPLIED_DIM) -> str:
    """Per ``key`` of ``source``: token count and mean vector columns m0..."""
    means = ", ".join(f"CASE WHEN coalesce(n_tok, 0) > 0 THEN coalesce(s{i}, 0) / n_tok ELSE 0.0 END AS m{i}"
                      for i in range(dim))
    return f"""
SELECT src.*, {means}
FROM ({source}) src
LEFT JOIN (
  SELECT t.{key} AS k, count(*) AS n_tok, {_sum_cols(dim)}
  FROM (SELECT {key}, unnest({tokens_sql(text)}) AS token FROM ({source}) s0) t
  LEFT JOIN word_vectors w ON w.word = t.token
  GROUP BY t.{key}
) agg ON agg.k = src.{key}
"""


def articles_with_rid_sql() -> str:
    return f"SELECT row_number() OVER () AS rid, * FROM ({SILVER_ARTICLE_DETAIL_SQL}) a"


def vector_list(prefix: str, dim: int = SUPPLIED_DIM) -> str:
    return "[" + ", ".join(f"{prefix}{i}" for i in range(dim)) + "]"


def scores_sql(dim: int = SUPPLIED_DIM) -> str:
    """``(rid, id, text, position, topic, score)`` for every article row and label."""
    dot = " + ".join(f"d.m{i} * l.m{i}" for i in range(dim))
    dn = "sqrt(" + " + ".join(f"d.m{i} * d.m{i}" for i in range(dim)) + ")"
    ln = "sqrt(" + " + ".join(f"l.m{i} * l.m{i}" for i in range(dim)) + ")"
    return f"""
WITH d AS MATERIALIZED ({embedded_sql(articles_with_rid_sql(), 'rid', 'text', dim)}),
l AS MATERIALIZED ({embedded_sql('SELECT position, topic FROM topic_labels', 'position', 'topic', dim)})
SELECT d.rid, d.id, d.text, l.position, l.topic,
       CASE WHEN {dn} = 0 OR {ln} = 0 THEN 0.0 ELSE ({dot}) / ({dn} * {ln}) END AS score
FROM d, l
"""


def article_topics_sql(dim: int = SUPPLIED_DIM) -> str:
    """``(rid, id, text, topic)``: the best label per article row."""
    return f"""
SELECT rid, id, text, topic FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, position) AS r FROM ({scores_sql(dim)}) s
) x WHERE r = 1
"""


def length_stats_sql(classified: str) -> str:
    """Per topic statistics over rows ``(topic, text)``."""
    return f"""
SELECT topic, count(*) AS article_count,
       CAST((200 * sum(length(text)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_length,
       CAST(min(length(text)) AS INTEGER) AS min_length, CAST(max(length(text)) AS INTEGER) AS max_length
FROM ({classified}) c GROUP BY topic
"""

# The default topic labels in their tie-break order, as in the
# ``topic_labels`` table; used to spell out matrix columns in SQL.
DEFAULT_TOPICS = ["sports", "history", "science", "technology", "art", "geography", "literature",
                  "music", "philosophy", "politics", "biology", "physics", "mathematics", "economics",
                  "psychology", "engineering", "medicine", "astronomy", "education", "architecture"]
