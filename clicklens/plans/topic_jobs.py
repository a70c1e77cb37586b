"""Topic jobs over a data folder with supplied word vectors: tokens,
vectors, scores, topics, per-topic reports and topic transitions. Each takes
``(spark, folder)``; the ``*_SQL`` constants state the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens import tables
from clicklens.operators import topics, transitions
from clicklens.operators.cleaning import clean_articles_detail
from clicklens.plans.layers import silver_article_detail, silver_clicks, spread_small_scan
from clicklens.plans.output import write_table
from clicklens.plans.sql_fragments import (SILVER_ARTICLE_DETAIL_SQL, SILVER_CLICKS_SQL, VALID_N32,
                                           valid_count_sql)
from clicklens.plans.topic_sql import (article_topics_sql, articles_with_rid_sql, embedded_sql,
                                       length_stats_sql, scores_sql, tokens_sql, vector_list)
from clicklens.sources.articles import bronze_articles


S_N32 = valid_count_sql("s.n", 32)


def supplied_model(spark: SparkSession, folder: str) -> topics.TopicModel:
    """Supplied word vectors and the topic labels of a folder."""
    return topics.TopicModel(tables.word_vectors(spark, folder), tables.topic_labels(spark, folder))


TOKENIZE_ARTICLES_SQL = f"SELECT id, {tokens_sql('text')} AS tokens FROM ({SILVER_ARTICLE_DETAIL_SQL}) a"


def tokenize_articles(spark: SparkSession, folder: str) -> DataFrame:
    return topics.tokenize_articles(silver_article_detail(spark, folder))


DOCUMENT_VECTORS_SQL = (f"SELECT id, {vector_list('m')} AS vector FROM "
                        f"({embedded_sql(articles_with_rid_sql(), 'rid', 'text')}) e")


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return supplied_model(spark, folder).document_vectors(silver_article_detail(spark, folder))


LABEL_VECTORS_SQL = (f"SELECT position, topic, {vector_list('m')} AS vector FROM "
                     f"({embedded_sql('SELECT position, topic FROM topic_labels', 'position', 'topic')}) e")


def label_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return supplied_model(spark, folder).label_table


COSINE_SCORES_SQL = f"SELECT id, position, topic, score FROM ({scores_sql()}) s"


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    return supplied_model(spark, folder).cosine_scores(silver_article_detail(spark, folder))


ARTICLE_TOPICS_SQL = f"SELECT id, topic FROM ({article_topics_sql()}) t"


def article_topics(spark: SparkSession, folder: str) -> DataFrame:
    return supplied_model(spark, folder).article_topics(silver_article_detail(spark, folder))


TOPIC_LENGTH_STATS_SQL = length_stats_sql(article_topics_sql())


def topic_length_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Article count and text length statistics per topic, written as a
    report table."""
    classified = supplied_model(spark, folder).classify(silver_article_detail(spark, folder))
    return write_table(spark, topics.length_stats(classified), "topic_length_stats", output)


_LATEST_SQL = f"""
SELECT row_number() OVER () AS rid, * FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev_id DESC NULLS LAST, source_file, line_no) AS r
    FROM ({SILVER_ARTICLE_DETAIL_SQL}) a) x WHERE r = 1) y
"""

TOPIC_LENGTH_STATS_LATEST_SQL = length_stats_sql(
    article_topics_sql().replace(articles_with_rid_sql(), _LATEST_SQL))


def topic_length_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Topic statistics over the latest revision of each article id."""
    latest = topics.latest_revisions(silver_article_detail(spark, folder))
    classified = supplied_model(spark, folder).classify(latest)
    return topics.length_stats(classified)


LABELS_OUT_OF_VOCABULARY_SQL = f"""
SELECT l.position, l.topic, EXISTS (SELECT 1 FROM word_vectors w WHERE w.word = lower(l.topic)) AS in_vectors,
       (SELECT count(*) FROM (SELECT unnest({tokens_sql('text')}) AS token FROM ({SILVER_ARTICLE_DETAIL_SQL}) a) t
        WHERE t.token = lower(l.topic)) AS corpus_count
FROM topic_labels l
"""


def labels_out_of_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return topics.labels_out_of_vocabulary(tables.topic_labels(spark, folder),
                                           tables.word_vectors(spark, folder),
                                           silver_article_detail(spark, folder))


TOP_WORDS_PER_TOPIC_SQL = f"""
SELECT topic, rank, token, count FROM (
  SELECT topic, token, count,
         CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, token) AS INTEGER) AS rank
  FROM (SELECT topic, token, count(*) AS count FROM (
          SELECT topic, unnest({tokens_sql('text')}) AS token FROM ({article_topics_sql()}) c) t
        WHERE token <> '' GROUP BY topic, token) g) r
WHERE rank <= 10
"""


def top_words_per_topic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    articles = silver_article_detail(spark, folder)
    classified = supplied_model(spark, folder).classify(articles)
    return topics.top_words_per_topic(articles, classified, k)


# ------------------------------------------------------------ transitions

CLICKS_WITH_ARTICLES_SQL = f"""
SELECT s.prev_id, s.curr_id, s.n, s.prev_title, s.curr_title, s.type, s.snapshot, a.text
FROM ({SILVER_CLICKS_SQL}) s JOIN ({SILVER_ARTICLE_DETAIL_SQL}) a ON a.id = s.curr_id
"""


def clicks_with_articles(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.clicks_with_articles(silver_clicks(spark, folder), silver_article_detail(spark, folder))


_TOPICS_CTE = f"t AS MATERIALIZED (SELECT id, topic FROM ({article_topics_sql()}) x)"

CLICKS_WITH_TOPICS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT s.prev_id, s.curr_id, p.topic AS previous_topic, c.topic AS current_topic, {S_N32} AS n
FROM ({SILVER_CLICKS_SQL}) s JOIN t c ON c.id = s.curr_id LEFT JOIN t p ON p.id = s.prev_id
"""


def clicks_with_topics(spark: SparkSession, folder: str) -> DataFrame:
    classified = supplied_model(spark, folder).classify(silver_article_detail(spark, folder))
    return transitions.clicks_with_topics(silver_clicks(spark, folder), classified)


TOPIC_TRANSITIONS_SQL = f"""
SELECT previous_topic, current_topic, CAST(sum(n) AS BIGINT) AS clicks
FROM ({CLICKS_WITH_TOPICS_SQL}) x WHERE n IS NOT NULL GROUP BY 1, 2
"""


def _classified_inputs(spark: SparkSession, folder: str):
    model = supplied_model(spark, folder)
    return model, silver_clicks(spark, folder), model.classify(silver_article_detail(spark, folder))


def topic_transitions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clicks between the topics of source and destination articles,
    written as a report table."""
    _, silver, classified = _classified_inputs(spark, folder)
    return write_table(spark, transitions.topic_transitions(silver, classified), "topic_transitions", output)


TOPIC_TRANSITIONS_IN_DEGREE_SQL = f"""
WITH {_TOPICS_CTE},
e AS MATERIALIZED (SELECT s.prev_id, s.curr_id, c.topic AS current_topic,
                          {S_N32} AS n
      FROM ({SILVER_CLICKS_SQL}) s JOIN t c ON c.id = s.curr_id)
SELECT f.current_topic AS previous_topic, e.current_topic, CAST(sum(e.n) AS BIGINT) AS clicks
FROM e LEFT JOIN e f ON f.curr_id = e.prev_id
WHERE e.n IS NOT NULL GROUP BY 1, 2
"""


def topic_transitions_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    _, silver, classified = _classified_inputs(spark, folder)
    return transitions.topic_transitions_in_degree(silver, classified)


def _matrix_sql(log: bool) -> str:
    from clicklens.plans.topic_sql import DEFAULT_TOPICS
    cells = []
    for t in DEFAULT_TOPICS:
        v = f"CAST(coalesce(sum(clicks) FILTER (WHERE current_topic = '{t}'), 0) AS DOUBLE)"
        cells.append(f"{'ln(1 + ' + v + ')' if log else v} AS {t}")
    return (f"SELECT previous_topic, {', '.join(cells)} FROM ({TOPIC_TRANSITIONS_SQL}) x "
            f"GROUP BY previous_topic")


TRANSITION_MATRIX_SQL = _matrix_sql(False)
TRANSITION_MATRIX_LOG_SQL = _matrix_sql(True)


def transition_matrix(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Source topic by destination label matrix of clicks, written as a
    report table."""
    model, silver, classified = _classified_inputs(spark, folder)
    matrix = transitions.transition_matrix(transitions.topic_transitions(silver, classified), model.topics)
    return write_table(spark, matrix, "transition_matrix", output)


def transition_matrix_log(spark: SparkSession, folder: str) -> DataFrame:
    model, silver, classified = _classified_inputs(spark, folder)
    matrix = transitions.transition_matrix(transitions.topic_transitions(silver, classified), model.topics)
    return transitions.transition_matrix_log(matrix, model.topics)


TRANSITION_PROBABILITIES_SQL = f"""
SELECT previous_topic, current_topic, clicks, clicks / sum(clicks) OVER (PARTITION BY previous_topic) AS probability
FROM ({TOPIC_TRANSITIONS_SQL}) x
WHERE previous_topic IS NOT NULL
QUALIFY sum(clicks) OVER (PARTITION BY previous_topic) > 0
"""


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    _, silver, classified = _classified_inputs(spark, folder)
    return transitions.transition_probabilities(transitions.topic_transitions(silver, classified))


TOPIC_CLICK_SHARE_PER_SNAPSHOT_SQL = f"""
WITH {_TOPICS_CTE},
g AS (SELECT s.snapshot, c.topic, CAST(sum({S_N32}) AS BIGINT) AS clicks
      FROM ({SILVER_CLICKS_SQL}) s JOIN t c ON c.id = s.curr_id
      WHERE {S_N32} IS NOT NULL GROUP BY 1, 2)
SELECT snapshot, topic, clicks,
       CASE WHEN sum(clicks) OVER (PARTITION BY snapshot) <> 0
            THEN clicks / sum(clicks) OVER (PARTITION BY snapshot) END AS share
FROM g
"""


def topic_click_share_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    _, silver, classified = _classified_inputs(spark, folder)
    return transitions.topic_click_share_per_snapshot(silver, classified)


MISSING_DESTINATION_ARTICLES_SQL = f"""
SELECT curr_id, count(*) AS edges, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks
FROM ({SILVER_CLICKS_SQL}) s
WHERE curr_id NOT IN (SELECT id FROM ({SILVER_ARTICLE_DETAIL_SQL}) a)
GROUP BY curr_id
"""


def missing_destination_articles(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.missing_destination_articles(silver_clicks(spark, folder),
                                                    silver_article_detail(spark, folder))


ORPHAN_ARTICLES_SQL = f"""
SELECT id, count(*) AS article_rows FROM ({SILVER_ARTICLE_DETAIL_SQL}) a
WHERE id NOT IN (SELECT curr_id FROM ({SILVER_CLICKS_SQL}) s)
GROUP BY id
"""


def orphan_articles(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.orphan_articles(silver_clicks(spark, folder), silver_article_detail(spark, folder))


def similar_articles(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to ``k`` most similar other articles per id (latest revisions,
    supplied word vectors), found through a clustering of the vectors."""
    from clicklens.operators.similarity import similar_articles as search
    latest = topics.latest_revisions(silver_article_detail(spark, folder))
    vectors = supplied_model(spark, folder).document_vectors(latest)
    return search(vectors, k)


def topic_changes_between_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of the current and archived dumps whose topic changed between
    their first and latest revision."""
    columns = ["source_file", "line_no", "line"]
    lines = (tables.article_lines(spark, folder).select(*columns)
             .unionByName(tables.archive_lines(spark, folder).select(*columns)))
    return topics.topic_changes(clean_articles_detail(bronze_articles(spread_small_scan(lines))),
                                supplied_model(spark, folder))
