"""Article dumps: JSON-lines parsing into bronze rows, with malformed lines
set aside rather than lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.parquet import write_parquet

_CORRUPT = "_corrupt_record"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields read from each article object, as text: a JSON number keeps its
# digits and a JSON string its decoded value.
ARTICLE_JSON_FIELDS = "id string, title string, text string, url string, rev_id string, rev_ts string"

BRONZE_ARTICLE_COLUMNS = ["id", "title", "text", "url", "rev_id", "rev_ts",
                          "source_file", "line_no"]


def read_article_dumps(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of JSON-lines dump files: ``source_file`` is the
    name of the file, ``line_no`` tells its lines apart without counting them
    and ``line`` is the text as it stands."""
    # Spark gives file names as they stand in a URL.
    return (spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path)
            .select(F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
                    F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))


def parse_article_lines(lines: DataFrame) -> DataFrame:
    """Parse raw dump lines ``(source_file, line_no, line, ...)``.

    Adds ``is_object`` (the line is one valid JSON object) next to the parsed
    fields. A line that is not an object never changes any other row.
    """
    # The parser stops after a first value and ignores what follows. Inside an
    # array and inside an object, only a line that is one whole value fits both.
    field = F.from_json(F.concat(F.lit('{"v":'), "line", F.lit("}")),
                        f"v struct<{ARTICLE_JSON_FIELDS}>, {_CORRUPT} string",
                        {**_STRICT, "columnNameOfCorruptRecord": _CORRUPT})
    element = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<struct<id:string>>", _STRICT)
    one_object = ((F.size("_e") == 1) & F.get("_e", F.lit(0)).isNotNull()
                  & F.col("_j.v").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull())
    return (lines.withColumns({"_j": field, "_e": element})
            .select("*", F.coalesce(one_object, F.lit(False)).alias("is_object"),
                    *[F.col(f"_j.v.{c}").alias(c) for c in ("id", "title", "text", "url")],
                    F.col("_j.v.rev_id").try_cast("long").alias("rev_id"), F.col("_j.v.rev_ts").alias("rev_ts"))
            .drop("_j", "_e"))


def bronze_articles(lines: DataFrame) -> DataFrame:
    """Bronze article rows: one per line that parses as a JSON object."""
    return (parse_article_lines(lines)
            .where("is_object")
            .select(*BRONZE_ARTICLE_COLUMNS))


def malformed_article_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one valid JSON object."""
    return (parse_article_lines(lines)
            .where(~F.col("is_object"))
            .select("source_file", "line_no", "line"))


def ingest_articles(spark: SparkSession, lines: DataFrame, output_path: str,
                    malformed_path: str | None = None, n_files: int = 2,
                    mode: str = "overwrite") -> DataFrame:
    """Parse raw article lines into a bronze Parquet folder of ``n_files``
    files, recording malformed lines in ``malformed_path`` when given, and
    return the bronze folder read back."""
    write_parquet(bronze_articles(lines), output_path, mode=mode, n_files=n_files)
    if malformed_path:
        write_parquet(malformed_article_lines(lines), malformed_path, mode=mode)
    return spark.read.parquet(output_path)
