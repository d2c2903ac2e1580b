"""Word statistics over ``article_lines`` (``path, line_no, line``) and ``watch_words``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.random import uniform_int
from quarry.operators import partitions, text
from quarry.operators.keyed import max_of_partial_sums
from quarry.plans import read
from quarry.session import checkpoint_root, scratch_path

_TOKENS = "WITH t AS (SELECT unnest(string_split(line, ' ')) AS word FROM article_lines)"

TOP_WORDS_SQL = _TOKENS + """
SELECT CAST(count(*) AS BIGINT) AS cnt, word FROM t WHERE word <> '' GROUP BY word ORDER BY cnt DESC, word LIMIT 5
"""

TOP_HASHED_WORDS_SQL = _TOKENS + """
SELECT CAST(count(*) AS BIGINT) AS cnt, md5(word) AS hash FROM t WHERE word <> ''
GROUP BY word ORDER BY cnt DESC, hash LIMIT 5
"""

TOP_CLEAN_HASHED_WORDS_SQL = _TOKENS + """
SELECT CAST(count(*) AS BIGINT) AS cnt, md5(word) AS hash FROM t
WHERE word <> '' AND NOT list_has_any(string_split(word, '-'), ['&', '|', '#', '^', '@'])
GROUP BY word ORDER BY cnt DESC, hash LIMIT 5
"""

KEYWORD_COUNTS_SQL = _TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM t WHERE word IN (SELECT word FROM watch_words) GROUP BY word
"""

CACHED_TOKEN_REPORTS_SQL = f"""
SELECT 'top_words' AS report, word AS item, cnt FROM ({TOP_WORDS_SQL})
UNION ALL SELECT 'top_hashed_words', hash, cnt FROM ({TOP_HASHED_WORDS_SQL})
UNION ALL SELECT 'keyword_counts', word, cnt FROM ({KEYWORD_COUNTS_SQL})
"""

WORD_FILES_SQL = """
WITH t AS (SELECT path, unnest(string_split(line, ' ')) AS word FROM article_lines)
SELECT word, list(DISTINCT path ORDER BY path) AS files FROM t WHERE word <> '' GROUP BY word
"""

KEYWORD_LINES_SQL = """
WITH t AS (SELECT path, line_no, unnest(string_split(line, ' ')) AS word FROM article_lines),
k AS (SELECT path, line_no, list(DISTINCT word ORDER BY word) AS keywords FROM t
      WHERE word <> '' AND word IN (SELECT word FROM watch_words) GROUP BY path, line_no)
SELECT path, line_no, line, keywords FROM article_lines JOIN k USING (path, line_no)
"""

FILE_KEYWORDS_SQL = """
WITH t AS (SELECT path, unnest(string_split(line, ' ')) AS word FROM article_lines),
c AS (SELECT path, word, count(*) AS n FROM t WHERE word <> '' GROUP BY path, word),
d AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT path, word, round(n * ln(((SELECT count(DISTINCT path) FROM article_lines) + 1) / (files + 1)), 6) AS score
      FROM c JOIN d USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM s QUALIFY rank <= 5
"""

TOP_WORDS_WITH_EMPTY_COUNT_SQL = _TOKENS + """,
c AS (SELECT word, count(*) AS cnt FROM t GROUP BY word)
SELECT CAST(cnt AS BIGINT) AS cnt, word,
       (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM c WHERE word = '') AS empty_tokens
FROM c WHERE word <> '' ORDER BY cnt DESC, word LIMIT 5
"""

TOKENIZE_LINES_SQL = """
WITH s AS (SELECT path, line_no, string_split(line, ' ') AS parts FROM article_lines)
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS token
FROM s, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
"""

WORD_MAX_PARTIAL_COUNT_SQL = """
WITH t AS (SELECT path, unnest(string_split(line, ' ')) AS word FROM article_lines),
p AS (SELECT word, path, count(*) AS n FROM t WHERE word <> '' GROUP BY word, path)
SELECT word, CAST(max(n) AS BIGINT) AS max_count FROM p GROUP BY word
"""

EXPORT_WORD_FREQUENCIES_SQL = _TOKENS + """
SELECT CAST(count(*) AS BIGINT) AS cnt, word FROM t
WHERE word <> '' AND NOT contains(word, chr(13)) GROUP BY word
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "article_lines")


def top_words(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words."""
    return text.top_words(_lines(spark, root).select("line"), k)


def top_hashed_words(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words, reported by MD5 digest."""
    return text.top_hashed_words(_lines(spark, root).select("line"), k)


def top_clean_hashed_words(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent hashed words once words made of special symbols are dropped."""
    return text.top_clean_hashed_words(_lines(spark, root).select("line"), k)


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each listed keyword as a whole token."""
    return text.keyword_counts(_lines(spark, root).select("line"), read(spark, root, "watch_words"))


def keyword_counts_by_list(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`keyword_counts`, looking each token up in a hash table of all keywords."""
    return text.keyword_counts_by_list(_lines(spark, root).select("line"), read(spark, root, "watch_words"))


def top_words_with_empty_count(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words and the number of empty tokens."""
    return text.top_words_with_empty_count(_lines(spark, root).select("line"), k)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every line with its file, line number and position."""
    return text.tokenize(_lines(spark, root), keep=("path", "line_no"), with_position=True)


def word_max_partial_count(spark: SparkSession, root: str) -> DataFrame:
    """For each word, its largest count within one file."""
    occurrences = text.words(_lines(spark, root), keep=("path",))
    return max_of_partial_sums(occurrences, "word", None, "path", out="max_count")


def word_max_random_score(spark: SparkSession, root: str, lo: int = 0, hi: int = 100, seed: int = 42) -> DataFrame:
    """A seeded score in ``[lo, hi)`` per word occurrence, keeping each word's maximum."""
    occ = text.tokenize(_lines(spark, root), keep=("path", "line_no"), with_position=True, token_col="word")
    scored = occ.where(F.col("word") != "").select(
        "word", uniform_int(seed, lo, hi, "path", "line_no", "pos").alias("score"))
    return scored.groupBy("word").agg(F.max("score").alias("max_score"))


def hash_words_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct word with its MD5 and the index of the partition that computed it."""
    distinct_words = text.words(_lines(spark, root)).select("word").distinct()
    return partitions.hash_words_per_partition(distinct_words)


def export_word_frequencies(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write ``(cnt,word)`` lines for the whole vocabulary, most frequent first, then read them back.

    The write fails if ``path`` exists.
    """
    path = path or scratch_path(spark, "word-frequencies")
    text.word_frequency_lines(_lines(spark, root)).write.mode("errorifexists").text(path)
    return text.parse_frequency_lines(spark.read.text(path))


def deliver_tokens_to_sink(spark: SparkSession, root: str,
                           connect: Callable[[], partitions.Client] = partitions.LogClient) -> DataFrame:
    """Send every token to an outside system (by default the executors' logs) and count what each partition sent."""
    tokens = text.tokenize(_lines(spark, root), keep=("path", "line_no"), with_position=True)
    return partitions.deliver(tokens, connect)


def cached_token_reports(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top words, top hashed words and keyword counts in one table, from one tokenization of the lines."""
    checkpoint_root(spark)
    reports = text.word_reports(_lines(spark, root), read(spark, root, "watch_words"), k)
    counts = reports.pop("counts")
    items = {"top_words": "word", "top_hashed_words": "hash", "keyword_counts": "word"}
    rows = [reports[name].select(F.lit(name).alias("report"), F.col(item).alias("item"), "cnt")
            for name, item in items.items()]
    try:
        return rows[0].unionByName(rows[1]).unionByName(rows[2]).checkpoint()
    finally:
        counts.unpersist()


def word_files(spark: SparkSession, root: str) -> DataFrame:
    """For each word, the files that hold it."""
    return text.word_files(_lines(spark, root))


def keyword_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that mentions a listed keyword, with the keywords found in it."""
    return text.keyword_lines(_lines(spark, root), read(spark, root, "watch_words"))


def file_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` words that characterize each file: frequent in it and rare in the other files."""
    return text.file_keywords(_lines(spark, root), k)
