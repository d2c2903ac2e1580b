"""Word statistics over text lines.

Lines are split at single spaces only (see :func:`quarry.functions.text.split_on_space`); words are the
non-empty tokens, compared exactly. Counting is a grouped aggregation, so each executor combines its
own occurrences before the shuffle and a frequent word costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry.functions.text import SPECIAL_SYMBOLS, is_special_token, split_on_space, word_digest
from quarry.operators.joins import bounded_broadcast


def tokenize(lines: DataFrame, line_col: str = "line", keep: Iterable[str] = (), with_position: bool = False,
             token_col: str = "token") -> DataFrame:
    """One row per token of every line, empty tokens included.

    ``keep`` names columns of the line to carry along; ``with_position`` adds ``pos``, the 0-based
    position of the token in its line.
    """
    keep = list(keep)
    if with_position:
        return lines.select(*keep, F.posexplode(split_on_space(line_col)).alias("pos", token_col))
    return lines.select(*keep, F.explode(split_on_space(line_col)).alias(token_col))


def words(lines: DataFrame, line_col: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """The non-empty tokens of every line as column ``word``."""
    return tokenize(lines, line_col, keep, token_col="word").where(F.col("word") != "")


def token_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, cnt`` for every distinct token, the empty token included."""
    return (tokenize(lines, line_col, token_col="word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, cnt`` for every distinct word."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_k(counts: DataFrame, k: int, key: str, value: str = "cnt") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, ordered that way.

    A sort followed by a limit is planned as a per-task top-k whose partial results are merged, so
    the full vocabulary is never sorted.
    """
    return counts.orderBy(F.desc(value), F.asc(key)).limit(k)


def top_words(lines: DataFrame, k: int = 5, line_col: str = "line") -> DataFrame:
    """``cnt, word`` for the ``k`` most frequent words."""
    return top_k(word_counts(lines, line_col), k, "word").select("cnt", "word")


def hashed_counts(counts: DataFrame) -> DataFrame:
    """``cnt, hash`` for word counts, hashing each distinct word once after the counting."""
    return counts.select("cnt", word_digest("word").alias("hash"))


def top_hashed_words(lines: DataFrame, k: int = 5, line_col: str = "line") -> DataFrame:
    """``cnt, hash`` for the ``k`` most frequent words, ties by digest."""
    return top_k(hashed_counts(word_counts(lines, line_col)), k, "hash").select("cnt", "hash")


def drop_special_words(df: DataFrame, symbols: Iterable[str] = SPECIAL_SYMBOLS, sep: str = "-",
                       word_col: str = "word") -> DataFrame:
    """Rows whose word has no ``sep``-separated part equal to a symbol."""
    return df.where(~is_special_token(word_col, tuple(symbols), sep))


def top_clean_hashed_words(lines: DataFrame, k: int = 5, symbols: Iterable[str] = SPECIAL_SYMBOLS,
                           sep: str = "-", line_col: str = "line") -> DataFrame:
    """As :func:`top_hashed_words` after dropping words made of special symbols.

    The word test runs on the distinct words after counting, not on every occurrence.
    """
    clean = drop_special_words(word_counts(lines, line_col), symbols, sep)
    return top_k(hashed_counts(clean), k, "hash").select("cnt", "hash")


def top_words_with_empty_count(lines: DataFrame, k: int = 5, line_col: str = "line") -> DataFrame:
    """``cnt, word, empty_tokens``: the top words and the number of empty tokens dropped.

    One aggregation counts every token, the empty one included, and both results read that same
    aggregation: the empty-token count is a conditional sum over it (a scalar subquery), and the top-k
    ranks the empty token last and drops it after the limit. Neither branch filters below the
    aggregation, so the two share one scan and one shuffle (the subquery reuses the exchange).
    """
    counts = token_counts(lines, line_col)
    is_empty = F.col("word") == ""
    empty = counts.select(F.coalesce(F.sum(F.when(is_empty, F.col("cnt"))), F.lit(0)).cast("bigint"))
    top = counts.orderBy(is_empty.asc(), F.desc("cnt"), F.asc("word")).limit(k).where(~is_empty)
    return top.select("cnt", "word", empty.scalar().alias("empty_tokens"))


def keyword_counts(lines: DataFrame, keywords: DataFrame, word_col: str = "word", line_col: str = "line",
                   max_keywords: int = 100_000) -> DataFrame:
    """``word, cnt`` for each keyword occurring at least once as a whole token.

    The distinct keywords are broadcast (their number is checked first) and matched in the scan
    stage, so only occurrences of keywords reach the shuffle.
    """
    kw = keywords.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    hits = words(lines, line_col).join(bounded_broadcast(kw, max_keywords), "word", "left_semi")
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def keyword_counts_by_list(lines: DataFrame, keywords: DataFrame, word_col: str = "word", line_col: str = "line",
                           max_keywords: int = 1_000_000) -> DataFrame:
    """As :func:`keyword_counts`, with all keywords in one value that every task looks words up in.

    The value is a hash table: an array of about as many buckets as there are keywords. A word is compared with
    the few keywords of its own bucket, so a long list takes hardly more time than a short one. Beyond
    ``max_keywords`` the list would be too large to send to every task, and the keywords are joined instead.
    """
    listed = keywords.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    size = listed.limit(max_keywords + 1).count()
    if size > max_keywords:
        return keyword_counts(lines, keywords, word_col, line_col)

    def bucket(word: str) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(max(size, 1)))

    filled = listed.groupBy(bucket("word").alias("id")).agg(F.collect_list("word").alias("held"))
    buckets = listed.sparkSession.range(max(size, 1)).join(filled, "id", "left").agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("held", F.array().cast("array<string>")).alias("held")))).alias("all"))
    table = buckets.select(F.transform("all", lambda b: b["held"])).scalar()
    hits = words(lines, line_col).where(F.array_contains(F.get(table, bucket("word").cast("int")), F.col("word")))
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_frequency_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``value`` = ``(cnt,word)`` for the whole vocabulary, most frequent first.

    The global sort range-partitions the counts, so the written part files are in order too.
    """
    return (word_counts(lines, line_col)
            .orderBy(F.desc("cnt"), F.asc("word"))
            .select(F.format_string("(%d,%s)", F.col("cnt"), F.col("word")).alias("value")))


def parse_frequency_lines(text: DataFrame, value_col: str = "value") -> DataFrame:
    """``cnt, word`` parsed back from ``(cnt,word)`` lines; lines of another shape are skipped.

    The word may hold any character the text reader keeps inside a line (U+0085 and U+2028 included).
    """
    pattern = r"(?s)^\((\d+),(.*)\)$"
    parsed = text.select(
        F.regexp_extract(value_col, pattern, 1).alias("cnt_text"),
        F.regexp_extract(value_col, pattern, 2).alias("word"),
        F.col(value_col).rlike(pattern).alias("ok"))
    return parsed.where("ok").select(F.col("cnt_text").cast("bigint").alias("cnt"), "word")


def count_rejected(df: DataFrame, keep: Column, name: str = "rejected") -> tuple[DataFrame, Observation]:
    """``df`` filtered by ``keep``, and an observation that counts the rows the filter drops.

    The count is taken in the same pass as the filter and is available from the observation once an
    action over the returned frame has run. Put an aggregation between this and a global sort: a sort
    samples its input in an extra job, which would count twice.
    """
    observation = Observation(name)
    observed = df.observe(observation, F.count_if(~keep).alias("rejected"))
    return observed.where(keep), observation


def word_reports(lines: DataFrame, keywords: DataFrame, k: int = 5, line_col: str = "line") -> dict[str, DataFrame]:
    """Top words, top hashed words and keyword counts computed from one cached set of word counts.

    The counts are persisted (memory, spilling to disk) so the three reports scan and shuffle once;
    call ``unpersist()`` on ``reports["counts"]`` when done. Lost cached blocks are recomputed.
    """
    counts = word_counts(lines, line_col).persist(StorageLevel.MEMORY_AND_DISK)
    kw = keywords.select(F.col("word")).where(F.col("word").isNotNull()).distinct()
    return {
        "counts": counts,
        "top_words": top_k(counts, k, "word").select("cnt", "word"),
        "top_hashed_words": top_k(hashed_counts(counts), k, "hash").select("cnt", "hash"),
        "keyword_counts": counts.join(bounded_broadcast(kw), "word", "left_semi").select("word", "cnt"),
    }


def word_files(lines: DataFrame) -> DataFrame:
    """``word, files``: the sorted paths of all files that hold the word."""
    return (words(lines, keep=("path",)).distinct()
            .groupBy("word").agg(F.array_sort(F.collect_list("path")).alias("files")))


def keyword_lines(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """``path, line_no, line, keywords``: each line that holds listed words, with those words sorted.

    Only words and line numbers go through the match; the lines themselves are joined to its result.
    """
    listed = keywords.select("word").distinct()
    found = (words(lines, keep=("path", "line_no")).join(bounded_broadcast(listed), "word", "left_semi")
             .groupBy("path", "line_no").agg(F.array_sort(F.collect_set("word")).alias("keywords")))
    return lines.join(found, ["path", "line_no"]).select("path", "line_no", "line", "keywords")


def file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """``path, rank, word, score``: the ``k`` words that set each file apart from the others.

    A word scores its count in the file times the logarithm of how rare it is among all files; ties go to the
    smaller word. Occurrences are counted per file first, so the match with the number of files that hold a
    word sees one row per file and word.
    """
    in_file = words(lines, keep=("path",)).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = in_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.agg(F.count_distinct("path")).scalar()
    score = F.round(F.col("n") * F.ln((all_files + 1) / (F.col("files") + 1)), 6)
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("score"), "word"))
    return (in_file.join(spread, "word").select("path", "word", score.alias("score")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("path", "rank", "word", "score"))
