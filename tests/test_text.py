"""Tokenizing, counting and word-list semantics on small hand-made lines."""

import json
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import keyed, partitions, text
from quarry.plans import words


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_single_space_split_gives_empty_tokens(spark):
    toks = [r.token for r in text.tokenize(lines(spark, " a  b", "")).collect()]
    assert sorted(toks) == ["", "", "", "a", "b"]


def test_tabs_punctuation_and_case_stay_inside_tokens(spark):
    counts = {r.word: r.cnt for r in text.word_counts(lines(spark, "x\ty Spark spark Spark, Spark")).collect()}
    assert counts == {"x\ty": 1, "Spark": 2, "spark": 1, "Spark,": 1}


def test_positions_rebuild_the_line(spark):
    src = lines(spark, "  lead", "trail  ", "a\tb  c\r", "")
    df = src.withColumn("path", F.lit("f")).withColumn("line_no", F.monotonically_increasing_id())
    toks = text.tokenize(df, keep=("path", "line_no", "line"), with_position=True).collect()
    rebuilt = {}
    for r in sorted(toks, key=lambda r: (r.line_no, r.pos)):
        rebuilt.setdefault(r.line_no, (r.line, []))[1].append(r.token)
    for line, parts in rebuilt.values():
        assert " ".join(parts) == line


def test_top_words_breaks_ties_by_word(spark):
    got = [tuple(r) for r in text.top_words(lines(spark, "b a c b a c d"), k=2).collect()]
    assert got == [(2, "a"), (2, "b")]


def test_top_words_returns_fewer_rows_when_vocabulary_is_small(spark):
    assert text.top_words(lines(spark, "only"), k=5).count() == 1


def test_md5_of_the(spark):
    got = text.hashed_counts(text.word_counts(lines(spark, "the"))).first()
    assert got.hash == "8fc42c6ddf9966db3b09e84365034357"


def test_special_tokens_use_equality_on_parts(spark):
    vocab = ["|", "@", "a-&-b", "#-x", "C#", "a&b", "@home", "open-source", "-"]
    df = spark.createDataFrame([(w,) for w in vocab], "word string")
    kept = sorted(r.word for r in text.drop_special_words(df).collect())
    assert kept == sorted(["C#", "a&b", "@home", "open-source", "-"])


def test_empty_token_count_in_same_pass(spark):
    df = text.top_words_with_empty_count(lines(spark, "", " a  b", "\t\t"), k=5)
    rows = df.collect()
    assert {r.empty_tokens for r in rows} == {3}
    assert sorted(r.word for r in rows) == ["\t\t", "a", "b"]


def test_empty_token_count_is_zero_without_empty_tokens(spark):
    rows = text.top_words_with_empty_count(lines(spark, "a b"), k=5).collect()
    assert {r.empty_tokens for r in rows} == {0}


def test_keyword_join_and_list_agree(spark):
    src = lines(spark, "Spark is cool", "spark Spark the ", "Apache")
    kws = spark.createDataFrame([("Spark",), ("the",), ("The",), ("the ",), ("Spark",), ("absent",)], "word string")
    by_join = sorted(map(tuple, text.keyword_counts(src, kws).collect()))
    by_list = sorted(map(tuple, text.keyword_counts_by_list(src, kws).collect()))
    joined_beyond_limit = sorted(map(tuple, text.keyword_counts_by_list(src, kws, max_keywords=2).collect()))
    assert by_join == by_list == joined_beyond_limit == [("Spark", 2), ("the", 1)]
    assert text.keyword_counts_by_list(src, kws.limit(0)).count() == 0


def test_long_keyword_list_finds_every_keyword(spark):
    kws = spark.range(20_000).selectExpr("concat('k', 3 * id) AS word")
    src = spark.range(0, 60_000, 1, 8).selectExpr("concat('k', id, ' k', id, ' other') AS line")
    got = text.keyword_counts_by_list(src, kws)
    assert got.count() == 20_000 and got.where("cnt <> 2 or int(substr(word, 2)) % 3 <> 0").count() == 0


@pytest.mark.parametrize("buckets,expected", [(1, 12), (2, 6), (4, 3)])
def test_max_of_partial_counts_depends_on_buckets(spark, buckets, expected):
    df = spark.createDataFrame([("w", i % buckets) for i in range(12)], "word string, bucket int")
    got = keyed.max_of_partial_sums(df, "word", None, "bucket").first()
    assert got.max_count == expected


def test_group_values_keeps_repeats_sorted(spark):
    df = spark.createDataFrame([("a", "3"), ("a", "1"), ("a", "3"), ("b", None), ("a", None)], "k string, v string")
    got = {r.k: r.vals for r in keyed.group_values(df, "k", "v", out="vals").collect()}
    assert got == {"a": ["1", "3", "3"], "b": []}


def test_random_scores_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    a = sorted(map(tuple, words.word_max_random_score(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, words.word_max_random_score(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert all(0 <= s < 100 for _, s in a)


def test_partition_hash_matches_builtin_digest(spark):
    df = spark.createDataFrame([("the",), ("Spark",), ("héllo",), ("",)], "word string").repartition(3)
    rows = partitions.hash_words_per_partition(df).collect()
    builtin = {r.word: r.h for r in df.select("word", F.md5("word").alias("h")).collect()}
    assert {r.word: r.hash for r in rows} == builtin
    assert all(r.partition_id >= 0 for r in rows)


def test_export_writes_ordered_lines_and_refuses_existing_path(spark, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    spark.createDataFrame([("f", 1, "b a b c b a",)], "path string, line_no int, line string") \
        .write.parquet(str(root / "article_lines.parquet"))
    out = str(tmp_path / "freq")
    got = words.export_word_frequencies(spark, str(root), out)
    assert sorted(map(tuple, got.collect())) == [(1, "c"), (2, "a"), (3, "b")]
    written = [r.value for r in spark.read.text(out).collect()]
    assert written == ["(3,b)", "(2,a)", "(1,c)"]
    with pytest.raises(Exception):
        words.export_word_frequencies(spark, str(root), out)


class FileClient:
    """Stands in for an outside system: appends what it gets to a file of its own."""

    def __init__(self, folder):
        self.file = open(os.path.join(folder, uuid.uuid4().hex), "w")

    def send(self, batch):
        self.file.writelines(json.dumps(row) + "\n" for row in batch.to_pylist())

    def close(self):
        self.file.close()


def test_each_partition_delivers_its_rows_through_one_client(spark, tmp_path):
    df = text.tokenize(spark.createDataFrame([("f", 1, "a b"), ("f", 2, ""), ("g", 1, "c")],
                                             "path string, line_no int, line string"),
                       keep=("path", "line_no"), with_position=True).repartition(3)
    folder = str(tmp_path)
    receipts = partitions.deliver(df, lambda: FileClient(folder))
    assert sum(r.delivered for r in receipts.collect()) == 4
    assert receipts.count() == len(os.listdir(folder))  # reading the receipts twice sent nothing again
    got = spark.read.schema("path string, line_no int, pos int, token string").json(folder)
    assert sorted(map(tuple, got.collect())) == [("f", 1, 0, "a"), ("f", 1, 1, "b"), ("f", 2, 0, ""), ("g", 1, 0, "c")]


def test_count_rejected_counts_empty_tokens_in_one_pass(spark):
    toks = text.tokenize(lines(spark, "", " a  b", "c"), token_col="word")
    kept, obs = text.count_rejected(toks, F.col("word") != "")
    counts = kept.groupBy("word").count().orderBy("word").collect()
    assert [r.word for r in counts] == ["a", "b", "c"]
    assert obs.get["rejected"] == 3


def test_word_reports_share_one_count(spark):
    kws = spark.createDataFrame([("b",), ("zz",)], "word string")
    reports = text.word_reports(lines(spark, "a b b c", "b a"), kws, k=2)
    try:
        assert [tuple(r) for r in reports["top_words"].collect()] == [(3, "b"), (2, "a")]
        assert [tuple(r) for r in reports["keyword_counts"].collect()] == [("b", 3)]
        assert reports["top_hashed_words"].count() == 2
    finally:
        reports["counts"].unpersist()


def test_three_ways_to_count_hashed_words_agree(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    src = spark.read.parquet(os.path.join(root, "article_lines.parquet"))
    occurrences = text.words(src)
    hash_each_occurrence = occurrences.select(F.md5("word").alias("hash")).groupBy("hash").count()
    hash_after_counting = text.hashed_counts(text.word_counts(src)).withColumnRenamed("cnt", "count")
    per_partition = (partitions.hash_words_per_partition(occurrences)
                     .groupBy("hash").count())
    a, b, c = (sorted(map(tuple, df.select("hash", "count").collect()))
               for df in (hash_each_occurrence, hash_after_counting, per_partition))
    assert a == b == c


def test_file_keywords_count_files_without_words_and_break_ties_by_word(spark):
    lines = spark.createDataFrame([("a", "x x the"), ("a", "b c"), ("b", "the  the"), ("empty", "")], "path string, line string")
    got = sorted(map(tuple, text.file_keywords(lines, k=3).collect()))
    rare, common = math.log(4 / 2), math.log(4 / 3)
    assert got == [("a", 1, "x", round(2 * rare, 6)), ("a", 2, "b", round(rare, 6)), ("a", 3, "c", round(rare, 6)),
                   ("b", 1, "the", round(2 * common, 6))]
