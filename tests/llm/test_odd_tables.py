"""Every corpus operator on tables with nulls, blank and long texts, repeated rows and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (line_quality, mixing, near_duplicates, personal_data, pieces, quality_rules, repeated_passages,
                        sharding, token_counts, vector_search)

SCHEMA = ("doc_id long, text string, source string, n_words long, score double, spans string, size int, bucket int, "
          "doc int, key int, ids int, taken int, shard int, kept boolean")
WORD_TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
PIECES = "$TOKENIZER_DIR/piece_bpe_32k.model"

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix strong potions in a dark cellar tonight"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, PROSE, "b"), (4, PROSE, "b"), (None, PROSE, None),
            (5, PROSE + " again", "b"), (6, "word " * 30_000, "a"), (7, "x" * 70_000, "c"), (8, "é日😀 ß", "c"), (9, "\x00 \x85", "")]
    return spark.createDataFrame([(*r, *[None] * 11) for r in rows], SCHEMA).repartition(3)


OPERATORS = {
    "rules": lambda d: quality_rules.apply_policy(quality_rules.rule_ledger(d), quality_rules.PROSE),
    "personal data": personal_data.find_personal_data,
    "masking": personal_data.mask_personal_data,
    "tokens": lambda d: token_counts.count_tokens(d, WORD_TOKENIZER),
    "shards": sharding.shard_documents,
    "mix": mixing.mix_sizes,
    "quality": lambda d: line_quality.score_quality(d, line_quality.fit([], [])),
    "near duplicates": near_duplicates.near_duplicate_groups,
    "repeats": repeated_passages.remove_repeats,
    "pieces": lambda d: pieces.encode_pieces(d, PIECES),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back(odd, name):
    result = OPERATORS[name](odd)
    ids = sorted((r[0] for r in result.select("doc_id").collect()), key=str)
    assert ids == sorted((r[0] for r in odd.select("doc_id").collect()), key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd, name):
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_empty_vectors(spark):
    assert vector_search.top_inner_products(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_pipeline_stages_on_odd_and_empty_documents(spark, odd, tmp_path):
    spark.createDataFrame([(4, 1), (7, 0), (None, 1), (8, None)], "doc_id long, quality int").write.parquet(
        os.path.join(str(tmp_path), "labels.parquet"))
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
            stage(spark, docs, str(tmp_path)).write.format("noop").mode("overwrite").save()
    encoded = corpus_pipeline.STAGES[-1][1](spark, odd, str(tmp_path))
    encoded.write.parquet(str(tmp_path / "encoded"))
    assert encoded.count() == odd.count() and encoded.schema["ids"].dataType.simpleString() == "array<int>"
