"""From raw documents to training data: filter, deduplicate, mask, mix and encode a corpus.

Each stage takes all documents that the one before it left and returns the next ones with the same columns;
the last one adds their encoding. Stages are stored between steps in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_quality, mixing, near_duplicates, personal_data, pieces
from quarry.plans import read
from quarry.sinks.files import stored

MODEL = "$TOKENIZER_DIR/piece_bpe_32k.model"


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, matching the texts as they are now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted on the labelled ones, finds poor."""
    return line_quality.keep_good(docs, line_quality.fit_quality_model(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents from each source by weight: some once, some several times, some not at all."""
    return mixing.mix_documents(docs, whole=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's piece ids and whether they decode to its text, in place of older columns of these names."""
    return pieces.encode_pieces(docs, MODEL, keep=tuple(c for c in docs.columns if c.lower() not in ("ids", "restored")))


STAGES = [
    ("quality", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
