"""Rule-based document quality: a ledger of failed rules, judged by versioned policies.

Every text is measured once. Each rule compares those measurements with its limit and owns one bit of
``failed_bits``. A policy is a set of rules under a version name, so judging by another policy, or asking
what each rule contributes, is bit arithmetic over the small ledger and never reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import SYMBOLS, WHITE_SPACE, WORD, map_texts
from quarry.plans import read

MEASUREMENTS = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
                "n_repeat_words long, n_capitals long")

# Each rule's name and the condition under which a text fails it, in the order of their bits. New rules go
# at the end, so that stored ledgers keep their meaning.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_dup_lines >= 5 and 2 * n_dup_lines > n_lines"),
    ("capitals", "10 * n_capitals > 4 * n_words"),
    ("word_length", "word_chars > 15 * n_words or word_chars < 2 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
PROSE = Policy("prose-1", tuple(name for name, _ in RULES))


def repeated_window_words(words: list[str]) -> int:
    """How many words lie in a window of three words that occurs at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The values of :data:`MEASUREMENTS` for one text."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_window_words(words), sum(map(str.isupper, words)))


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed_bits``, a bit for each rule it fails.

    A null or empty text has no words and fails the rules that no words can meet. Repeated rows and null
    ids are measured like any other row; an empty table gives an empty ledger. Extra columns are ignored.
    """
    measured = map_texts(docs, MEASUREMENTS, lambda: lambda texts: [measure(t or "") for t in texts], (doc_id,), text)
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, failed) in enumerate(RULES)]
    failed_bits = bits[0]
    for bit in bits[1:]:
        failed_bits = failed_bits.bitwiseOR(bit)
    return measured.withColumn("failed_bits", failed_bits.cast("long"))


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """``ledger`` with ``kept``: whether the document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, PROSE)) -> DataFrame:
    """What each rule contributes to each policy.

    One row per policy and rule: ``rejected``, the documents that fail the rule, and ``only_by_rule``,
    those that the policy would keep without it. The ledger is first counted by its distinct bit
    patterns (at most two to the number of rules), so only those are shuffled.
    """
    patterns = ledger.groupBy("failed_bits").agg(F.count("*").alias("docs"))
    cases = F.array(*[F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
                               F.lit(p.mask).cast("long").alias("mask"),
                               F.lit(Policy("", (rule,)).mask).cast("long").alias("bit"))
                      for p in policies for rule in p.rules])
    within = F.col("failed_bits").bitwiseAND(F.col("case.mask"))
    return (patterns.withColumn("case", F.explode(cases))
            .groupBy("case.version", "case.rule")
            .agg(F.sum(F.when(within.bitwiseAND(F.col("case.bit")) != 0, F.col("docs")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(within == F.col("case.bit"), F.col("docs")).otherwise(0)).alias("only_by_rule")))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements and whether the current policy keeps it."""
    ledger = apply_policy(rule_ledger(read(spark, root, "documents")), PROSE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed_bits").bitwiseAND(F.lit(BASE.mask)) != 0).alias("base_failed"), "kept", "failed_bits")
