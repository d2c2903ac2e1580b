"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of its neighbours, and the labels of
adjacent lines influence each other. The mean probability of a document's lines being good, weighted by their
length, is then turned into the probability that the whole document is labelled good. Training takes document labels: all lines of a document carry its label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import SYMBOLS, WHITE_SPACE, WORD, free_name, map_texts
from quarry.plans import read

# Documents whose labels a model is fitted on at most: those with the lowest hash of their id.
TRAINING_DOCUMENTS = 2000
TRAINING_STEPS = 150
GOOD_SCORE = 0.3
FOLDS = 5

OWN_FEATURES = 8


def line_features(line: str) -> tuple[float, ...]:
    """What one line looks like, each feature between about 0 and 1."""
    words = WORD.findall(line)
    n, size = len(words), len(line)
    return (1.0, min(1.0, sum(map(line.count, SYMBOLS)) / n), sum(map(str.isupper, words)) / n,
            sum(map(str.__eq__, words, words[1:])) / n, min(1.0, line.count("!") / n),
            sum(map(line.count, "0123456789")) / size, min(1.0, size / n / 20), min(1.0, n / 50))


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line with a word, its neighbours' beside its own, and the lines' lengths."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    own = np.array([line_features(line) for line in lines], dtype=np.float32).reshape(-1, OWN_FEATURES)
    around = np.zeros((len(lines) + 2, OWN_FEATURES), dtype=np.float32)
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), np.array([len(line) for line in lines], dtype=np.float64)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(x - most).sum(axis=axis))


def chain_marginals(emission: np.ndarray, lines: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every line, and the expected number of each transition.

    ``emission`` holds the lines of all documents one after another, ``lines`` the number in each (at least
    one). The documents advance together, one line at a time, the longest first.
    """
    first = np.concatenate([[0], np.cumsum(lines)[:-1]])
    order = np.argsort(-lines, kind="stable")
    first, lines = first[order], lines[order]
    running = [int(np.searchsorted(-lines, -t, side="left")) for t in range(lines[0])]
    forward, backward = emission.copy(), np.zeros_like(emission)
    for t in range(1, lines[0]):
        at = first[:running[t]] + t
        forward[at] += log_sum(forward[at - 1][:, :, None] + transition, 1)
    for t in range(lines[0] - 1, 0, -1):
        at = first[:running[t]] + t
        backward[at - 1] = log_sum(transition + (emission[at] + backward[at])[:, None, :], 2)
    starts = np.zeros(len(emission), dtype=bool)
    starts[first] = True
    heads = np.flatnonzero(starts)
    total = log_sum(forward[heads] + backward[heads], 1)[np.cumsum(starts) - 1]
    inner = np.flatnonzero(~starts)
    pairs = np.exp(forward[inner - 1][:, :, None] + transition + (emission[inner] + backward[inner])[:, None, :]
                   - total[inner][:, None, None])
    return np.exp(forward + backward - total[:, None]), pairs.sum(axis=0)


def good_shares(features: list[np.ndarray], sizes: list[np.ndarray], emission: np.ndarray,
                transition: np.ndarray) -> np.ndarray:
    """The length-weighted mean probability of a good line in each document (at least one line each)."""
    lines = np.array([len(size) for size in sizes])
    good = chain_marginals(np.vstack(features) @ emission, lines, transition)[0][:, 1]
    size, starts = np.concatenate(sizes), np.concatenate([[0], np.cumsum(lines)[:-1]])
    return np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)


@dataclass(frozen=True)
class LineModel:
    """Fitted weights.

    ``slope`` and ``offset`` turn a document's share of good lines into the log odds of a good label;
    ``prior``, the share of good documents, is the score of a text without lines.
    """

    emission: np.ndarray
    transition: np.ndarray
    slope: float
    offset: float
    prior: float

    def scores(self, texts: list[str]) -> list[float]:
        """The quality of each text, between 0 and 1."""
        made = [document_features(t) for t in texts]
        scores = np.full(len(texts), self.prior)
        full = [i for i, (_, size) in enumerate(made) if len(size)]
        if full:
            shares = good_shares([made[i][0] for i in full], [made[i][1] for i in full], self.emission, self.transition)
            scores[full] = 1 / (1 + np.exp(-(self.slope * shares + self.offset)))
        return scores.tolist()


def fit_odds(shares: np.ndarray, labels: np.ndarray, penalty: float = 1e-5) -> tuple[float, float]:
    """Slope and offset of a logistic regression of the labels on one feature, by Newton's method."""
    x, w = np.column_stack([shares, np.ones(len(shares))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        curvature = (x.T * (p * (1 - p))) @ x / len(x) + penalty * np.eye(2)
        w += np.clip(np.linalg.solve(curvature, x.T @ (labels - p) / len(x) - penalty * w), -5, 5)
    return float(w[0]), float(w[1])


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int], steps: int = TRAINING_STEPS,
        penalty: float = 1e-5) -> LineModel:
    """The model that makes the labels likeliest, by gradient ascent with adaptive steps.

    ``documents`` holds features and lengths of each document's lines. Without any line every text scores
    the same.
    """
    prior = (sum(labels) + 1) / (len(labels) + 2)
    used = [(x, size, y) for (x, size), y in zip(documents, labels) if len(size)]
    width = 3 * OWN_FEATURES
    weights = np.zeros((width + 2, 2))
    if not used:
        return LineModel(weights[:width], weights[width:], 0.0, float(np.log(prior / (1 - prior))), prior)
    x, lines = np.vstack([x for x, _, _ in used]).astype(float), np.array([len(size) for _, size, _ in used])
    label = np.array([y for _, _, y in used])
    known = np.eye(2)[np.repeat(label, lines)]
    # Neighbouring lines of one document always share its label.
    stays = np.diag([(lines[label == k] - 1).sum() for k in (0, 1)])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        probable, moves = chain_marginals(x @ weights[:width], lines, weights[width:])
        gradient = np.vstack([x.T @ (known - probable), stays - moves]) / len(x) - penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    emission, transition = weights[:width], weights[width:]
    shares = good_shares([x for x, _, _ in used], [size for _, size, _ in used], emission, transition)
    return LineModel(emission, transition, *fit_odds(shares, label, penalty), prior)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one fifth of them, by the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """A model fitted on at most ``documents`` labelled texts outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without either are left out. Only the
    sample's line features reach Spark's driver.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition(8, "doc_id")

    def features(batch: list[str | None]) -> list[tuple]:
        made = [document_features(t or "") for t in batch]
        return [(x.ravel().tolist(), size.tolist()) for x, size in made]

    rows = map_texts(texts, "features array<float>, sizes array<double>", lambda: features, ("doc_id", "label")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["features"]))
    return fit([(np.array(r["features"], dtype=np.float32).reshape(-1, 3 * OWN_FEATURES), np.array(r["sizes"]))
                for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, model: LineModel, keep: tuple[str, ...] = ("doc_id",), score: str = "score") -> DataFrame:
    """The ``keep`` columns of every document and its quality ``score`` from 0 to 1.

    A text without words (null or empty too) scores the share of good documents in training. Repeated
    rows and null ids are scored like any other row; an empty table gives an empty result; extra columns
    are ignored.
    """
    return map_texts(docs, f"`{score}` double",
                     lambda: lambda texts: [(s,) for s in model.scores([t or "" for t in texts])], keep)


def keep_good(docs: DataFrame, model: LineModel, least: float = GOOD_SCORE) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``least``, with all their columns."""
    score = free_name(docs, "score")
    return score_quality(docs, model, tuple(docs.columns), score).where(F.col(score) >= least).drop(score)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality by a model fitted on the labelled documents outside the held-out fold."""
    docs = read(spark, root, "documents")
    model = fit_quality_model(docs, read(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
