"""Exact token counts of whole texts, however long, by a public tokenizer file.

Texts up to one chunk long are encoded at once. A longer text is encoded in overlapping chunks with token
offsets. Cutting a chunk out of a text can change the tokens near the cut, so two neighbouring chunks are
spliced where both have a token start right after white space: the tokenizer never looks across white
space, so from there on both must agree. If the overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import WHITE_SPACE, WORD, map_texts
from quarry.plans import read

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Words whose encodings a task remembers; beyond that it starts afresh. About 100 bytes each.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_LINE = 64
TEXTS_AT_ONCE = 1000
MODEL_LIMIT = 2048


class WordTokenizer:
    """A tokenizer that drops white space and encodes every word alike wherever it stands.

    Text repeats its words, so each word is encoded once and its token offsets are remembered. A file
    whose tokens depend on white space (byte-level tokenizers that keep it, say) is refused.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.starts: dict[str, tuple[int, ...]] = {}
        if self._encode(["It's 1\t\n two, \x0b3 "])[0] != self.offsets("It's 1\t\n two, \x0b3 "):
            raise ValueError(f"{path}: its tokens depend on white space")

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [[start for start, _ in e.offsets] for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Encode the words not remembered yet, many to a line, and hand each its tokens."""
        new = [word for word in words if word not in self.starts]
        if len(self.starts) + len(new) > REMEMBERED_WORDS:
            self.starts.clear()
            new = list(words)
        lines = [new[i:i + WORDS_PER_LINE] for i in range(0, len(new), WORDS_PER_LINE)]
        for line, starts in zip(lines, self._encode([" ".join(line) for line in lines])):
            at = begin = 0
            for word in line:
                end = bisect_left(starts, begin + len(word), at)
                self.starts[word] = tuple(s - begin for s in starts[at:end])
                at, begin = end, begin + len(word) + 1

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        words = [WORD.findall(text) for text in texts]
        self.learn(set(chain.from_iterable(words)))
        return [sum(map(len, map(self.starts.__getitem__, own))) for own in words]

    def offsets(self, text: str) -> list[int]:
        """The character at which each token of a text starts."""
        words = list(WORD.finditer(text))
        self.learn({m.group() for m in words})
        return [m.start() + s for m in words for s in self.starts[m.group()]]


def count_in_chunks(text: str, offsets, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The tokens of a long text, from ``offsets(piece)`` of overlapping pieces.

    ``chunk`` and ``overlap`` set how much is encoded at once, not the result.
    """
    total, begin, splice = 0, 0, 0
    end = min(len(text), begin + chunk)
    tokens = offsets(text[begin:end])
    while end < len(text):
        width = min(overlap, end - begin)
        while True:
            next_begin = end - width
            next_end = min(len(text), max(end, next_begin + chunk) + width)
            following = offsets(text[next_begin:next_end])
            shared = common_boundary(text, tokens, begin, following, next_begin, max(splice, next_begin + 1))
            if shared is not None or width == end - begin:
                break
            width = min(2 * width, end - begin)
        if shared is None:  # one word fills the chunk: encode it again with more text
            end = min(len(text), 2 * end - begin)
            tokens = offsets(text[begin:end])
            continue
        total += bisect_left(tokens, shared - begin) - bisect_left(tokens, splice - begin)
        begin, end, tokens, splice = next_begin, next_end, following, shared
    return total + len(tokens) - bisect_left(tokens, splice - begin)


def common_boundary(text: str, left: list[int], left_at: int, right: list[int], right_at: int, least: int) -> int | None:
    """The first place from ``least`` on where both pieces start a token right after white space."""
    starts = {t + right_at for t in right}
    return next((p for t in left[bisect_left(left, least - left_at):]
                 if (p := t + left_at) in starts and text[p - 1] in WHITE_SPACE), None)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return WordTokenizer(path)


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every whole text.

    ``tokenizer`` is a tokenizer file that every executor has at that path; environment variables in it
    are resolved there. No begin, end or other special tokens are added; special strings inside a text
    count as the library reads them. A null or empty text has no tokens. Repeated rows and null ids are
    counted like any other row; an empty table gives an empty result. Extra columns are ignored.
    """
    def make():
        encoder = load_tokenizer(os.path.expandvars(tokenizer))

        def count(texts: list[str | None]) -> list[tuple]:
            texts, counts = [t or "" for t in texts], []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                some = texts[i:i + TEXTS_AT_ONCE]
                short = iter(encoder.count([t for t in some if len(t) <= CHUNK_CHARS]))
                counts += [(next(short) if len(t) <= CHUNK_CHARS else count_in_chunks(t, encoder.offsets),) for t in some]
            return counts
        return count

    return map_texts(docs, "n_tokens long", make, (doc_id,), text)


def document_tokens(spark: SparkSession, root: str, tokenizer: str = "$TOKENIZER_DIR/word_bpe_49k.json") -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a model's context of 2,048 tokens."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    sized = docs.withColumn("doc", F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    return count_tokens(sized, tokenizer, doc_id="doc").select(
        "doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > MODEL_LIMIT).alias("over_limit"))
