"""Corpus operators against brute-force versions on small random and made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (line_quality, mixing, near_duplicates, personal_data, quality_rules, repeated_passages, sharding,
                        token_counts, vector_search)
from quarry.llm.pieces import PieceTable, load_pieces
from quarry.llm.suffix_array import first_occurrences, suffix_array
from quarry.llm.texts import WORD
from quarry.operators.groups import connected_groups
from quarry.plans import read

SYLLABLES = ["ra", "to", "mi", "ke", "lu", "sna", "é", "ver"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_suffix_arrays_of_random_strings():
    rng = np.random.default_rng(1)
    for n in [*range(12), 64, 90, 700]:
        for letters in (1, 2, 30):
            text = rng.integers(0, letters, n)
            raw = bytes(text.astype(np.uint8))
            assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: raw[i:])
            if n > 20:
                seen, windows = {}, np.arange(0, n - 12)
                assert first_occurrences(text, windows, 12).tolist() == [seen.setdefault(raw[i:i + 12], i) for i in windows]


@pytest.mark.parametrize("chunk_bytes", [repeated_passages.CHUNK_BYTES, 150])
def test_repeated_bytes_go_and_first_ones_stay(spark, monkeypatch, chunk_bytes):
    rng = random.Random(3)
    passages = [prose(rng, 40) for _ in range(4)]
    texts = [prose(rng, rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 50):] + prose(rng, rng.randint(0, 30))
             for _ in range(60)] + ["ab " * 300, "z" * 500, passages[0], passages[0]]
    monkeypatch.setattr(repeated_passages, "STRETCHES_PER_SHARD", 8)  # also compare across shards
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents(spark, texts), chunk_bytes).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = text.encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(raw, gone) if not g)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_near_duplicates_of_random_edits(spark):
    rng = random.Random(5)
    texts = []
    for size in (1, 4, 12, 60, 200, 200):
        base = prose(rng, size).split()
        for _ in range(20):
            words = base.copy()
            for _ in range(rng.randint(0, max(1, size // 25))):
                words[rng.randrange(size)] = prose(rng, 1)
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    alike = [[j for j, b in enumerate(sets) if j != i and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect():
        group, todo = set(), [r["doc_id"]]
        while todo:
            if (i := todo.pop()) not in group:
                group.add(i)
                todo += alike[i]
        assert (r["n_links"], r["class_id"]) == (len(alike[r["doc_id"]]), min(group))


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (95, 91), (7, 7)], "a long, b long")
    found = {r["member"]: r["smallest"] for r in connected_groups(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90, 95: 90}


def test_nearest_vectors_with_ties_and_gaps(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).tolist()
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in vector_search.top_inner_products(table, F.col("vec_id") % 10 == 0, k=4).orderBy("rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert dict(got) == {q: sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:4]
                         for q in range(0, 300, 10)}


# Made-up contact and card data, plain and disguised, with the kind and text of what must be found.
PERSONAL = [
    ("write to a.b+c@mail.example.org.", [("email", "a.b+c@mail.example.org")]),
    ("a@b.c_d@e.f x@y @z.w", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ("1.2.3.4.5.6.7.8 and 1.2.3.999", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ("pay 4111 1111 1111 1111 or 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")]),
    ("call +44 (20) 7946-0018 now, +12", [("phone", "+44 (20) 7946-0018")]),
    ("jo (at) example [dot] org", [("email", "jo (at) example [dot] org")]),
    ("ask jo at example dot org today", [("email", "jo at example dot org")]),
    ("jo [at] example.org", [("email", "jo [at] example.org")]),
    ("jo (at) mail dot example dot org, jo@example dot org",
     [("email", "jo (at) mail dot example dot org"), ("email", "jo@example dot org")]),
    ("anna at firma dot de, jo at mail dot example dot co dot uk",
     [("email", "anna at firma dot de"), ("email", "jo at mail dot example dot co dot uk")]),
    ("look at the dot in the middle, at noon dot and dash", []),
    ("ring +44 two zero seven nine four six zero now", [("phone", "+44 two zero seven nine four six zero")]),
    ("host one nine two.one six eight.zero.seven", [("ip", "one nine two.one six eight.zero.seven")]),
    ("host 10 dot two dot 0 dot seven", [("ip", "10 dot two dot 0 dot seven")]),
    ("one ４１１１ １１１１ １１１１ １１１１", [("card", "４１１１ １１１１ １１１１ １１１１")]),
    ("mail jо@exаmple.org", [("email", "jо@exаmple.org")]),
    ("card four one one one one one one one one one one one one one one one", [("card", "four one one one one one one one one one one one one one one one")]),
    ("look at the dot on the one two three line", []),
]


@pytest.mark.parametrize("text, expected", PERSONAL)
def test_personal_data_spans(text, expected):
    plain, disguised = personal_data.find_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in plain + disguised] == expected
    for _, found in expected:
        assert found not in personal_data.mask_text(text)


def test_rule_measurements_and_ablations(spark):
    rng = random.Random(4)
    texts = [prose(rng, 80), prose(rng, 20), "a b c " * 40, "X! | " * 60, (prose(rng, 9) + "\n") * 8]
    ledger = quality_rules.rule_ledger(documents(spark, texts))
    for r in ledger.collect():
        words = WORD.findall(texts[r["doc_id"]])
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(covered))
    failed = {r["doc_id"]: r["failed_bits"] for r in ledger.collect()}
    mask = quality_rules.PROSE.mask
    for r in quality_rules.ablations(ledger).where(F.col("version") == quality_rules.PROSE.version).collect():
        bit = quality_rules.Policy("", (r["rule"],)).mask
        assert r["rejected"] == sum(bool(f & bit) for f in failed.values())
        assert r["only_by_rule"] == sum(f & mask == bit for f in failed.values())


def test_chunked_token_counts_equal_the_library():
    encoder = token_counts.load_tokenizer(os.path.expandvars("$TOKENIZER_DIR/word_bpe_49k.json"))
    rng = random.Random(6)
    for text in [prose(rng, 400), "it's<|endoftext|>ok " * 50, "y" * 900 + " " + prose(rng, 50), "\n".join(["Ünï 123 ''"] * 60)]:
        expected = len(encoder.library.encode(text, add_special_tokens=False).ids)
        assert encoder.count([text, ""]) == [expected, 0]
        for chunk, overlap in ((50, 5), (97, 20), (301, 64)):
            assert token_counts.count_in_chunks(text, encoder.offsets, chunk, overlap) == expected


def test_pieces_equal_the_library_and_decode_to_the_text():
    from sentencepiece import SentencePieceProcessor
    path = os.path.expandvars("$TOKENIZER_DIR/piece_bpe_32k.model")
    model, table, rng = SentencePieceProcessor(model_file=path), load_pieces(path, True), random.Random(7)
    texts = ["", " a  b ", "\n\tx\r\n", "日本語 😀 ñ", "x" * 700, "ab" * 400, "    if x == 12345:", *(prose(rng, 50) for _ in range(20))]
    for text, ids in zip(texts, table.encode(texts)):
        assert ids.tolist() == model.encode(text)
        assert table.decode(ids) == text


def test_likeliest_pieces_have_the_best_total():
    rng = random.Random(8)
    letters = [f"<{i}>" for i in range(256)]
    pieces = ["▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "ca", "▁ab"]
    scores = [-rng.uniform(1, 5) for _ in pieces]
    table = PieceTable(pieces + letters, scores + [0.0] * 256, list(range(len(pieces), len(pieces) + 256)), set(), False)

    def best(word):
        return max((scores[pieces.index(word[:k])] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces),
                   default=0.0)
    for _ in range(60):
        text = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        assert sum(scores[i] for i in table.encode([text])[0]) == pytest.approx(best("▁" + text))


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, rng.randint(0, 90)), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sizes(docs, block=16).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        source = rows[r["doc_id"]][2]
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and 0 <= r["taken"] <= 3 * r["size"]
        assert r["taken"] == sum(s["words"] for s in r["out_shards"] or [])
        size[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] for s in size)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert sorted(got) == sorted(mixing.mix_sizes(docs.repartition(7), block=16).collect())
    mixed = Counter()
    for r in mixing.mix_documents(docs, block=16).collect():
        assert r["text"].strip() in rows[r["doc_id"]][1] or len(r["text"].split()) > 16
        mixed[r["doc_id"]] += len(r["text"].split())
    assert mixed == Counter({r["doc_id"]: r["taken"] for r in got if r["taken"]})


def test_mix_takes_whole_documents_or_unbroken_ranges(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(rng.randint(1, 150))), rng.choice("aab")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all(r["text"].strip() in rows[r["doc_id"]][1] for r in mixing.mix_documents(docs, block=16).collect())
    times, taken, target = Counter(), Counter(), {}
    for r in mixing.mix_documents(docs, block=16, whole=True).collect():
        assert r["text"] == rows[r["doc_id"]][1]
        times[r["doc_id"]] += 1
        taken[r["source"]] += len(r["text"].split())
    for r in mixing.mix_sizes(docs, block=16).collect():
        target[rows[r["doc_id"]][2]] = r["target"]
    assert max(times.values()) <= 3 and all(abs(taken[s] - target[s]) < 0.2 * target[s] for s in target)
    assert set(corpus_pipeline.mix_sources(spark, docs, "").toPandas()["text"]) <= {text for _, text, _ in rows}


def test_block_order_is_a_permutation(spark):
    for n in (1, 2, 7, 100):
        order = spark.range(n).select(mixing.shuffled_index(F.col("id"), F.lit(n), F.lit(3)).alias("i")).collect()
        assert sorted(r["i"] for r in order) == list(range(n))


def test_shards_are_even_and_numbered(spark, monkeypatch):
    rng = random.Random(10)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(400)] + ["one text that fills a third of all rows"] * 200
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 100)
    rows = sharding.shard_documents(documents(spark, texts), shards=4).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4


def test_equal_texts_that_fit_a_shard_stay_together(spark, monkeypatch):
    rng = random.Random(11)
    copies = {prose(rng, 150): 20, prose(rng, 60): 60, prose(rng, 2000): 2, "short": 70, "": 40}
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(1200)] + [t for t, n in copies.items() for _ in range(n)]
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 500)
    size, count, shards = Counter(), Counter(), defaultdict(set)
    for r in sharding.shard_documents(documents(spark, texts), shards=8).collect():
        size[r["shard"]] += r["size"]
        count[r["shard"]] += 1
        shards[texts[r["doc_id"]]].add(r["shard"])
    assert all(len(shards[t]) == 1 for t in copies)
    assert max(size.values()) < 1.15 * min(size.values()) and max(count.values()) < 1.15 * min(count.values())


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = line_quality.document_quality(spark, root).join(read(spark, root, "labels"), "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.95 * len(scored) > 0
