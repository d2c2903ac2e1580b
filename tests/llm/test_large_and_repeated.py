"""Values, ids and texts that are rare in real tables: huge components, ids of several texts, many findings."""

import time

from pyspark.sql import functions as F

from quarry.llm import near_duplicates, personal_data, vector_search


def test_vectors_with_a_large_component_take_part(spark):
    rows = [(0, [2 * 10 ** 7 * 256, 0]), (1, [3, 1]), (2, [-1, 10 ** 9]), (3, [3, 1])]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") < 2, k=2)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 15_360_000_000), (0, 2, 3, 15_360_000_000), (1, 1, 0, 15_360_000_000), (1, 2, 2, 10 ** 9 - 3)]


def test_near_copies_are_linked_when_an_id_has_several_texts(spark):
    """Made-up texts: ids 1 and 2 hold near copies; two rows more have id 1, one of them a near copy of id 3."""
    words = [f"w{i}" for i in range(200)]
    other = [f"v{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join(words[1:])), (1, "something else entirely"), (1, " ".join(other)), (3, " ".join(other[2:]))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_time_grows_in_proportion_to_the_findings():
    """Made-up addresses, all disguised."""
    text = " ".join(f"user{i} at mail dot example{i} dot com," for i in range(20_000))
    start = time.perf_counter()
    plain, disguised = personal_data.find_spans(text)
    assert len(disguised) == 20_000 and not plain and time.perf_counter() - start < 10


def test_joined_ranges_find_every_overlap():
    joined = personal_data.joined_ranges([(5, 9), (1, 3), (6, 7), (8, 12), (12, 13)])
    covered = {*range(1, 3), *range(5, 13)}
    for start in range(15):
        for end in range(start + 1, 16):
            assert personal_data.meets(joined, start, end) == bool(covered & set(range(start, end)))
