"""What the corpus operators send to every executor stays small, however well their stored tables compress."""

from pyspark.sql import functions as F

from quarry.llm.vector_search import top_inner_products
from tests.conftest import plan_text


def broadcast_scans(plan: str) -> list[str]:
    """The scans below each broadcast of a plan."""
    scans, depth = [], None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = at
        elif depth is not None and "FileScan" in line:
            scans.append(line)
    return scans


def test_vector_search_broadcasts_no_vectors(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5).alias("vector"))
    found = top_inner_products(table, F.col("vec_id") % 50 == 0)
    scans = broadcast_scans(plan_text(found, "simple"))
    assert scans and not [s for s in scans if "vectors#" in s or "queries#" in s]
    assert found.count() == 6 * 5
