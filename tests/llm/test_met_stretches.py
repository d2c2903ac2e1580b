"""What a task remembers of the stretches it met, against a plain dictionary."""

import numpy as np
import pytest

from quarry.llm.repeated_passages import Seen


@pytest.mark.parametrize("size", [1, 4, 1 << 20])
def test_only_stretches_met_at_an_earlier_place_are_found(size):
    rng, seen, first, found = np.random.default_rng(1), Seen(size), {}, 0
    contents = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    for _ in range(50):
        key = rng.choice(40, 20, replace=False).astype(np.uint64)
        content, doc, low = contents[key], rng.integers(0, 9, 20), rng.integers(0, 9, 20)
        earlier = seen.earlier(key, content, doc, low)
        for k, place, known in zip(key.tolist(), zip(doc.tolist(), low.tolist()), earlier.tolist()):
            before = k in first and first[k] < place
            assert before or not known  # never without an earlier one
            assert size < 1000 or known == before  # and always with one while there is room
            first[k] = min(first.get(k, place), place)
            found += known
    assert found
