import random

import pytest

from capwise.functions.nearest import Names
from tests.test_similarity import brute


@pytest.mark.parametrize("longest, letters", [(12, "abc "), (20, "abcdefghijk "), (90, "abcde "), (300, "ab")])
def test_nearest_equals_exhaustive(longest, letters):
    """Short names and ones beyond 64 and 256 characters, with ties and characters that no name has."""
    rng = random.Random(longest)
    text = lambda more="": "".join(rng.choice(letters + more) for _ in range(rng.randint(0, longest)))
    keys = list({text() for _ in range(60)})
    names = Names(keys, keys)
    for tok in ["", "z", *(text("z") for _ in range(8))]:
        raw, key = min((-brute(tok, k), k) for k in keys)
        assert names.nearest(tok)[:2] == (key, -raw)
