"""The search for links inside cells."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tallyframe.llm.similarity_join import search_cells


def test_near_copies_give_fewer_links_than_items():
    rng = np.random.default_rng(2)
    common = rng.integers(0, 2**63, 200, dtype=np.uint64)
    sets = [np.sort(np.concatenate([common, rng.integers(0, 2**63, 5, dtype=np.uint64)])).tobytes() for _ in range(60)]
    sets.append(np.sort(rng.integers(0, 2**63, 205, dtype=np.uint64)).tobytes())
    cells = [
        pd.DataFrame({"cell": cell, "block_a": 0, "block_b": 0, "item": range(61), "component": range(61), "shingles": sets})
        for cell in (7, 8, 9)
    ]
    links = search_cells(pd.concat(cells))
    assert len(links) == 59
    assert set(links["a"]) | set(links["b"]) == set(range(60))
