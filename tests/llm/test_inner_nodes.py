"""Inner nodes of small suffix subtrees against comparing all leaves."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest

from pixelframe.llm.passages import _inner_nodes


@pytest.mark.parametrize("seed", range(40))
def test_nodes_equal_comparing_all_leaves(seed):
    draw = np.random.default_rng(seed)
    rows = [draw.integers(0, draw.integers(1, 4), draw.integers(1, 12)).tolist() for _ in range(draw.integers(1, 7))]
    codes = np.array([c for r in rows for c in r], np.uint64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    suffix = [(i, k) for i, r in enumerate(rows) for k in range(len(r))]
    node, first, beyond, maximal = _inner_nodes(codes, row)
    for n in range(len(first)):
        leaves = [suffix[i] for i in np.flatnonzero(node == n)]
        assert len({rows[i][k] for i, k in leaves}) == 1 and suffix[first[n]] == leaves[0]
        if len(leaves) > 1:
            tails = [rows[i][k:] for i, k in leaves]
            agree = len(commonprefix(tails))
            assert beyond[n] == agree - 1
        # The end of a longer repeat: all leaves follow leaves of one node, and that one has no more.
        before = {rows[i][k - 1] if k else None for i, k in leaves}
        longer = len(before) == 1 and None not in before and sum(r.count(*before) for r in rows) == len(leaves)
        assert maximal[n] == (not longer)
