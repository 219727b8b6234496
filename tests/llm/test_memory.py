"""Tasks on texts hold little at a time and leave little behind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from natalstat.llm import tables, words


def test_results_of_a_batch_are_given_back_one_slice_at_a_time():
    handled = []

    def lengths(texts: pa.Array) -> pa.Array:
        handled.append(len(texts))
        return pa.array([len(t) for t in texts.to_pylist()])

    results = tables.in_slices(lengths, iter([pa.array(["ab", "c", "defg", "h"])]), 3)
    assert next(results).to_pylist() == [2, 1]
    assert handled == [2]
    assert [r.to_pylist() for r in results] == [[4], [1]]


def test_tables_for_word_keys_are_freed_after_a_task():
    words.span_keys(np.arange(3, dtype=np.uint64), np.array([0]), np.array([3]))
    tables.release_memory()
    assert words.powers.cache_info().currsize == 0
