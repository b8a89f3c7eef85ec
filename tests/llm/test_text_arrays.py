"""Batches of texts of bounded size."""

import numpy as np
import pyarrow as pa

from llm.text_arrays import small_batches, text_grams


def test_small_batches_keep_every_row_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["aaaa", None, "", "bbb", "c" * 20, "", "d"], "i": list(range(7))})
    cut = [b["i"].to_pylist() for b in small_batches(iter([batch, batch.slice(0, 0), batch.slice(3)]), 7)]
    assert cut == [[0, 1, 2, 3], [4], [5, 6], [3], [4], [5, 6]]


def test_steps_of_a_long_text_cut_no_gram():
    texts = pa.array(["some words of a text that takes steps", None, "", "x", "unbroken" * 9])

    def grams(step):
        found = [[] for _ in texts]
        for i, part in text_grams(texts, (2, 4, 5), 16, step):
            found[i].append(part)
        return [np.hstack(parts).tolist() if parts else [] for parts in found]

    whole = grams(1 << 20)
    assert [len(g) for g in whole] == [3, 0, 0, 3, 3]
    assert all(grams(step) == whole for step in (1, 3, 7, 39))
