"""What Python workers hold while they read texts, and what they keep between tasks."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from gridflow.llm.corpus import BATCH_CONF, BATCH_TEXTS, keep_only, kept, releasing, short_batches
from gridflow.llm.words import find_words, hash_ranges


def test_hashing_words_keeps_no_table_as_long_as_the_text():
    data = np.full(1 << 20, ord("a"), np.uint8)
    data[::7] = ord(" ")
    starts, ends = find_words(data, np.array([0, len(data)]))
    tracemalloc.start()
    hashes = hash_ranges(data, starts, ends)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(set(hashes[:-1].tolist())) == 1  # equal words far apart
    assert held < 2 * hashes.nbytes


def test_a_task_drops_what_tasks_of_another_kind_kept():
    made = []
    make = lambda: made.append(1) or len(made)
    assert [kept("encoder", make), kept("encoder", make)] == [1, 1]
    list(releasing(iter, keep="encoder")([]))
    assert kept("encoder", make) == 1
    list(releasing(iter)([]))
    assert kept("encoder", make) == 2
    keep_only(None)


def test_texts_reach_workers_in_short_batches(spark):
    before = spark.conf.get(BATCH_CONF)
    texts = spark.range(3 * BATCH_TEXTS, numPartitions=1)
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    with short_batches(spark):
        assert max(r["n"] for r in sizes.collect()) <= BATCH_TEXTS
    assert spark.conf.get(BATCH_CONF) == before
