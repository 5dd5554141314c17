"""What tasks hold at a time beyond the text they are given; all texts are made up for the tests."""

import os
import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from resync.llm import bpe, near_duplicates
from resync.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="module")
def batch():
    rng = random.Random(3)
    words = [f"{rng.choice('abcdefgh')}{n}" for n in range(3000)]
    texts = [" ".join(rng.choices(words, k=700)) for _ in range(1700)]
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.record_batch({"id": ids, "node": ids, "text": pa.array(texts)})


def peak_mb(run) -> float:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_shingle_sets_are_made_a_slice_at_a_time(batch):
    def run():
        for _ in near_duplicates._profiles(4)([batch]):
            pass
    assert peak_mb(run) < 20


def test_blocks_are_put_together_a_slice_at_a_time(batch, monkeypatch):
    monkeypatch.setattr(bpe, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    texts, found = pa.Table.from_batches(bpe._block_texts([batch])), []
    pieces = pa.Table.from_batches(bpe._piece_encoder(definition)(bpe._block_pieces([batch])))
    assert peak_mb(lambda: found.append(bpe._assemble(texts, pieces))) < 18
    want = [e.ids for e in bpe.load_tokenizer(definition).encode_batch(batch["text"].to_pylist()[::100], add_special_tokens=False)]
    assert found[0]["ids"].to_pylist()[::100] == want
