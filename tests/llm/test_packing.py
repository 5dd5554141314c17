"""Packed sequences against the tokenizer itself; all texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from resync.llm import bpe, packing
from resync.llm.queries import TOKENIZER_FILE

END = 1


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def expected(definition, text):
    return [*bpe.load_tokenizer(definition).encode(text or "", add_special_tokens=False).ids, END]


def test_pieces_cover_documents_and_fill_sequences(spark, definition):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "word " * 700, "a b c " * 50, "a b c " * 50] + [
        " ".join(rng.choice(["tree", "Sky", "42", "é"]) for _ in range(rng.randrange(1, 90))) for _ in range(150)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3),
                                    definition, END, size=64)
    found = pieces.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in found:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append((p.start, p.length, p.doc_tokens, p.ids))
        by_sequence[p.sequence_id].append((p.offset, p.length, p.ids))
    for i, text, _ in rows:
        ids, at = expected(definition, text), 0
        for start, length, tokens, part in sorted(by_doc[i]):
            assert (start, tokens) == (at, len(ids)) and np.frombuffer(part, "<u4").tolist() == ids[at:at + length]
            at += length
        assert at == len(ids)
    sizes = []
    for number in sorted(by_sequence):
        at = 0
        for offset, length, _ in sorted(by_sequence[number]):
            assert offset == at
            at += length
        sizes.append(at)
    assert sorted(by_sequence) == list(range(len(sizes))) and sizes[:-1] == [64] * (len(sizes) - 1) and 0 < sizes[-1] <= 64
    joined = {r.sequence_id: (r.n_tokens, r.ids) for r in packing.sequences(pieces).collect()}
    assert joined == {n: (sizes[n], b"".join(ids for _, _, ids in sorted(parts))) for n, parts in by_sequence.items()}


def test_null_and_repeated_ids_and_an_empty_table(spark, definition):
    rows = [(None, "a b"), (None, "a b"), (1, "c"), (1, "d e"), (1, "d e")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack_documents(table, definition, END, size=64).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == [(0, 3), (0, 3), (1, 2), (1, 3), (1, 3)]
    assert packing.pack_documents(table.limit(0), definition, END).collect() == []


def test_most_documents_stay_whole():
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.lognormal(5.5, 0.8, 40_000).astype(int) + 1, 1023)
    counts = np.bincount(lengths, minlength=1025)
    plan = packing.plan_sequences(counts)
    number = np.concatenate([np.arange(n) for n in counts])
    length = np.repeat(np.arange(len(counts)), counts)
    place = plan.places(length, number)
    order = np.argsort(place)
    assert place[order[0]] == 0 and (np.diff(place[order]) == length[order][:-1]).all()
    assert (place % 1024 + length > 1024).mean() < 0.05
