"""Source divergence against plain Python with unbounded whole numbers; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from resync.llm import divergence, terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def made_up_texts(rng, n):
    odd = [None, "", " 12 ", "é" * 40, "a" * 8, "a" * 9, "a" * 16, "A" * 17, "b", "日本語" * 2000, "ÉCOLE école"]
    return odd + ["".join(rng.choice("aabAB é日 -x") for _ in range(rng.randrange(60))) for _ in range(n)]


def test_terms_are_counted_like_by_a_pattern():
    rng = random.Random(1)
    texts = made_up_texts(rng, 300)
    group = np.array([rng.randrange(3) for _ in texts])
    counts, docs = Counter(), Counter()
    for text, g in zip(texts, group):
        found = [(int(g), t) for t in terms_of(text)]
        counts.update(found)
        docs.update(set(found))
    got = {(int(g), t): (int(n), int(d)) for of, names, ns, ds in terms.count_terms(pa.array(texts), group)
           for g, t, n, d in zip(of, names.to_pylist(), ns, ds)}
    assert got == {key: (n, docs[key]) for key, n in counts.items()}


def expected(rows, min_documents, top):
    counts, docs, result = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(terms_of(text))
        docs[lang or ""].update(set(terms_of(text)))
    for lang, frequency in docs.items():
        kept = [t for t, n in frequency.items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        sources = {s: c for (of, s), c in counts.items() if of == lang}
        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            unusual = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(unusual)[:top])):
                result |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return result


def test_divergence_is_exact(spark):
    rng = random.Random(3)
    rows = [(t, rng.choice(["x", "y", None]), rng.choice(["s", "t", "u", None])) for t in made_up_texts(rng, 400)]
    rows += [("once only", "z", "s"), ("12", "z", "t")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, term string").repartition(5)
    found = divergence.source_divergence(docs, top=20).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 3, 20)
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_large_counts_do_not_overflow():
    count, total = np.array([5 * 10 ** 14]), np.array([3 * 10 ** 15 + 7])
    assert divergence.shares(count, total).tolist() == [1 + 10 ** 9 * int(count[0]) // int(total[0])]
