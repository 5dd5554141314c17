"""Vector codes against plain nearest-entry search; all vectors are made up for the tests."""

import hashlib
import math
import random
from collections import defaultdict

from resync.llm import vector_codes


def nearest(part, entries):
    distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in entries]
    return distances.index(min(distances)), min(distances)


def expected(rows):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    parts = [[v[j * width:(j + 1) * width] for _, v, _ in kept] for j in range(16)]
    books = [column[:64] for column in parts]
    for _ in range(2):
        for j, column in enumerate(parts):
            members = defaultdict(list)
            for part in column:
                members[nearest(part, books[j])[0]].append(part)
            books[j] = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else entry
                        for k, entry in enumerate(books[j])]
    found, errors = [], defaultdict(int)
    for n, (i, _, label) in enumerate(kept):
        codes = [nearest(column[n], books[j]) for j, column in enumerate(parts)]
        error = sum(d for _, d in codes)
        errors[label] += error
        found.append((i, "".join(f"{k:02x}" for k, _ in codes), error, label))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return {(i, code, error, errors[label], digest) for i, code, error, label in found}


def test_codes_match_plain_search(spark):
    rng = random.Random(7)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.004, 0.5, rng.uniform(-2, 2)]) for _ in range(32)], rng.choice([None, 1, 2]))
            for i in range(300)]
    rows += [(1000 + i, rows[i][1], 3) for i in range(40)]
    bad = [(-1, None, 1), (-2, [], 1), (-3, [0.0] * 31 + [None], 1), (-4, [0.0] * 31 + [math.nan], 1), (-5, [-math.inf] * 32, None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + bad],
                                  "vec_id long, embedding array<double>, label int, code string").repartition(4)
    assert {tuple(r) for r in vector_codes.encode_vectors(table).collect()} == expected(rows)


def test_few_other_and_no_vectors(spark):
    rows = [(2, [1.0] * 16, 1), (1, [0.0] * 16, 1), (3, [0.0] * 32, 1), (4, [0.0] * 17, 1), (None, [1e30] * 16, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(table).collect()}
    assert found == {1: ("00" * 16, 0), 2: ("01" * 16, 0), None: ("02" * 16, 0)}
    assert vector_codes.encode_vectors(table.limit(0)).collect() == []
