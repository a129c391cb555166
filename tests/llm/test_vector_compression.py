"""Vector codes against plain rounds that measure every distance."""

import math

import numpy as np

from vigil.llm import vector_compression as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = np.array([[math.floor(x * 1024) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def assigned():
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assigned()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                near = whole[codes[:, part] == entry, part]
                books[part, entry] = [int(total) // len(near) for total in near.sum(axis=0)]
    codes, errors = assigned()
    labels = {}
    for row, error in zip(rows, errors):
        labels[row[2]] = labels.get(row[2], 0) + int(error)
    return sorted((str(r[0]), bytes(c.astype(np.uint8)).hex(), int(e), labels[r[2]]) for r, c, e in zip(rows, codes, errors)), books


def test_codes_equal_those_of_plain_rounds(spark):
    random = np.random.default_rng(4)
    rows = [(int(i), random.normal(0, 0.1 + i % 3, 8).astype(np.float32).tolist(), int(i % 4) or None, "x") for i in random.permutation(600)]
    rows += [(1000 + i, rows[i][1], 3, None) for i in range(40)]  # copies
    rows += [(2000, None, 1, ""), (2001, [], 1, ""), (2002, [None] * 8, 1, ""), (2003, [math.nan] * 8, 1, ""), (2004, [math.inf] + [0.0] * 7, 1, ""), (None, [0.5] * 8, 1, "")]
    rows += rows[:5]  # repeated rows
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = vc.fit_codebooks(vectors, parts=4, entries=16)
    expected, plain = plain_codes(rows, 4, 16, vc.ROUNDS)
    assert (books == plain).all()
    assert sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in vc.compress(vectors, books).collect()) == expected


def test_no_entry_that_could_be_nearest_is_left_out():
    random = np.random.default_rng(8)
    entries, points = random.integers(-400, 400, (64, 3)), random.integers(-500, 500, (5000, 3))
    for width in (1, 7, 100, 5000):
        book = vc.Codebook(entries, width)
        index, distance = book.nearest(points)
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert vc.Codebook(entries, 100).nearest(points[:0])[0].size == 0


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(7, [0.0, 1.0, 2.0, -3.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in vc.compress(few, vc.fit_codebooks(few)).collect()] == [(7, 1, "00000000", 0, 0)]
    none = few.limit(0)
    assert vc.compress(none, vc.fit_codebooks(none)).collect() == []
