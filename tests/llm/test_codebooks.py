"""Compares vector codes with a search of all entries on small made-up vectors."""

import hashlib

import numpy as np

from tallyframe.llm import codebooks, queries

ROWS = "vec_id long, embedding array<float>, label int, code string"


def plain(vectors, parts, entries, rounds):
    """Codes, errors and entries by comparing every part with every entry."""
    whole = np.floor(np.array(vectors, float) * 256).astype(int).reshape(len(vectors), parts, -1)
    book = whole[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        far = ((whole[:, :, None] - book) ** 2).sum(axis=-1)
        codes = far.argmin(axis=2)
        for j, e in np.ndindex(book.shape[:2]):
            near = whole[codes[:, j] == e, j]
            if len(near) and not last:
                book[j, e] = near.sum(axis=0) // len(near)
    return codes, far.min(axis=2).sum(axis=1), book


def made(count, size=32):
    pick = np.random.default_rng(4)
    vectors = np.round(pick.standard_normal((count, size)), 1).astype(np.float32)
    vectors[count // 2 :: 7] = vectors[3]
    return vectors.tolist()


def test_codes_match_a_search_of_all_entries(spark):
    good = made(700)
    bad = [None, [], [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [0.0] * 31, [1e30] * 32, [0.5] * 31]
    rows = [(i, x, i % 3 or None, "clash") for i, x in enumerate(good)] + [(1000 + i, x, 1, "clash") for i, x in enumerate(bad)]
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    found = codebooks.compress(table)
    codes, errors, book = plain(good, 16, 64, 2)
    assert np.array_equal(found.entries, book)
    got = {r.vec_id: r for r in found.rows.collect()}
    assert {i: (list(r.code), r.error, r.label) for i, r in got.items()} == {i: (codes[i].tolist(), errors[i], i % 3 or None) for i in range(len(good))}


def test_few_and_repeated_rows_and_uneven_lengths(spark):
    rows = [(1, [0.5, 0.25, -0.001], 1, ""), (1, [0.5, 0.25, -0.001], 1, ""), (None, [1.0, 0.0, 0.0], None, "")]
    found = codebooks.compress(spark.createDataFrame(rows, ROWS), parts=2, entries=2)
    assert found.entries.tolist() == [[[256, 0], [128, 64]], [[-1, 0], [-1, 0]]]
    assert sorted((r.vec_id or 0, list(r.code), r.error) for r in found.rows.collect()) == [(0, [0, 0], 1), (1, [1, 0], 0), (1, [1, 0], 0)]
    empty = codebooks.compress(spark.createDataFrame([], ROWS))
    assert empty.rows.count() == 0 and empty.rows.columns == ["vec_id", "label", "code", "error"]


def test_job_reports_errors_by_label_and_a_checksum(spark, tmp_path):
    good = made(300)
    spark.createDataFrame([(i, x, i % 3 or None, "") for i, x in enumerate(good)], ROWS).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, book = plain(good, 16, 64, 2)
    label = np.arange(len(good)) % 3
    sums = [int(errors[label == k].sum()) for k in range(3)]
    digest = hashlib.sha256(",".join(map(str, book.ravel())).encode()).hexdigest()
    got = sorted(map(tuple, queries.vector_codes(spark, str(tmp_path)).collect()))
    assert got == [(i, bytes(codes[i].tolist()).hex(), errors[i], sums[label[i]], digest) for i in range(len(good))]
