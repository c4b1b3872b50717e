"""The columns that the corpus jobs return, against plain computations on small made-up tables."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from tallyframe.llm import queries

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
SECRETS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def low(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Invented texts; the credentials in them are made up."""
    pick = random.Random(9)
    text = lambda n: " ".join("".join(pick.choices("abcdeéß", k=pick.randint(2, 7))) for _ in range(n))
    shared, item = text(40), text(30)
    key = "AKIA" + "Z3" * 8
    return [
        None, "", "Short", f"{text(50)} {shared} {text(9)}", f"{text(5)} {shared} {text(60)} {shared}", f"{text(20)} {item} {text(8)}", f"{item} {text(900)}",
        f"Password: 'hunter22' {key} {'0a1b' * 7}", f"api_key={'0a' * 13} token=abc", "Under the MIT License, or the Apache License, version 2.0; not CC-BY-NC. under the mit license", item[:20],
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    folder = tmp_path_factory.mktemp("tables")
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    write("documents", list(enumerate(texts)), "doc_id long, text string")
    write("benchmark", items(texts), "item_id string, text string")
    write("embeddings", list(enumerate(vectors())), "vec_id long, embedding array<float>")
    write("labels", [(i, i % 2) for i in range(len(texts))], "doc_id long, toxic int")
    return str(folder)


def items(texts):
    return [("b10", " ".join(low(texts[6])[:30])), ("b9", "Short"), ("b2", None), ("b3", " ".join(low(texts[5])[22:44]))]


def vectors():
    pick = np.random.default_rng(4)
    near = lambda x: (x + 0.1 * pick.standard_normal(32)).tolist()
    centres = pick.standard_normal((6, 32))
    return [near(centres[i % 6]) for i in range(30)] + [None, [0.0] * 32, [float("inf")] * 32]


def test_removed_bytes(spark, folder, texts):
    seen, expected = set(), {}
    for i, x in enumerate(texts):
        data = (x or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[i] = (i, len(data), len(data) - len(kept), len(re.findall(b"1+", gone)), sha(kept))
    got = queries.repeated_bytes(spark, folder)
    assert {r.doc_id: tuple(r) for r in got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()} == expected
    assert any(row[3] > 0 for row in expected.values())


def test_secret_columns(spark, folder, texts):
    least = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    got = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    for i, x in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(SECRETS) for m in re.finditer(SECRETS[kind], x or "") if least[kind](m))
        shown = [f"{list(SECRETS)[k]}:{start}:{end}" for start, k, end in spans]
        assert [got[i][f"n_{kind}"] for kind in SECRETS] == [sum(s.startswith(kind) for s in shown) for kind in SECRETS]
        assert got[i].base_sha256 == sha(",".join(shown)) and set(shown) <= set(got[i].spans.split(","))
    assert got[7].n_assign and got[7].n_access and got[7].n_hex


def test_licence_columns(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = {r.doc_id: r for r in queries.license_notices(spark, folder).collect()}
    for i, x in enumerate(texts):
        w = low(x)
        found = sorted((k, label) for phrase, label in phrases.items() for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split())
        ends = (found[0][0], found[-1][0]) if found else (None, None)
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(w), len(found), *ends)
        assert got[i].base_labels == ",".join(sorted({label for _, label in found})) and 0 <= got[i].score <= 1
    assert got[9].n_base == 4


def test_benchmark_columns(spark, folder, texts):
    got = {r.doc_id: r for r in queries.benchmark_hits(spark, folder).collect()}
    for i, x in enumerate(texts):
        w, hit, named = low(x), set(), set()
        for item, text in items(texts):
            of = low(text)
            n = min(13, len(of))
            for k in range(len(of) - n + 1 if n else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == of[k : k + n]:
                        hit |= set(range(at, at + n))
                        named.add(item)
        expected = (len(w), len(hit), len(named), sha(",".join(sorted(named))), len(hit) > 0 and 20 * len(hit) >= len(w))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == expected
    assert got[6].n_hit and not got[6].contaminated and got[5].contaminated


def test_vector_columns(spark, folder):
    x = np.array(vectors()[:30], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    reach = linked
    for _ in range(5):
        reach = reach.astype(int) @ reach > 0
    expected = {i: (i, int(linked[i].sum()) - 1, int(reach[i].argmax()), bool(reach[i].argmax() == i)) for i in range(30)}
    expected |= {i: (i, 0, i, True) for i in range(30, 33)}
    assert {r.vec_id: tuple(r) for r in queries.near_duplicate_vectors(spark, folder).collect()} == expected


def test_toxicity_columns(spark, folder, texts):
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
