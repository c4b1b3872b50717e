"""Token records: equal to the tokenizers library, back from disk, and in any order."""

import glob
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyframe.llm import queries, records, tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def texts():
    """Invented texts: odd white space, marks that combine, tokenizer marks, long and repeated ones."""
    pick = random.Random(6)
    parts = ["It's", "ΟΔΟΣ", "é", "́x", "\x1cend", "a b", " ", "\t", "\r\n", "日本語", "🎉🎉", "12.5%", "<|endoftext|>", "don't!!", " ", "\n", "İ", "plain", "words"]
    mixed = [" ".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", *mixed, mixed[0], "x" * 5000, " ".join(pick.choices(parts, k=20000))]


def checksum(data):
    """CRC-32C bit by bit, rotated and shifted."""
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
    state ^= 0xFFFFFFFF
    return (((state >> 15) | (state << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_records_have_the_framing_of_tfrecord_files():
    sizes = np.array([3, 0, 1, 2, 4096, 9001, 5])
    ids = np.random.default_rng(1).integers(0, 1 << 16, sizes.sum(), dtype=np.uint16)
    data, at = records.frame(ids, sizes).tobytes(), 0
    for size, end in zip(sizes.tolist(), np.cumsum(sizes)):
        own = ids[end - size : end].tobytes()
        head = len(own).to_bytes(8, "little")
        record = head + checksum(head).to_bytes(4, "little") + own + checksum(own).to_bytes(4, "little")
        assert data[at : at + len(record)] == record
        at += len(record)
    assert at == len(data)


def test_job_gives_the_library_s_tokens_in_order_of_ids(spark, tmp_path):
    library = Tokenizer.from_file(MODEL)
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    expected, start = [], 0
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_records(spark, str(tmp_path)).collect())) == expected


@pytest.mark.parametrize("bits", [16, 32])
def test_reads_in_any_order_and_notices_damage(spark, tmp_path, bits):
    made = [(i, [i] * (i % 5)) for i in range(200)] + [(None, None), (7, [1])]
    folder = str(tmp_path / "out")
    index = records.write(spark.createDataFrame(made, "doc_id long, tokens array<int>"), folder, bits)
    back = lambda rows: [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in records.read(rows).collect()]
    assert sorted(back(index), key=str) == sorted([(i, x or []) for i, x in made], key=str)
    shuffled = index.orderBy("n_tokens", "doc_id")
    assert [i for i, _ in back(shuffled)] == [r.doc_id for r in shuffled.collect()]
    assert back(index.where("doc_id = 9")) == [(9, [9] * 4)]
    path = max(glob.glob(f"{folder}/data/*"), key=os.path.getsize)
    with open(path, "r+b") as file:
        # One byte of a file is changed on purpose.
        file.seek(-5, 2)
        byte = file.read(1)
        file.seek(-5, 2)
        file.write(bytes([byte[0] ^ 1]))
    with pytest.raises(PythonException, match="does not match its checksums"):
        back(index)
    with pytest.raises(PythonException, match="do not fit"):
        records.write(spark.createDataFrame([(1, [-1])], "doc_id long, tokens array<int>"), str(tmp_path / "bad"), bits)


def test_no_rows_give_no_records(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id long, text string, tokens string")
    assert records.read(records.write(tokens.encode(nothing, MODEL), str(tmp_path / "out"))).count() == 0
