"""Encoding texts into the pieces of a SentencePiece model, and back, by a shared-prefix Viterbi.

Distinct marked words are sorted, which lays them out as a trie, and walked depth-first: what
the forward pass found for a prefix is kept for all words that begin with it.

In a model of merges, two pieces can stand side by side only if merging the characters of
both leaves exactly these two. Then one path at most reaches each place, and the best path
is the model's own encoding. In a model of piece scores, all pieces can meet and the path
with the highest sum wins.
"""

from __future__ import annotations

import string
from array import array
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tallyframe.llm.text import blocks, lists, prepare

SPACE = "▁"
MOST_WORDS = 500_000


def _take(flat: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``flat[ends[i]:ends[i + 1]]`` for every i in ``at``, one after another, and their sizes."""
    sizes = ends[at + 1] - ends[at]
    starts = np.repeat(ends[at] - (np.cumsum(sizes) - sizes), sizes)
    return flat[starts + np.arange(len(starts))], sizes


class Pieces:
    """The pieces of a model file's bytes, with what is known of words seen so far."""

    def __init__(self, model: bytes, merges: bool):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = range(own.get_piece_size())
        self.merges = merges
        self.ids = {own.id_to_piece(i): i for i in kinds if not (own.is_control(i) or own.is_byte(i) or own.is_unknown(i) or own.is_unused(i))}
        self.scores = {piece: own.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = own.unk_id()
        self.worst = min(self.scores.values()) - 10
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[-2:]] = max(self.reach.get(piece[-2:], 1), len(piece))
        self.split = regex.compile(self._words())
        normal = set(self.ids.values())
        table = [own.id_to_piece(i).replace(SPACE, " ").encode() if i in normal else b"" for i in kinds]
        for b, i in enumerate(self.bytes):
            if i != self.unknown:
                table[i] = bytes([b])
        self.table, self.table_ends = np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)])
        self.meet: dict[tuple[str, str], bool] = {}
        self.forget()

    def _words(self) -> str:
        """A pattern that cuts a marked text only where no piece can go on.

        That is before a space mark, around a line break, and before a punctuation mark that
        follows other characters in no piece.
        """
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return r"(?s).+"
        stops, before = set(string.punctuation), None
        while stops != before:
            before = set(stops)
            stops -= {b for piece in self.ids for a, b in zip(piece, piece[1:]) if b in stops and a not in stops and a != SPACE}
        own = regex.escape("".join(sorted(stops)), special_only=False)
        return f"{SPACE}*(?:[{own}]+[^{SPACE}\n{own}]*|[^{SPACE}\n{own}]+)|{SPACE}+|\n" if stops else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.ends = array("i"), array("q", [0])

    def merged(self, text: str) -> list[str]:
        """What merging a text's characters leaves: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def can_meet(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.meet:
            if len(self.meet) > MOST_WORDS // 2:
                self.meet.clear()
            self.meet[pair] = self.merged(left + right) == [x for x in pair if x]
        return self.meet[pair]

    def learn(self, words: list[str]) -> None:
        """Encodes sorted distinct words, keeping the forward pass of each common prefix."""
        before, last, best = "", [""], [0.0]
        scores, reach, merges, meet = self.scores, self.reach, self.merges, self.meet
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, chosen = -np.inf, word[end - 1]
                for start in range(end - 1, max(-1, end - 1 - reach.get(word[max(0, end - 2) : end], 1)), -1):
                    piece = word[start:end]
                    score = scores.get(piece)
                    if score is None:
                        if end - start > 1:
                            continue
                        score = self.worst
                    if merges:
                        fits = meet.get((last[start], piece))
                        if fits or fits is None and self.can_meet(last[start], piece):
                            top, chosen = 0.0, piece
                            break
                    elif best[start] + score > top:
                        top, chosen = best[start] + score, piece
                last.append(chosen)
                best.append(top)
            before, at, path = word, len(word), []
            while at:
                path.append(last[at])
                at -= len(last[at])
            for piece in reversed(path):
                if piece in self.ids:
                    self.tokens.append(self.ids[piece])
                else:
                    self.tokens.extend(self.bytes[b] for b in piece.encode())
            self.known[word] = len(self.ends) - 1
            self.ends.append(len(self.tokens))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens one after another, and the number of tokens of each text."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        found = [self.split.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        every = [word for words in found for word in words]
        self.learn(sorted(set(every).difference(self.known)))
        at = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        tokens, sizes = _take(np.array(self.tokens, np.int32), np.array(self.ends), at)
        ends = np.cumsum([0, *map(len, found)])
        total = np.concatenate([[0], np.cumsum(sizes)])
        return tokens, np.diff(total[ends])


    def decode(self, tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each stretch of tokens; ids that are not of a piece or byte give nothing."""
        tokens = np.where((tokens >= 0) & (tokens < len(self.table_ends) - 1), tokens, self.unknown)
        data, lengths = _take(self.table, self.table_ends, tokens)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        return [data[a:b].tobytes().removeprefix(b" ") for a, b in zip(ends, ends[1:])]


_READY: dict[tuple[int, bool], Pieces] = {}


def _pieces(model: bytes, merges: bool) -> Pieces:
    """The model as this worker process last used it, so that later tasks know its words."""
    key = (hash(model), merges)
    if key not in _READY:
        _READY.clear()
        _READY[key] = Pieces(model, merges)
    return _READY[key]


def _model(spark, path: str):
    """The model file's content for all tasks; a model has a fixed size."""
    prepare(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, model: str, merges: bool = True) -> DataFrame:
    """``documents`` with ``tokens``, the ids of the whole text, and ``intact`` in place of ``text``.

    ``model`` is the path of a SentencePiece model on the driver that marks spaces, puts one
    before each text and has pieces for single bytes; ``merges`` tells whether it is a model
    of merges (BPE) or of piece scores (unigram). ``intact`` tells whether the tokens decode
    to the same text, which only a text with the space mark (U+2581) itself fails. Empty and
    null texts have no tokens. Existing columns of these names are replaced.
    """
    sent = _model(documents.sparkSession, model)
    kept = documents.drop("tokens", "intact")
    others = [f for f in kept.schema.fields if f.name != "text"]
    schema = StructType([*others, StructField("tokens", ArrayType(IntegerType())), StructField("intact", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value, merges)
        for block in blocks(batches, 1 << 20):
            tokens, sizes = pieces.encode([x or "" for x in block.rows.column("text").to_pylist()])
            back = pieces.decode(tokens, sizes)
            intact = [back[i] == block.data[a:b].tobytes() for i, (a, b) in enumerate(zip(block.ends, block.ends[1:]))]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(f.name) for f in others), lists(tokens, sizes), pa.array(intact)], schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str, merges: bool = True) -> DataFrame:
    """All columns plus ``decoded``, the text that ``tokens`` stand for.

    Unknown ids and control pieces stand for nothing; null tokens give null. A space mark
    (U+2581) in the original text comes back as a space, as the model can't tell them apart.
    """
    sent = _model(encoded.sparkSession, model)
    kept = encoded.drop("decoded")
    schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value, merges)
        for batch in batches:
            column = batch.column("tokens")
            texts = pieces.decode(column.flatten().fill_null(-1).to_numpy(), np.asarray(column.value_lengths().fill_null(0)))
            shown = [None if null else text.decode(errors="replace") for null, text in zip(column.is_null().to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shown, pa.string())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)
