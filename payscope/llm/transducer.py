"""SentencePiece encoding and decoding as shortest paths in a weighted transducer.

The transducer is compiled from a model file.  Its states are the beginnings of
pieces; it reads characters and writes a piece where one ends.  The normaliser is
compiled in: wherever a piece has ``▁``, a space is read as well.  A character
that is no piece is written as its bytes.

Weights are of the tropical semiring: they add up along a path, and the least sum
wins.  In a merge (BPE) model a sequence of pieces is the encoding exactly when
every two neighbours are the encoding of their joined text.  So a piece weighs
nothing after one that it may follow, and infinitely much after any other.  There
are too many pairs to compile; a weight is worked out when a text first needs it.
Composed with an input, the transducer has one path of finite weight.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from payscope.llm.common import as_texts

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
ROWS_AT_ONCE = 256
KEPT_WORDS = 600_000
KEPT_PAIRS = 1_000_000


@dataclass
class Transducer:
    """States and arcs compiled from a model file; small, and the same for every task.

    ``steps`` gives each state's next state by the character read, and ``writes``
    the piece that ends at a state, if any.  ``shorter`` names the next shorter
    piece that begins a piece; the last one is its first character.
    """

    steps: list[dict[str, int]]
    writes: list[str]
    shorter: dict[str, str]
    pieces: dict[str, int]
    scores: dict[str, float]
    texts: list[bytes]
    byte_ids: list[int]

    @classmethod
    def compile(cls, model_file: str) -> Transducer:
        """Read a merge model with byte fallback and a normaliser that only marks spaces."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" ﬁ  Å ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}Å{SPACE}":
            raise ValueError("the model's normaliser changes more than spaces")
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = [i for i in ids if model.is_byte(i)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", names[i]) or "\n" in names[i] for i in plain):
            raise ValueError("the model has pieces that span words")
        texts = [b""] * len(names)
        for i in plain:
            texts[i] = names[i].replace(SPACE, " ").encode()
        for i in byte_ids:
            texts[i] = bytes([int(names[i][3:5], 16)])
        pieces = {names[i]: i for i in plain}
        return cls(*arcs(pieces), pieces, {names[i]: model.get_score(i) for i in plain}, texts, byte_ids)

    def longest(self, text: str, start: int) -> str:
        """The longest piece that the transducer writes from ``start`` on, or the character there."""
        steps, writes, state, found = self.steps, self.writes, 0, text[start]
        for at in range(start, len(text)):
            state = steps[state].get(text[at])
            if state is None:
                break
            if writes[state]:
                found = writes[state]
        return found

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the text; the space put before it is taken off."""
        return b"".join(map(self.texts.__getitem__, ids))[1:]


def arcs(pieces: Iterable[str]) -> tuple[list[dict[str, int]], list[str], dict[str, str]]:
    """``steps, writes, shorter`` of a transducer that writes the given pieces."""
    steps, writes, shorter = [{}], [""], {}
    for piece in sorted(pieces):  # a piece comes after all that begin it
        state, begins = 0, piece[0]
        for char in piece:
            if char not in steps[state]:
                steps[state][char] = len(steps)
                steps.append({})
                writes.append("")
            state = steps[state][char]
            begins = writes[state] or begins
        if len(piece) > 1:
            shorter[piece] = begins
        writes[state] = piece
    for step in steps:
        if SPACE in step:
            step[" "] = step[SPACE]
    return steps, writes, shorter


class Composer(dict):
    """Encodes texts; remembers the paths of words, as little-endian 32-bit piece ids.

    As a dictionary it holds the paths of words with a space before them.
    Memory is bounded: full tables are emptied and fill again.
    """

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine
        self.parts: dict[str, bytes] = {}
        self.weights: dict[tuple[str, str], float] = {}
        self.sides: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            runs = re.findall(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+", " " + text)
            return b"".join(map(self.lines, runs))
        return b"".join(map(self.__getitem__, text.split(" ")))

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:
            return self.lines(" " + word)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = path = self.path(" " + word)
        return path

    def lines(self, run: str) -> bytes:
        """The path of text that may hold line breaks; each part's path is remembered."""
        paths = []
        for part in run.split("\n"):
            if part not in self.parts:
                if len(self.parts) >= KEPT_WORDS:
                    self.parts.clear()
                self.parts[part] = self.path(part)
            paths.append(self.parts[part])
        return array("i", [self.machine.byte_ids[10]]).tobytes().join(paths)

    def path(self, text: str) -> bytes:
        """The shortest path of the transducer composed with text without line breaks.

        Finite weights are zero, so the first path to the end is the shortest.
        Longer pieces are tried first.  Where none may follow, the last piece is
        taken back and a shorter one tried in its place.  A start of the text has
        one encoding only, so no position is entered twice.
        """
        machine, path, at = self.machine, [""], 0
        shorter, size = machine.shorter, len(text)
        piece = machine.longest(text, 0) if text else ""
        while at < size:
            while piece and self.weight(path[-1], piece):
                piece = shorter.get(piece, "")
            if piece:
                path.append(piece)
                at += len(piece)
                piece = machine.longest(text, at) if at < size else ""
            else:
                last = path.pop()
                at -= len(last)
                piece = shorter.get(last, "")
        ids = array("i")
        for piece in path[1:]:
            if piece in machine.pieces:
                ids.append(machine.pieces[piece])
            else:
                ids.extend([machine.byte_ids[byte] for byte in piece.encode("utf-8", "surrogatepass")])
        return ids.tobytes()

    def weight(self, before: str, piece: str) -> float:
        """What a piece weighs after another: nothing if merging their joined text gives both back."""
        known = self.weights.get((before, piece))
        if known is None:
            if len(self.weights) >= KEPT_PAIRS:
                self.weights.clear()
            known = self.weights[before, piece] = 0.0 if self._may_follow(before, piece) else np.inf
        return known

    def _may_follow(self, before: str, piece: str) -> bool:
        if SPACE in piece:  # runs of spaces have equal scores, so their order counts
            return self.merged(before + piece) == [part for part in (before, piece) if part]
        left, right = self.edges(before)[1] if before else [], self.edges(piece)[0]
        if not right or before and not left:
            return False
        i = j = 0
        while i < len(left):
            (a, a_joins), (b, b_joins) = left[i], right[j]
            across = self.machine.scores.get(a + b, -np.inf)
            if across > a_joins and across >= b_joins:
                return False
            if a_joins == b_joins == -np.inf:
                break
            i, j = (i + 1, j) if a_joins >= b_joins else (i, j + 1)
        return True

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts at a piece's start and at its end while it is merged, each with the score that ends it.

        Empty for text that merging does not join to one piece.
        """
        if piece not in self.sides:
            steps: list[tuple[list[str], float]] = []
            whole = self.merged(piece, steps) == [piece]
            sides = ([], [])
            for side, at in zip(sides, (0, -1), strict=True):
                for parts, score in steps:
                    if not side or side[-1][0] != parts[at]:
                        side.append((parts[at], -np.inf))
                    side[-1] = (parts[at], score)
                if not side or side[-1][0] != piece:
                    side.append((piece, -np.inf))
            self.sides[piece] = sides if whole else ([], [])
        return self.sides[piece]

    def merged(self, text: str, steps: list[tuple[list[str], float]] | None = None) -> list[str]:
        """Merge characters by the best-scored joined piece, leftmost first, until none is left.

        ``steps`` receives the parts before every merge, and its score.
        """
        parts, scores = list(text), self.machine.scores
        while len(parts) > 1:
            joined = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(joined)
            if best == -np.inf:
                break
            if steps is not None:
                steps.append((parts[:], best))
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


def encoded(docs: DataFrame, machine: Transducer) -> DataFrame:
    """Piece ids of every whole text, and the text decoded from them.

    Returns ``doc_id, ids, n_pieces, decoded``.  A null text gives null ids and
    a null text; an empty one has no ids.  Repeated rows are returned as they
    are.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer = Composer(machine)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                paths = [composer.encode(text) for text in as_texts(part["text"])]
                sizes = np.array([len(path) // 4 for path in paths], np.int64)
                ids = np.frombuffer(b"".join(paths), np.int32)
                ends = np.cumsum(sizes)
                missing = part["text"].is_null()
                decoded = [machine.decode(ids[end - size : end].tolist()) for end, size in zip(ends, sizes, strict=True)]
                mask = missing.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids), mask=missing),
                        pa.array(sizes, mask=mask),
                        pa.array([None if gone else text.decode("utf-8", "replace") for gone, text in zip(mask, decoded, strict=True)], pa.string()),
                    ],
                    ["doc_id", "ids", "n_pieces", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, n_pieces long, decoded string")


def encoded_documents(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """The corpus as piece ids; the model file is in ``TOKENIZER_DIR`` unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encoded(spark.read.parquet(f"{tables}/documents.parquet"), Transducer.compile(model_file))
