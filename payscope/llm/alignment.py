"""Two tokenizers' tokens side by side, by coalescing their byte intervals.

Both encode the same bytes.  The tokens of both, as byte intervals, are sorted by
their starts, and the running maximum of their ends is kept: where a start reaches
it, tokens of both end, and a new group begins.  Between two different starts
there is one token of each, so the distinct starts are the overlapping pairs.

How often two ids overlap is counted over the whole corpus and looked up for each
document: the most frequent pairs in every task, the others by a join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import as_texts, flat, most_frequent, saved

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"
# How byte-level tokenizers cut text before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS_AT_ONCE = 1 << 20
FREQUENT_PAIRS = 1 << 20


@dataclass
class Tokenizers:
    """The contents of both model files; small, and sent to every task."""

    byte_model: str
    piece_model: bytes

    @classmethod
    def read(cls, folder: str) -> Tokenizers:
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as byte_file, open(os.path.join(folder, PIECE_FILE), "rb") as piece_file:
            return cls(byte_file.read(), piece_file.read())

    @cached_property
    def byte_tokens(self) -> list[bytes]:
        """The bytes of each token.  Printable bytes stand for themselves in the file, the others for the characters from 256 on."""
        printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        others = [byte for byte in range(256) if byte not in printable]
        value = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        model = json.loads(self.byte_model)
        special = {token["id"] for token in model["added_tokens"] if token["special"]}
        tokens = sorted((i, token) for token, i in model["model"]["vocab"].items() if i not in special)
        return [bytes(map(value.__getitem__, token)) for _, token in tokens]

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of each piece."""
        model = self.piece_encoder
        names = map(model.id_to_piece, range(model.vocab_size()))
        return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]

    @cached_property
    def piece_encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def byte_encoder(self) -> tiktoken.Encoding:
        """Merged tokens are numbered in the order of their merges, so ids are ranks."""
        ranks = {token: i for i, token in enumerate(self.byte_tokens)}
        return tiktoken.Encoding("bytes", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of the text with a space before it; none where the bytes of either tokenizer differ from it."""
        if not text:
            return [], []
        both, whole = (self.byte_encoder.encode_ordinary(" " + text), self.piece_encoder.encode(text)), f" {text}".encode()
        same = all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in zip((self.byte_tokens, self.pieces), both, strict=True))
        return both if same else ([], [])


@dataclass
class Alignment:
    """Tokens of many texts side by side.

    ``sizes`` counts each text's byte-level tokens, pieces, and groups of both.
    ``links`` holds the different pairs of ids that overlap in each text, as
    ``text, pair, times``.
    """

    sizes: tuple[np.ndarray, np.ndarray, np.ndarray]
    groups: pa.StringArray
    links: tuple[np.ndarray, np.ndarray, np.ndarray]


def align(encoded: list[tuple[list[int], list[int]]], tokens: tuple[list[bytes], list[bytes]]) -> Alignment:
    """Groups and links of texts that both tokenizers encoded to the same bytes.

    The texts stand one after the other, so both sides' tokens end where a text ends.
    """
    sizes = [np.array([len(text[side]) for text in encoded]) for side in (0, 1)]
    ids = [np.fromiter(chain.from_iterable(text[side] for text in encoded), np.int64, size.sum()) for side, size in enumerate(sizes)]
    ends = [np.cumsum(np.array([len(token) for token in vocabulary])[own]) for own, vocabulary in zip(ids, tokens, strict=True)]
    start, end = np.concatenate([np.append(0, side)[:-1] for side in ends]), np.concatenate(ends)
    text = np.concatenate([np.repeat(np.arange(len(encoded)), size) for size in sizes])
    is_piece = np.arange(len(start)) >= len(ids[0])

    order = np.lexsort((is_piece, start))
    start, reached, text, is_piece = start[order], np.maximum.accumulate(end[order]), text[order], is_piece[order]
    opens = np.concatenate([[True], start[1:] >= reached[:-1]])[: len(start)]
    group = np.cumsum(opens) - 1

    # The last tokens begun at each start overlap; until the next start nothing changes.
    last = np.concatenate([start[1:] != start[:-1], [True]])[: len(start)]
    first, second = np.cumsum(~is_piece)[last] - 1, np.cumsum(is_piece)[last] - 1
    pairs = ids[0][first] * len(tokens[1]) + ids[1][second]
    found, times = np.unique((text[last] << 32) | pairs, return_counts=True)

    n_groups = np.bincount(text[opens], minlength=len(encoded))
    return Alignment((*sizes, n_groups), _written(ids, [group[~is_piece], group[is_piece]], n_groups), (found >> 32, found & 0xFFFFFFFF, times))


def _written(ids: list[np.ndarray], groups: list[np.ndarray], n_groups: np.ndarray) -> pa.StringArray:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    held = [np.bincount(group, minlength=n_groups.sum()) for group in groups]
    done = [np.cumsum(count) for count in held]
    text_ends = np.cumsum(n_groups)
    # Eight bytes a token: its number, zeros, and the sign after it.
    cells = np.zeros((len(ids[0]) + len(ids[1]), 8), np.uint8)
    for side, (own, group, others) in enumerate(zip(ids, groups, (done[1] - held[1], done[0]), strict=True)):
        signs = np.full(len(own), ord(","), np.uint8)
        signs[done[side][held[side] > 0] - 1] = b"|;"[side]
        if side:
            signs[done[1][text_ends[n_groups > 0] - 1] - 1] = 0
        place = np.arange(len(own)) + others[group]
        cells[place, :7] = np.arange(own.max(initial=0) + 1).astype("S7")[own].view(np.uint8).reshape(-1, 7)
        cells[place, 7] = signs
    ends = np.append(0, np.cumsum(np.count_nonzero(cells, axis=1)))
    offsets = ends[np.append(0, done[0] + done[1])[np.append(0, text_ends)]].astype(np.int32)
    return pa.StringArray.from_buffers(len(n_groups), pa.py_buffer(offsets), pa.py_buffer(cells[cells > 0]))


def aligned(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Both tokenizers' tokens of every text, side by side.

    Returns ``doc_id, n_a, n_b, n_groups, groups, pairs, times``: the numbers of
    byte-level tokens, of pieces and of groups; the groups' ids as text,
    ``a1,a2|b1;a3|b2,b3``; and the different pairs of overlapping ids
    (byte-level id times the number of pieces, plus piece id) with how often
    they overlap.  Null and empty texts, and texts that a tokenizer does not
    give back byte by byte, have no tokens.  Repeated rows are returned as they
    are.
    """
    tokens = (tokenizers.byte_tokens, tokenizers.pieces)
    if len(tokens[0]) * len(tokens[1]) >= 1 << 31:
        raise ValueError("the vocabularies have too many pairs")
    models = Tokenizers(tokenizers.byte_model, tokenizers.piece_model)

    def part(ids: pa.Array, encoded: list[tuple[list[int], list[int]]]) -> pa.RecordBatch:
        found = align(encoded, tokens)
        text, pair, times = found.links
        starts = pa.array(np.searchsorted(text, np.arange(len(encoded) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(starts, pa.array(values.astype(np.int32))) for values in (pair, times)]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, found.sizes), found.groups, *lists], ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded, chars, done = [], 0, 0
            for at, text in enumerate(as_texts(batch["text"])):
                encoded.append(models.encode(text))
                chars += len(text)
                if chars >= CHARS_AT_ONCE or at == batch.num_rows - 1:
                    yield part(batch["doc_id"].slice(done, len(encoded)), encoded)
                    encoded, chars, done = [], 0, at + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<int>, times array<int>")


def pair_counts(found: DataFrame, n_pieces: int) -> DataFrame:
    """``pair, n, best``: how often each pair overlaps, and whether none does so oftener for its piece."""
    counts = found.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    # A piece has at most as many pairs as there are byte-level tokens.
    of_piece = Window.partitionBy(F.col("pair") % n_pieces)
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_piece))


def with_link_counts(found: DataFrame, n_pieces: int) -> DataFrame:
    """Adds ``n_links, n_best, count_sum`` to aligned texts, in place of their pairs.

    ``n_links`` counts overlapping tokens, ``n_best`` those whose pair is the most
    frequent of its piece in all texts, and ``count_sum`` adds up the pairs' counts.
    """
    counts = saved(pair_counts(found, n_pieces), "pairs")
    frequent, is_frequent = most_frequent(counts, FREQUENT_PAIRS)
    rows = sorted(frequent.collect())
    known, n, best = (np.array([row[i] for row in rows], kind) for i, kind in enumerate((np.int32, np.int64, bool)))

    @F.arrow_udf("struct<links:long,best:long,sum:long,rare:array<struct<pair:int,times:int>>>")
    def looked_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pairs, times in batches:
            (pair, starts), (time, _) = flat(pairs), flat(times)
            text = np.repeat(np.arange(len(pairs)), np.diff(starts))
            at = np.minimum(np.searchsorted(known, pair), len(known) - 1) if len(known) else np.zeros(len(pair), int)
            there = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            total = lambda values, rows: _totals(text[rows], values, len(pairs))
            rare = pa.StructArray.from_arrays([pa.array(pair[~there]), pa.array(time[~there])], ["pair", "times"])
            rare_starts = np.append(0, np.cumsum(~there))[starts].astype(np.int32)
            columns = total(time, slice(None)), total(time[there] * best[at[there]], there), total(time[there] * n[at[there]], there)
            yield pa.StructArray.from_arrays([*map(pa.array, columns), pa.ListArray.from_arrays(pa.array(rare_starts), rare)], ["links", "best", "sum", "rare"])

    kept = [c for c in found.columns if c not in ("pairs", "times")]
    part = saved(found.select(*kept, looked_up("pairs", "times").alias("part"), F.monotonically_increasing_id().alias("row")), "links")
    rare = (
        part.select("row", F.inline("part.rare"))
        .join(counts.where(~is_frequent), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias({"part.best": "n_best", "part.sum": "count_sum"}[a])
    return part.join(rare, "row", "left").select(*kept, F.col("part.links").alias("n_links"), plus("part.best", "rare_best"), plus("part.sum", "rare_sum"))


def _totals(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of integers for each of ``n`` rows, which are in order."""
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(sums[np.searchsorted(rows, np.arange(n + 1))])


def alignment_report(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Sizes, link counts and a digest of the groups for every document of the corpus.

    The tokenizers' files are in ``TOKENIZER_DIR`` unless a folder is given.
    """
    tokenizers = Tokenizers.read(folder or os.environ["TOKENIZER_DIR"])
    found = aligned(spark.read.parquet(f"{tables}/documents.parquet"), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = saved(found.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counted = with_link_counts(found, len(tokenizers.pieces))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
