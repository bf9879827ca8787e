"""Near-duplicate documents: SimHash fingerprints linked through Golay-code keys.

A fingerprint's 64 bits fall into segments of 23, 23 and 18 bits.  When two
fingerprints differ in at most two bits, leaving out the segment with most
errors leaves two segments with at most one error between them: one of them
agrees exactly and the other differs in at most one bit.  The binary Golay code
of length 23 turns "at most one bit" into equality: every 23-bit word lies
within three bits of exactly one codeword, and a word three bits away also
takes the five codewords at distance four, so two words one bit apart always
share a codeword.  A key is the exact segment plus a codeword of the other one;
fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import as_bytes, saved
from payscope.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = text.lower().split()
    if len(words) < shingle_words:
        words = [b" ".join(words)] if words else []
        shingle_words = 1
    total = len(words) - shingle_words + 1
    if total < 1:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    while (part := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)).size:
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        # Sums of up to 255 rows fit in a byte, which is much faster to add.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` and ``content``, a hash of the text, for every document."""

    @F.arrow_udf("long")
    def bits(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(text, shingle_words) for text in as_bytes(batch)], pa.int64())

    return docs.select("doc_id", bits("text").alias("bits"), F.xxhash64("text").alias("content"))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


def error_patterns() -> np.ndarray:
    """For each of the 2,048 remainders, the error patterns leading to its codewords.

    Rows hold six patterns: the one of at most three bits, then, where it has
    three, the five of four bits; -1 fills the rest.
    """
    messages = np.arange(1 << 12) << 11
    codewords = messages ^ _remainder(messages)
    sevens = codewords[np.bitwise_count(codewords) == 7]
    patterns = np.full((1 << 11, 6), -1, np.int64)
    for errors in range(4):
        for bits in combinations(range(23), errors):
            pattern = sum(1 << bit for bit in bits)
            row = patterns[_remainder(np.array([pattern]))[0]]
            row[0] = pattern
            if errors == 3:
                row[1:] = sevens[(sevens & pattern) == pattern] ^ pattern
    return patterns


def codeword_indices(segments: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Up to six codeword indices of 12 bits for each 23-bit segment; -1 fills the rest."""
    found = patterns[_remainder(segments)]
    return np.where(found < 0, -1, (segments[:, None] ^ found) >> 11)


def fingerprint_keys(bits: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``bits`` and their keys; fingerprints within two bits share a key."""
    segments = [(bits.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1) for first, width in SEGMENTS]
    near = [codeword_indices(segment, patterns) for segment in segments]
    rows, keys = [], []
    for pair, (exact, fuzzy) in enumerate(permutations(range(3), 2)):
        row, column = np.nonzero(near[fuzzy] >= 0)
        rows.append(row)
        keys.append((pair << 35) | (segments[exact][row] << 12) | near[fuzzy][row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame]:
    """All documents' fingerprints, and the component of each fingerprint.

    The components are ``bits, component_id, content``: the smallest ``doc_id``
    of the component, null if it has none, and the text that stands under it.
    Equal fingerprints count once in the search, so groups of copies add nothing
    to it.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content"))).alias("first")
    classes = saved(prints.groupBy("bits").agg(first), "classes")

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = error_patterns()
        for batch in batches:
            rows, keys = fingerprint_keys(batch["bits"].to_numpy(zero_copy_only=False), patterns)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["bits"].take(pa.array(rows))], ["key", "bits"])

    keyed = saved(classes.select("bits").mapInArrow(with_keys, "key long, bits long"), "keys")
    links = (
        keyed.alias("a")
        .join(
            keyed.alias("b"),
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.bits") < F.col("b.bits"))
            & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS),
        )
        .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    )
    roots = connected_components(links).withColumnRenamed("node", "bits")
    rooted = saved(classes.join(roots, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("root")), "roots")
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("bits", "root").join(named, "root").select("bits", F.col("first.doc_id").alias("component_id"), "first.content")
    return prints, saved(named, "components")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every document.

    Documents link when their fingerprints differ in at most two bits.
    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the
    smallest ``doc_id`` reachable through links.  Null and empty texts have
    fingerprint zero and link like any other; a row without ``doc_id`` has no
    component; repeated rows are returned as often as they occur.
    """
    prints, components = fingerprint_groups(docs, shingle_words)
    return prints.join(components.select("bits", "component_id"), "bits", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate component, the one with the smallest ``doc_id``.

    All columns stay.  Different texts may share a ``doc_id``: a row goes only
    when its own component keeps another.  Of equal rows one stays; rows
    without a ``doc_id`` stay as they are.
    """
    prints, components = fingerprint_groups(docs)
    kept = (F.col("doc_id") == F.col("component_id")) & (F.col("print.content") == F.col("component.content"))
    dropped = prints.alias("print").join(components.alias("component"), "bits").where("doc_id is not null").where(~kept).select("doc_id", "print.content").distinct()
    # The column's name holds a space so that no other column has it.
    named = docs.where("doc_id is not null").withColumn("content hash", F.xxhash64("text"))
    named = named.join(dropped.withColumnRenamed("content", "content hash"), ["doc_id", "content hash"], "left_anti").dropDuplicates(["doc_id", "content hash"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
