"""What several operators share: folds, saved intermediate tables, bytes of text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.session import work_dir


def fold(doc_id: Column, folds: int = 5) -> Column:
    """CRC-32 of the id's decimal text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared work folder and return it as read back.

    Used where a result is read more than once or feeds a loop: the files
    survive the loss of any executor, and later steps start from them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, Column]:
    """The rows with the largest ``n``, at most ``most``, and the condition that picks them.

    ``n`` is cut at the lowest power of 2 ** (1/4) that leaves few enough.
    """
    level = F.floor(F.log2("n") * 4)
    lowest, kept = None, 0
    for at, rows in sorted(counts.groupBy(level).count().collect(), reverse=True):
        kept += rows
        if kept > most:
            break
        lowest = at
    picked = level >= lowest if lowest is not None else F.lit(False)
    return counts.where(picked), picked


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_texts(texts: pa.Array) -> list[str]:
    """Every text as a string; a null text is empty."""
    return [text or "" for text in texts.to_pylist()]


def flat(lists: pa.ChunkedArray | pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's values start."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]
