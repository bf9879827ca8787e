"""Secrets in text: fixed formats, and strings that compress badly next to sensitive words.

Three formats are always reported: assignments to a password-like name,
access key ids, and long runs of hex digits.  Besides them, a long string of
letters and digits that follows a sensitive word is measured: a zstandard
compressor primed with common identifiers and with the text around the string
says how many bytes the string adds.  Identifiers, repeated values and words of
the neighbourhood add little; random key material adds as much as random
characters do, which is less than its length when it is long or its alphabet small.
A key may go on after a line break, a dot or other punctuation, as in PEM blocks
and web tokens; what follows is then measured as well, however far the word is.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import as_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Words that make a following random string suspicious.
SENSITIVE = re.compile(r"passw|pwd|secret|token|api.?key|private.?key|access.?key|auth|credential|bearer|signature", re.ASCII | re.IGNORECASE)
SENSITIVE_PARTS = ("passw", "pwd", "secret", "token", "key", "auth", "credential", "bearer", "signature")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")
# What may continue a string after punctuation: another candidate, letters of changing case, or the last line of a PEM block.
CONTINUED = re.compile(
    r"""(?!\x20*[A-Za-z0-9+/_-])[^A-Za-z0-9]{1,48}?(?<![A-Za-z0-9+/_-])
    (?: (?P<part>(?:(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])|(?=(?:[A-Za-z+/_-]*?[a-z][A-Z]){3}))[A-Za-z0-9+/_-]{16,}={0,2})
    | (?P<last>[A-Za-z0-9+/]+={0,2})(?=(?:\s|\\[nr])*-----END) )""",
    re.VERBOSE,
)
CONTEXT_CHARS = 48
SURROUNDING_CHARS = 512
MIN_NOVELTY = 0.8
KEPT_SIZES = 1 << 14
MEASURED: dict[tuple[str, int], float] = {}  # what random strings added, by alphabet and length

# What keys are written in, the smallest first.
ALPHABETS = (digits + "ABCDEF", digits + "abcdef", ascii_uppercase + "234567", ascii_lowercase + "234567", digits + ascii_uppercase, digits + ascii_lowercase, digits + ascii_letters, digits + ascii_letters + "+/", digits + ascii_letters + "-_")

# Identifiers common in source code and configuration; they prime the compressor.
IDENTIFIERS = b"""0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
example test sample default placeholder changeme your_api_key_here xxxxxxxxxxxxxxxx 00000000000000000000
access_token refresh_token client_secret client_id private_key public_key session_id user_name password
configuration environment variable application service account database connection string request response
Authorization Bearer Basic Content-Type application/json charset=utf-8 signature certificate credentials
get_secret_value os.environ getenv config settings http https localhost version release build number index"""


def added_bytes(candidate: bytes, surrounding: bytes) -> int:
    """Bytes that ``candidate`` adds to text already holding identifiers and ``surrounding``."""
    prime = zstandard.ZstdCompressionDict(IDENTIFIERS + b"\n" + surrounding, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=prime, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(packer.compress(candidate)) - len(packer.compress(b""))


def random_bytes_added(alphabet: str, length: int) -> float:
    """Bytes that ``length`` random characters add, at most one for each character."""
    if (alphabet, length) not in MEASURED:
        pick = random.Random(length)
        drawn = ("".join(pick.choices(alphabet, k=length)).encode() for _ in range(4))
        if len(MEASURED) >= KEPT_SIZES:
            MEASURED.clear()
        MEASURED[alphabet, length] = min(length, sum(added_bytes(text, b"") for text in drawn) / 4)
    return MEASURED[alphabet, length]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every secret, in code points, by start and then kind as listed."""
    lower = text.lower()
    spans = []
    if any(name in lower for name in ASSIGNED_NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(part in lower for part in SENSITIVE_PARTS):
        spans += _novel(text, sorted(spans))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _novel(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    covered, m, continues = 0, CANDIDATE.search(text), False
    while m:
        start, end = m.span(m.lastgroup or 0)
        while covered < len(known) and known[covered][1] <= start:
            covered += 1
        is_known = covered < len(known) and known[covered][0] < end
        # A known span may hold its sensitive word itself.
        sensitive = continues or SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), end if is_known else start)
        if sensitive and not is_known and (m.lastgroup == "last" or _is_novel(text, start, end)):
            yield start, end, "novel"
        following = CONTINUED.match(text, end) if sensitive else None
        m, continues = following or CANDIDATE.search(text, end), following is not None


def _is_novel(text: str, start: int, end: int) -> bool:
    around = text[max(0, start - SURROUNDING_CHARS) : start] + "\n" + text[end : end + SURROUNDING_CHARS]
    candidate = text[start:end]
    used = set(candidate.rstrip("="))
    alphabet = next((letters for letters in ALPHABETS if used.issubset(letters)), digits + ascii_letters + "+/-_=")
    return added_bytes(candidate.encode(), around.encode()) >= MIN_NOVELTY * random_bytes_added(alphabet, len(candidate))


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start, end, kind``, for every document.

    Null and empty texts have no spans; repeated rows are returned as they are.
    """

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in texts:
            found = ([dict(zip(("start", "end", "kind"), span, strict=True)) for span in find_secrets(text)] for text in as_texts(batch))
            yield pa.array(list(found), kind)

    return docs.select("doc_id", spans("text").alias("spans"))


def mask(text: str, put: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping spans count as one."""
    parts, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            parts += [text[done:start], put]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets masked in ``text``, and ``n_chars`` to match; other columns stay."""

    @F.arrow_udf("string")
    def masked(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([None if text is None else mask(text) for text in batch.to_pylist()], pa.string())

    return docs.withColumn("text", masked("text")).withColumn("n_chars", F.length("text").cast("long"))


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of the secrets in every document of the corpus."""
    found = secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("novel").alias("n_novel"),
    )
