"""Tokens side by side against comparing every two intervals, with the tokenizers' own libraries."""

import os
from collections import Counter

from tokenizers import Tokenizer

from payscope.llm import alignment

# Odd white space, special tokens written out, letters cut between tokens; all made up.
TEXTS = [
    None, "", "word", "a  b", " a", "a ", "\n a \n\n  b", "x \ny", "   ", "a▁b", "<|endoftext|> hi <s> </s>", "你好 世界 🙂a🙂", "\x00 a\x1c b", "don't  'll STOP!! 3.14",
    "The unbelievable antidisestablishmentarianism of naïve façades", "The The The word", "x" * 4000, "def f(x):\n        return x  \n", "word " * 3000, "The word",
]


def side_by_side(texts, tokenizers):
    """Each text's counts and groups, by comparing all tokens of one side with all of the other."""
    library = Tokenizer.from_str(tokenizers.byte_model)
    library.encode_special_tokens = True
    found = []
    for text in texts:
        both = (library.encode(f" {text}", add_special_tokens=False).ids, tokenizers.piece_encoder.encode(text)) if text else ([], [])
        if b"".join(tokenizers.pieces[i] for i in both[1]) != (f" {text}".encode() if text else b""):
            both = ([], [])
        placed = []
        for ids, tokens in zip(both, (tokenizers.byte_tokens, tokenizers.pieces), strict=True):
            at = 0
            placed.append([(at, at := at + len(tokens[i]), i) for i in ids])
        links = [(a, b) for start, end, a in placed[0] for low, high, b in placed[1] if low < end and start < high]
        done, groups = 0, []
        for cut in sorted({end for _, end, _ in placed[0]} & {end for _, end, _ in placed[1]}):
            groups.append("|".join(",".join(str(i) for start, end, i in side if done <= start and end <= cut) for side in placed))
            done = cut
        found.append((len(both[0]), len(both[1]), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(a, b, len(groups), ";".join(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for a, b, groups, links in found]


def test_groups_and_links_equal_all_comparisons(spark, monkeypatch):
    tokenizers = alignment.Tokenizers.read(os.environ["TOKENIZER_DIR"])
    texts = [text for text in TEXTS if len(text or "") < 9000]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, groups string, pair int").repartition(3)
    expected = side_by_side(texts, tokenizers)
    assert sum(row[0] == 0 for row in expected) == 3
    for most in (1 << 20, 3, 0):  # pairs known to every task; the others are joined
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", most)
        found = alignment.with_link_counts(alignment.aligned(docs, tokenizers), len(tokenizers.pieces)).collect()
        assert {row["doc_id"]: tuple(row)[1:] for row in found} == dict(enumerate(expected))


def test_long_texts_and_no_texts(spark):
    tokenizers = alignment.Tokenizers.read(os.environ["TOKENIZER_DIR"])
    docs = spark.createDataFrame([(1, "word \n" * 100_000), (1, " " * 50_000), (None, "word")], "doc_id long, text string")
    rows = alignment.with_link_counts(alignment.aligned(docs, tokenizers), len(tokenizers.pieces)).collect()
    assert len(rows) == 3 and all(row["n_groups"] > 0 for row in rows)
    assert alignment.with_link_counts(alignment.aligned(docs.limit(0), tokenizers), len(tokenizers.pieces)).count() == 0
