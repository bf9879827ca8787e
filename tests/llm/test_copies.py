"""Which rows stay when near-duplicate documents are removed; the texts are made up."""

from payscope.llm import golay


def test_different_texts_with_one_number_both_stay(spark):
    first, other, third = (" ".join(f"{letter}{i * i}" for i in range(80)) for letter in "abc")
    rows = [(1, first), (2, first), (2, other), (2, other), (3, third), (3, first), (None, first), (None, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, content string").repartition(4)
    kept = golay.without_duplicates(docs)
    assert kept.columns == docs.columns
    order = lambda row: (row[0] or 0, row[1] or "")
    assert sorted(((row["doc_id"], row["text"]) for row in kept.collect()), key=order) == sorted([(1, first), (2, other), (3, third), (None, first), (None, None), (4, None)], key=order)
    assert golay.without_duplicates(docs.limit(0)).count() == 0
