"""Preparation of text corpora for training language models.

Every module holds one operator that takes and returns DataFrames, and one
report function taking ``(spark, folder of tables)``:

``brown``           class-based bigram scores of documents
``stable_hashing``  near-duplicate embedding vectors
``licenses``        licence notices in files
``preference``      document quality learnt from preference pairs
``golay``           near-duplicate documents by SimHash fingerprints
``novelty``         secrets in text
``transducer``      SentencePiece encoding and decoding
``suffixes``        passages that repeat across documents
``leaks``           benchmark items inside training documents
``blocks``          main text of web pages
``periodic``        stretches of text that repeat themselves
``mixing``          mixing sources of documents to target weights
``alignment``       tokens of two tokenizers side by side

Documents are tables with ``doc_id`` and ``text``; other columns are ignored,
whatever their names.
"""

import sys

from payscope.session import ship_by_value

ship_by_value(sys.modules[__name__])
