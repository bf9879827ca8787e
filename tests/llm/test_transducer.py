"""The piece transducer against the library, on texts made up for the tests."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from payscope.llm.transducer import MODEL_FILE, Composer, Transducer, arcs


@pytest.fixture(scope="module")
def encoders():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return Composer(Transducer.compile(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_arcs_of_a_few_pieces():
    steps, writes, shorter = arcs(["▁", "a", "▁abc", "▁a"])
    after_space = steps[0]["▁"]
    assert steps[0][" "] == after_space and writes[after_space] == "▁"
    assert writes[steps[after_space]["a"]] == "▁a"
    assert shorter == {"▁a": "▁", "▁abc": "▁a"}


def test_one_path_has_a_finite_weight(encoders):
    composer, library = encoders
    pieces = library.encode("unbelievable weights", out_type=str)
    assert not any(map(composer.weight, ["", *pieces], pieces))
    assert composer.weight(pieces[0][:-1], pieces[0][-1]) == np.inf


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.sampled_from(" ▁\n\tthenisa120.,-=ATéß漢😀́"), max_size=30))
def test_any_text_is_encoded_like_the_library_does(encoders, text):
    composer, library = encoders
    ids = np.frombuffer(composer.encode(text), np.int32).tolist()
    assert ids == library.encode(text)
    assert composer.machine.decode(ids).decode() == text.replace("▁", " ")


def test_a_long_word_without_spaces(encoders):
    composer, library = encoders
    text = "abcab" * 40_000
    assert np.frombuffer(composer.encode(text), np.int32).tolist() == library.encode(text)
