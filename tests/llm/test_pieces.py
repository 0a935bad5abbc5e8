"""Tests for token encoding and decoding against SentencePiece and pure-Python references."""

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import jobs, pieces
from skyledger.llm.piece_model import BPE, UNIGRAM, UNKNOWN, Piece, PieceModel
from tests.llm import corpus
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ[pieces.MODEL_DIR_ENV_VAR], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_encode(processor, rows):
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text, *_ in rows]
    return [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]


def random_vocabulary(rng, score_fn):
    multi_char_pieces = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)
    }
    return [
        Piece("<unk>", kind=UNKNOWN),
        *(Piece(t, score_fn()) for t in ["a", "b", *sorted(multi_char_pieces)]),
    ]


def test_job_matches_sentencepiece_ids(spark, data_dirs, library):
    rows = corpus.read_input_rows(data_dirs["medium"], "documents", "doc_id", "text")
    assert_same_rows(
        jobs.encode_documents(spark, data_dirs["medium"]),
        reference_encode(library, rows),
    )


def test_edge_cases_round_trip(odd_docs, model, library):
    encoded_df = pieces.encode(odd_docs, model)
    assert_same_rows(encoded_df, reference_encode(library, corpus.edge_case_rows()))
    expected = [(doc_id, text or "") for doc_id, text, *_ in corpus.edge_case_rows()]
    assert_same_rows(pieces.decode(encoded_df, model), expected)


def test_handles_empty_input(no_docs, model):
    assert pieces.decode(pieces.encode(no_docs, model), model).isEmpty()


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text() | st.text(" ▁=-.\na<s>", max_size=80), min_size=1, max_size=30)
)
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(
    model, library, texts
):
    ids = pieces.encode_texts(pa.array(texts), model)
    assert ids.to_pylist() == library.encode(texts)
    assert pieces.decode_id_lists(ids, model).to_pylist() == [
        t.replace("▁", " ") for t in texts
    ]


def test_decodes_null_special_and_invalid_ids(model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a"), 2],
        [None, -1, 10**6],
        [library["<0xFF>"]],
    ]
    texts = pieces.decode_id_lists(pa.array(id_lists, pa.list_(pa.int32())), model)
    assert texts.to_pylist() == ["", "", "a", "⁇  ⁇  ⁇ ", "\ufffd"]


@pytest.mark.parametrize("seed", range(8))
def test_bpe_matches_greedy_merge_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    vocabulary = random_vocabulary(rng, lambda: -float(rng.randrange(6)))
    scores = {piece.text: piece.score for piece in vocabulary}

    def merge_greedily(text):
        tokens = list(text)
        while candidates := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(tokens))
            if a + b in scores
        ]:
            pos = min(candidates)[1]
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return tokens

    texts = ["".join(rng.choices("ab", k=length)) for length in [*range(60), 400]]
    ids = pieces.encode_texts(
        pa.array(texts), PieceModel(vocabulary, BPE, add_space=False)
    )
    actual_tokens = [[vocabulary[i].text for i in row] for row in ids.to_pylist()]
    assert actual_tokens == list(map(merge_greedily, texts))


def test_unigram_selects_highest_scoring_segmentation():
    rng = random.Random(0)
    vocabulary = random_vocabulary(rng, lambda: -5 * rng.random())

    def compute_viterbi_score(text):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            candidates = [
                piece for piece in vocabulary if text.endswith(piece.text, 0, end)
            ]
            best_scores.append(
                max(
                    best_scores[end - len(piece.text)] + piece.score
                    for piece in candidates
                )
            )
        return best_scores[-1]

    model = PieceModel(vocabulary, UNIGRAM, add_space=False)
    texts = ["".join(rng.choices("ab", k=length)) for length in range(80)]
    for text, ids in zip(
        texts, pieces.encode_texts(pa.array(texts), model).to_pylist()
    ):
        assert "".join(vocabulary[i].text for i in ids) == text
        assert sum(vocabulary[i].score for i in ids) == pytest.approx(
            compute_viterbi_score(text)
        )
    assert pieces.encode_texts(pa.array(["aéé?", "?b"]), model).to_pylist() == [
        [1, 0],
        [0, 2],
    ]


def test_rejects_model_that_normalizes_input(library):
    # Append a normalizer spec that removes extra whitespace.
    modified_proto = library.serialized_model_proto() + bytes([0x1A, 2, 0x20, 1])
    with pytest.raises(ValueError, match="keep the text"):
        PieceModel.from_bytes(modified_proto)
