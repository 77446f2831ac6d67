import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from docferry.llm.unigram import (
    DoubleArrayTrie,
    UnigramModel,
    as_log_scores,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PIECE_BPE_PATH,
    generate_words,
    create_documents_df,
    generate_prose,
)
from tests.support import create_df, read_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(PIECE_BPE_PATH)


@HYPOTHESIS_SETTINGS
@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    )
)
def test_trie_matches_exactly_its_keys(keys):
    entries = {key: n for n, key in enumerate(keys)}
    data = b"".join(keys)
    limits = np.full(len(data), len(data))
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(data, np.uint8), limits
    )
    actual = {
        (start, n) for _, starts, values in matches for start, n in zip(starts, values)
    }
    assert actual == {
        (start, n)
        for key, n in entries.items()
        for start in range(len(data))
        if data.startswith(key, start)
    }


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-20, -1), min_size=1
    ),
    st.lists(st.text("ab é?", max_size=14), max_size=5),
)
def test_encode_finds_highest_scoring_segmentation(scores, texts):
    pieces = ["<unk>", *scores]
    model = UnigramModel(pieces, dict(enumerate(scores.values(), 1)), unknown_id=0)
    unknown_score = min(scores.values()) - 10

    @cache
    def best_score(suffix):
        candidates = (
            scores[p] + best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        )
        return (
            max([unknown_score + best_score(suffix[1:]), *candidates]) if suffix else 0
        )

    for text, ids in zip(texts, model.encode(pa.array(texts, pa.string())).to_pylist()):
        normalized = ("▁" + text.replace(" ", "▁")) * bool(text)
        assert sum(scores.get(pieces[i], unknown_score) for i in ids) == best_score(
            normalized
        )


def write_unigram_model(path: Path) -> str:
    """Write a copy of the BPE model with ranks replaced by log scores and its type set to unigram."""
    proto = Path(PIECE_BPE_PATH).read_bytes()
    processor = SentencePieceProcessor(model_proto=proto)
    normal_ids = list(range(processor.piece_to_id("<0xFF>") + 1, len(processor)))
    parts, offset = [], 0
    for i, score in zip(normal_ids, as_log_scores(processor.get_score(normal_ids))):
        piece = processor.id_to_piece(i).encode()
        score_prefix = b"\n" + bytes([len(piece)]) + piece + b"\x15"
        end = proto.index(score_prefix, offset) + len(score_prefix)
        parts += [proto[offset:end], struct.pack("<f", score)]
        offset = end + 4
    # Appending this field to the serialized protobuf sets the model type.
    path.write_bytes(b"".join([*parts, proto[offset:], b"\x12\x02\x18\x01"]))
    return str(path)


def test_segmentation_scores_match_sentencepiece_on_unigram_model(tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    reference = SentencePieceProcessor(model_file=path)
    words = generate_words(random.Random(5), 500)
    for word, ids in zip(
        words, UnigramModel.load(path).encode(pa.array(words)).to_pylist()
    ):
        assert reference.decode(ids) == word
        assert sum(reference.get_score(ids)) == sum(
            reference.get_score(reference.encode(word))
        )


def test_log_probabilities_from_ranks_give_token_counts_close_to_bpe(model, sample_dir):
    assert np.exp(as_log_scores([0, -1e9, -1])) == pytest.approx(
        [6 / 11, 2 / 11, 3 / 11]
    )
    assert as_log_scores([-0.5, -1.0]) == [-0.5, -1.0]
    reference = SentencePieceProcessor(model_file=PIECE_BPE_PATH)
    texts = [
        "The government",
        *(row["text"] for row in read_rows(sample_dir, "documents")),
    ]
    encoded = model.encode(pa.array(texts))
    assert reference.id_to_piece(encoded[0].as_py()) == ["▁The", "▁government"]
    assert len(encoded.values) == pytest.approx(
        sum(map(len, reference.encode(texts))), rel=0.04
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text() | st.text(" ▁\na")))
def test_any_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_out_of_vocabulary_characters_fall_back_to_bytes(model):
    reference = SentencePieceProcessor(model_file=PIECE_BPE_PATH)
    ids = model.encode(pa.array(["a\n\U00010348"]))[0].as_py()
    assert reference.id_to_piece(ids) == [
        "▁a",
        "<0x0A>",
        "<0xF0>",
        "<0x90>",
        "<0x8D>",
        "<0x88>",
    ]


def test_documents_round_trip_on_spark(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(6), 30_000)]
    encoded_df = encode_pieces(create_documents_df(spark, texts), model)
    for row in encoded_df.withColumn(
        "decoded", decode_pieces("token_ids", model)
    ).collect():
        assert row.decoded == (row.text or "") and row.round_trips
        assert row.n_tokens == len(row.token_ids) and bool(row.n_tokens) == bool(
            row.text
        )


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    ids_df = create_df(
        spark, zip([None, [1, 2], [264, None, 99_999], [3 + 0xF0]]), "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(decode_pieces("ids", model)).collect()]
    assert decoded == ["", "", "a ⁇  ⁇ ", "�"]
