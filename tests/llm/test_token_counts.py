import random
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docferry.llm.token_counts import (
    JsonVocabulary,
    PieceVocabulary,
    count_tokens,
    iter_token_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    BYTE_BPE_PATH,
    PIECE_BPE_PATH,
    WORD_BPE_PATH,
    create_documents_df,
    generate_prose,
)
from tests.support import collect_as_map, get_executed_plan

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "'ll",
    "'",
    "l",
    "the",
    "é",
]
FRAGMENTS += ["\U0001f600", "梦", "123", "!?", "aaaaaaaaaaaaaaaa", " word", "é", "▁"]


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(
    scope="module",
    params=[BYTE_BPE_PATH, WORD_BPE_PATH, PIECE_BPE_PATH],
    ids=lambda p: Path(p).name,
)
def tokenizer(request):
    vocabulary_cls = (
        PieceVocabulary if request.param.endswith(".model") else JsonVocabulary
    )
    return (
        request.param,
        vocabulary_cls(Path(request.param).read_bytes()),
        load_reference_encoder(request.param),
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=40, max_size=150), st.integers(1, 60)
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, fragments, overlap):
    _, vocabulary, encode = tokenizer
    text = "".join(fragments)
    assert [*chain(*iter_token_ids(vocabulary, text, 64, overlap))] == encode(text)


def test_overlap_without_token_boundary_is_widened(tokenizer):
    _, vocabulary, encode = tokenizer
    filler = generate_prose(random.Random(3), 200)
    text = f"{filler} {'ab' * 2_000}{' ' * 900}{filler}"
    chunks = list(iter_token_ids(vocabulary, text, 200, 64))
    assert [*chain(*chunks)] == encode(text)
    assert len(chunks) > 10


def test_counts_match_reference_tokenizer(spark, tokenizer):
    path, _, encode = tokenizer
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(FRAGMENTS, k=n)) for n in range(300)]
    counts_df = count_tokens(
        create_documents_df(spark, texts + [generate_prose(rng, 9_000)]), path, 500, 80
    )
    expected = {row.doc_id: len(encode(row.text or "")) for row in counts_df.collect()}
    assert collect_as_map(counts_df, "doc_id", "n_tokens") == expected
    assert "Exchange" not in get_executed_plan(counts_df)
