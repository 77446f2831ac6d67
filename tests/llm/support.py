"""Synthetic test corpora. All words, including toxic terms and low-quality text, are made up."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from docferry.llm.queries import resolve_tokenizer_path
from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "locator doc size count score kept shard node entry weight file row term update "
    "_result _word _salt _slice _metadata a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  two\t\twords \n",
    "ÀB ▁marker  nbsp em \U0001f600 梦 \x00\x1f",
    "x" * 5_000,
]

BYTE_BPE_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_BPE_PATH = resolve_tokenizer_path("word_bpe_49k.json")
PIECE_BPE_PATH = resolve_tokenizer_path("piece_bpe_32k.model")


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "dri", "pa"]
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text with about ten words per sentence and a few sentences per line."""
    words = generate_words(rng, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), TEXT_SCHEMA)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame that covers edge cases.

    Includes unusual texts, null and duplicate IDs, a duplicate row, a very long text and
    conflicting column names.
    """
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 40)
    rows = [(n, text, None if n % 3 else "s") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, duplicate_text, "s"),
        (20, duplicate_text, "s"),
        (20, generate_prose(rng, 30), "t"),
        (None, duplicate_text, None),
    ]
    rows += [(None, None, None), (21, generate_prose(rng, 30_000), "t")]
    schema = ", ".join(
        [TEXT_WITH_SOURCE_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + shingle_size]) for i in starts)
