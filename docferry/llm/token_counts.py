"""Exact token counting, with long texts encoded in overlapping chunks.

Tokenizers use a few hundred bytes of memory per token, so long texts are encoded one chunk at a
time. Tokens near either end of a chunk may be wrong, so chunks are spliced inside their overlap.

The splice point is a word start, as defined by the tokenizer, that appears in both chunks at a
safe margin from their edges. The left chunk is correct up to that point because the pre-tokenizer
scans left to right with at most one word of lookahead. The right chunk is correct from that point
because the pre-tokenizer keeps no state across word starts and no token spans one. If the overlap
has no such point, it is doubled; in the worst case, the remaining text becomes a single chunk.
"""

import json
import os
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docferry.llm.arrays import (
    BATCH_BYTES,
    split_segments,
    map_texts,
    segment_sums,
    to_struct_array,
    to_utf8_buffer,
    expand_struct,
)
from docferry.llm.unigram import WHITESPACE_MARKER, pieces_cross_words

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 4096
_LOOKAHEAD_CHARS = 4


class Chunk(NamedTuple):
    start: int
    end: int
    ids: list[int]
    word_starts: dict[int, int]
    """Maps each word's character offset in the full text to the index of its first token."""


class JsonVocabulary:
    """Wraps a `tokenizers` definition with truncation, padding and BOS/EOS tokens disabled."""

    def __init__(self, content: bytes):
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        disabled_options = dict.fromkeys(["truncation", "padding", "post_processor"])
        definition = json.loads(content) | disabled_options
        self._tokenizer = Tokenizer.from_str(json.dumps(definition))
        added_tokens = definition.get("added_tokens") or []
        self.margin = _LOOKAHEAD_CHARS + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        self.restarts_at_spaces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not definition.get("normalizer")
            and not any(
                " " in t["content"] or t["lstrip"] or t["rstrip"] for t in added_tokens
            )
        )

    def counts(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoded = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        offsets = encoded.offsets
        first_token_indices = np.flatnonzero(
            np.diff(encoded.word_ids, prepend=-1)
        ).tolist()
        return Chunk(
            start,
            end,
            encoded.ids,
            {start + offsets[i][0]: i for i in first_token_indices},
        )


class PieceVocabulary:
    """Wraps a `sentencepiece` model. Words start at the first in a run of whitespace markers."""

    margin = _LOOKAHEAD_CHARS
    restarts_at_spaces = False

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._has_words = not pieces_cross_words(pieces)

    def counts(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoded = self._processor.encode_as_offset_mapping(text[start:end])
        pieces = encoded["pieces"]
        offsets = encoded["offsets"]
        word_starts = {
            start + offsets[i][0]: i
            for i in range(1, len(pieces) if self._has_words else 0)
            if pieces[i].startswith(WHITESPACE_MARKER)
            and not pieces[i - 1].endswith(WHITESPACE_MARKER)
        }
        return Chunk(start, end, encoded["ids"], word_starts)


Vocabulary = JsonVocabulary | PieceVocabulary


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens` to every row, matching the tokenizer library's count for the full text.

    `tokenizer_path` is a `tokenizers` .json or `sentencepiece` .model file and only needs to be
    readable on the driver. BOS and EOS tokens are not counted, and special tokens that appear
    literally in the text get the library's default handling. Null and empty texts have zero
    tokens. No shuffle is required.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    path = Path(tokenizer_path)
    vocabulary_cls = {".json": JsonVocabulary, ".model": PieceVocabulary}[path.suffix]
    # Workers reuse broadcast values across tasks, so caching the counter there avoids reloading it.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"content": path.read_bytes()}
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        if "counter" not in broadcast_state.value:
            vocabulary = vocabulary_cls(broadcast_state.value["content"])
            broadcast_state.value["counter"] = _CachingTokenCounter(
                vocabulary, chunk_chars, overlap_chars
            )
        return broadcast_state.value["counter"].count(texts)

    return expand_struct(
        docs, map_texts("text", count_batch, "n_tokens bigint", BATCH_BYTES)
    )


def iter_token_ids(
    vocabulary: Vocabulary, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text in consecutive, non-overlapping batches."""
    left = vocabulary.chunk(text, 0, chunk_chars)
    next_token_index, overlap = 0, overlap_chars
    while left.end < len(text):
        right = vocabulary.chunk(
            text, left.end - overlap, left.end + chunk_chars - overlap_chars
        )
        boundary = _find_stable_boundary(
            left, right, next_token_index, vocabulary.margin
        )
        if boundary is None:
            left = vocabulary.chunk(text, left.start, left.end + overlap)
            overlap *= 2
        else:
            yield left.ids[next_token_index : left.word_starts[boundary]]
            left = right
            next_token_index = right.word_starts[boundary]
            overlap = overlap_chars
    yield left.ids[next_token_index:]


def _find_stable_boundary(
    left: Chunk, right: Chunk, next_token_index: int, margin: int
) -> int | None:
    """Return the first shared word start whose word is at least `margin` from the chunk edges."""
    candidates = [
        offset
        for offset in left.word_starts
        if right.start + margin <= offset <= left.end - margin
    ]
    shared_starts = (
        offset for offset in candidates[:-1] if offset in right.word_starts
    )
    return next(
        (
            offset
            for offset in shared_starts
            if left.word_starts[offset] >= next_token_index
        ),
        None,
    )


class _CachingTokenCounter:
    """Per-worker token counter with a bounded cache of token counts by word."""

    def __init__(self, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int):
        self._vocabulary = vocabulary
        self._sizes = (chunk_chars, overlap_chars)
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        is_long = pc.utf8_length(texts).to_numpy() > self._sizes[0]
        counts = np.zeros(len(texts), np.int64)
        counts[~is_long] = self._count_single_chunks(texts.filter(~is_long))
        for i in np.flatnonzero(is_long):
            token_batches = iter_token_ids(
                self._vocabulary, texts[i].as_py(), *self._sizes
            )
            counts[i] = sum(map(len, token_batches))
        return to_struct_array(n_tokens=counts)

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in texts that fit in a single chunk.

        If the tokenizer always starts a word at a space following printable ASCII, each distinct
        word is encoded only once.
        """
        if not self._vocabulary.restarts_at_spaces:
            return self._vocabulary.counts(texts.to_pylist())
        data, offsets = to_utf8_buffer(texts)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        words = split_segments(data, offsets, is_word_start)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)

        counts = np.fromiter(
            map(self._known.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(counts < 0)
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            counts[batch] = self._vocabulary.counts(distinct_words[batch].tolist())
        recurring = cache_misses[np.bincount(words.codes)[cache_misses] > 1][
            : MAX_CACHED_WORDS - len(self._known)
        ]
        self._known.update(
            zip(distinct_words[recurring], counts[recurring].tolist(), strict=True)
        )
        return segment_sums(counts[words.codes], words.bounds)
