"""SentencePiece unigram encoding (Viterbi search) and decoding.

The model's pieces are stored in a double-array trie keyed by their UTF-8 bytes. A text is encoded
as the sequence of pieces with the highest total log score. An out-of-vocabulary character falls
back to one piece per byte, or to the unknown piece if the model has no byte pieces.

Texts are not normalised, and the whitespace marker is matched as a space. With byte fallback,
every text therefore round-trips exactly, even if it contains the marker character itself.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from docferry.functions.columns import ColumnOrName, column
from docferry.llm.arrays import (
    lengths_to_offsets,
    split_segments,
    to_list_array,
    map_texts,
    to_struct_array,
    to_utf8_buffer,
    expand_struct,
)

# SentencePiece's whitespace marker, its decoded text for the unknown piece, and the penalty it
# subtracts from the minimum score for an unknown character.
WHITESPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_NO_ID = -1
_IDS_PER_SLICE = 1 << 20


class DoubleArrayTrie(NamedTuple):
    """A trie where byte b moves state s to `t = base[s] + b` if `check[t] == s`. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        base, check, value = {}, {}, {}
        used = bytearray(b"\x01" * 256 + bytes(512))
        stack, search_start = [(0, 0, sorted(entries))], 0
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # A single child takes the first free slot; for several, search near the array's end.
            min_byte = min(children)
            slot = used.find(0, 0 if len(children) == 1 else search_start)
            while any(used[slot - min_byte + byte] for byte in children):
                slot = used.find(0, slot + 1)
            base[state], search_start = slot - min_byte, max(search_start, slot - 64)
            used.extend(bytes(max(0, slot + 768 - len(used))))
            for byte, group in children.items():
                used[base[state] + byte], check[base[state] + byte] = 1, state
                stack.append((base[state] + byte, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(used), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, _NO_ID), to_dense(value, _NO_ID))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> Iterator[tuple]:
        """Yield (length, starts, values) for all keys in `data` that end by `limits[start]`."""
        starts = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        length = 0
        while starts.size:
            next_states = self.base[states] + data[starts + length]
            is_valid = self.check[next_states] == states
            starts = starts[is_valid]
            states = next_states[is_valid]
            length = length + 1
            values = self.value[states]
            yield length, starts[values != _NO_ID], values[values != _NO_ID]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]


class UnigramModel:
    """A vocabulary of pieces with log scores.

    `scores` maps the ids of normal pieces to their scores, and `byte_ids` optionally lists the ids
    of the 256 byte pieces. Other ids are control pieces and decode to an empty string.
    """

    def __init__(
        self,
        pieces: list[str],
        scores: Mapping[int, float],
        unknown_id: int,
        byte_ids: list[int] | None = None,
        add_prefix_space: bool = True,
    ):
        id_to_bytes = {
            i: pieces[i].replace(WHITESPACE_MARKER, " ").encode() for i in scores
        }
        self._trie = DoubleArrayTrie.build(
            {piece_bytes: i for i, piece_bytes in id_to_bytes.items()}
        )
        self._scores = np.array([scores.get(i, 0.0) for i in range(len(pieces))])
        self._adds_space = add_prefix_space
        self._has_words = not pieces_cross_words(pieces[i] for i in scores)

        is_lead_byte = np.arange(256) & 0xC0 != 0x80
        unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._fallback_scores = np.where(is_lead_byte, unknown_score, 0.0)
        self._fallback_ids = np.int32(
            byte_ids or np.where(is_lead_byte, unknown_id, _NO_ID)
        )

        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(byte_ids or [])}
        id_to_bytes[unknown_id] = UNKNOWN_TEXT.encode()
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(len(pieces))], pa.binary()
        )
        self._unknown_id = unknown_id

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file. Only the driver needs the file.

        A BPE model stores merge ranks instead of log scores; see `as_log_scores`. The search then
        produces about as many ids as BPE merging would, though not always the same ones.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = list(range(len(model)))
        type_flags = zip(
            model.is_byte(ids), model.is_control(ids), model.is_unused(ids), strict=True
        )
        normal_ids = [
            i
            for i, flags in enumerate(type_flags)
            if not any(flags) and i != model.unk_id()
        ]
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        return cls(
            model.id_to_piece(ids),
            dict(
                zip(normal_ids, as_log_scores(model.get_score(normal_ids)), strict=True)
            ),
            model.unk_id(),
            byte_ids if model.is_byte(byte_ids[0]) else None,
            model.normalize("a").startswith(WHITESPACE_MARKER),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the highest-scoring ids for each text, searching each distinct word only once."""
        data, offsets = to_utf8_buffer(texts)
        if self._adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_word_start = (data == ord(" ")) & self._has_words
        is_word_start[1:] &= data[:-1] != ord(" ")
        words = split_segments(data, offsets, is_word_start)
        ids = self._best_paths(*to_utf8_buffer(words.distinct)).take(words.codes)
        return to_list_array(ids.offsets.to_numpy()[words.bounds], ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list. Null and out-of-range ids become unknown; invalid UTF-8, U+FFFD."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._unknown_id,
        )
        data, piece_offsets = to_utf8_buffer(self._spellings.take(flat_ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        prefix = b" " * self._adds_space
        texts = (
            data[low:high].tobytes().removeprefix(prefix)
            for low, high in pairwise(text_offsets)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run a backward Viterbi search, vectorised across all words."""
        size = len(data)
        positions = np.arange(size, dtype=np.int32)
        fallbacks = self._fallback_ids[data], self._fallback_scores[data]
        edges = [(positions, positions + 1, *fallbacks)]
        max_ends = positions + 1
        limits = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        for length, starts, ids in self._trie.matches(data, limits):
            edges.append((starts, starts + length, ids, self._scores[ids]))
            max_ends[starts] = starts + length
        starts, ends, ids, scores = map(np.concatenate, zip(*edges, strict=True))

        # Every path goes through the positions that no piece spans, so the segments between these
        # cut points are searched in parallel. `size` is the sentinel for the end of any segment.
        cut_points = np.append(
            0, np.flatnonzero(np.maximum.accumulate(max_ends) == positions + 1) + 1
        )
        segment_ends = np.repeat(cut_points[1:], np.diff(cut_points))[starts]
        ends[ends == segment_ends] = size
        distance = segment_ends - starts
        sort_keys = distance.astype(np.min_scalar_type(distance.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        scores = scores[order]

        best_scores = np.append(np.full(size, -np.inf), 0.0)
        for low, high in pairwise(lengths_to_offsets(np.bincount(distance))):
            np.maximum.at(
                best_scores,
                starts[low:high],
                scores[low:high] + best_scores[ends[low:high]],
            )
        # Break ties by taking the last edge, which is the longest.
        optimal_edges = np.flatnonzero(
            scores + best_scores[ends] == best_scores[starts]
        )
        best_edges = np.zeros(size, np.int64)
        np.maximum.at(best_edges, starts[optimal_edges], optimal_edges)

        on_path = np.zeros(size, bool)
        next_positions = ends[best_edges]
        cursors = cut_points[:-1]
        while cursors.size:
            on_path[cursors] = True
            cursors = next_positions[cursors]
            cursors = cursors[cursors != size]
        on_path &= ids[best_edges] != _NO_ID
        return to_list_array(
            lengths_to_offsets(on_path)[offsets], ids[best_edges[on_path]]
        )


def as_log_scores(scores: Sequence[float]) -> list[float]:
    """Convert a model's scores to log probabilities, without requiring a corpus.

    If all scores are integers, they are treated as negated ranks, and each piece's probability is
    inversely proportional to its rank (Zipf's law). Otherwise they are already log probabilities.
    """
    values = np.array(scores, float)
    if (values != np.round(values)).any():
        return values.tolist()
    ranks = np.searchsorted(np.sort(-values), -values) + 1
    return (-np.log(ranks * (1 / ranks).sum())).tolist()


def pieces_cross_words(pieces: Iterable[str]) -> bool:
    """Return whether any piece has a non-leading whitespace marker, and so can span two words."""
    return any(WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces)


def encode_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether decoding restores the text).

    A null or empty text has no ids and decodes to an empty string. Ties between encodings are
    broken in favour of longer leading pieces. No shuffle is required, and task memory scales with
    the longest text.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return to_struct_array(
            token_ids=ids,
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            round_trips=pc.equal(model.decode(ids), texts),
        )

    result_type = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    return expand_struct(docs, map_texts("text", encode, result_type))


def decode_pieces(ids: ColumnOrName, model: UnigramModel) -> Column:
    """Decode a column of token ids to text. A null or empty array gives an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * _IDS_PER_SLICE // max(1, len(batch.values)))
            yield from (
                model.decode(batch[i : i + step]) for i in range(0, len(batch), step)
            )

    return arrow_udf(decode, "string")(column(ids))
