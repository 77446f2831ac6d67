"""Toxic span detection with a token-level conditional random field (CRF).

A token is a lowercased run of letters and digits. Its score is the sum of the weights of its
hashed features: the word, its prefix and suffix character n-grams, and the two adjacent words.

`fit_tagger` trains on token-level labels. `fit_toxicity` has only document-level labels and treats
the token labels as latent: a toxic token never appears in a clean document, while any other token
appears in a toxic document at the base rate for all tokens. The CRF is fitted to the expected tags
under this assumption, using full texts from both classes.
"""

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, isnull, make_valid_utf8, size, xxhash64

from docferry.llm import crf
from docferry.llm.arrays import (
    GOLDEN_RATIO_64,
    EncodedWords,
    lengths_to_offsets,
    hash_strings,
    to_list_array,
    map_texts,
    owners,
    mix64,
    iter_slices,
    from_utf8_buffer,
    to_struct_array,
    to_utf8_buffer,
    expand_struct,
)
from docferry.llm.labels import sample_labelled_documents
from docferry.llm.logistic import fit_logistic_regression, sigmoid
from docferry.plans.scratch import scratch_scope

LEADING_CHARS = (3, 4, 5, 6, 7)
TRAILING_CHARS = (4,)
PASSAGE_TOKENS = 200
"""Sliding window size in tokens. A text's severity is that of its most toxic window."""

# The L1 penalty for all features, followed by the L2 penalties for a token's own features, its
# neighbour features and the transitions.
_SPARSITY = 1.0
_OWN_PENALTY = 0.02
_NEIGHBOUR_PENALTY = 2.0
_TRANSITION_PENALTY = 10.0

# Upweight clean tokens so that only words strongly associated with toxic texts are flagged.
_CLEAN_WEIGHT = 2.0

# Initialise the bias high enough that every word still has a gradient.
_FIRST_BIAS = -2.0
_UNCHAINED_STEPS = 60
_CHAINED_STEPS = 12

_CERTAIN = 60.0
_SUREST = 0.999
_REPEAT_TOKENS = 4
_PART_TOKENS = 1 << 18

# Latin-1, general and CJK punctuation in UTF-8: (lead byte, second byte min, max, byte length).
_PUNCTUATION = ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3))
_RESULT = "score double, spans array<struct<start: bigint, end: bigint, score: double>>"


class Tokens(NamedTuple):
    words: EncodedWords
    starts: np.ndarray
    ends: np.ndarray
    """Byte offsets into the concatenated texts."""


class ToxicityTagger(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    """Feature hashes in ascending order, and their weights. Unknown features have weight 0."""

    bias: float
    transitions: np.ndarray
    calibration: tuple[float, float] = (np.inf, 0.0)
    """Intercept and slope mapping `_compute_severity` to log odds that a text with spans is toxic."""

    def marginals(self, words: EncodedWords) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        weights = _looked_up(
            feature_hashes(words.distinct), self.features, self.weights
        )
        scores = _scores(_context_weights(weights), words)
        return crf.marginals(scores + self.bias, words.bounds, self.transitions)

    def assess(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        words = tokens.words
        text_indices = owners(tokens.words.bounds)
        toxic_probs = self.marginals(words)
        intercept, slope = self.calibration
        score = sigmoid(
            intercept + slope * _compute_severity(toxic_probs, words.bounds)
        )
        score *= _segment_max(toxic_probs, words.bounds)

        hits = np.flatnonzero(toxic_probs >= 0.5)
        is_span_start = (np.diff(hits, prepend=-2) > 1) | (
            np.diff(text_indices[hits], prepend=-1) > 0
        )
        first_tokens = hits[is_span_start]
        last_tokens = hits[np.roll(is_span_start, -1)]
        data, offsets = to_utf8_buffer(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(offsets[text_indices[first_tokens]])
        spans = to_struct_array(
            start=to_char_offsets(tokens.starts[first_tokens]) - text_starts,
            end=to_char_offsets(tokens.ends[last_tokens]) - text_starts,
            score=np.maximum.reduceat(toxic_probs[hits], np.flatnonzero(is_span_start)),
        )
        return to_struct_array(
            score=score,
            spans=to_list_array(np.searchsorted(first_tokens, words.bounds), spans),
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    docs_per_class: int = 3_000,
) -> ToxicityTagger:
    """Fit a tagger on up to `docs_per_class` documents from each class: toxic (1) and clean (0).

    This is the only size limit: texts are collected to the driver and used without truncation.
    Null labels are ignored, and an id with both labels is treated as toxic. If either class has no
    tokens, every text scores approximately 0.
    """
    sample = sample_labelled_documents(docs, labels, label, docs_per_class)
    sample = sample.withColumn("text", make_valid_utf8("text")).toArrow().sort_by("lot")
    return fit_tagger_from_texts(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)
    )


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Add the toxicity `score` and toxic `spans` to every row.

    A span is a run of tokens with marginals of at least 0.5, covering code points [`start`, `end`).
    The score is the text's highest marginal multiplied by the calibrated probability that a text
    of that severity is toxic, so clean text does not dilute it. Null texts and texts without tokens
    score 0. No shuffle is required, and task memory scales with the longest text.
    """
    return expand_struct(docs, map_texts("text", tagger.assess, _RESULT))


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    score = map_texts(
        "text", lambda texts: tagger.assess(texts).field("score"), "double"
    )
    return docs.filter(score < threshold)


def fit_tagger_from_texts(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityTagger:
    """Fit a tagger from document-level labels, treating token labels as latent.

    Duplicate passages are downweighted to count once in total, so harmless words in a heavily
    duplicated toxic text are not learned as toxic.
    """
    words = _concat_words(
        [tokenize(batch).words for batch in iter_slices(texts)]
        or [tokenize(texts).words]
    )
    pa.default_memory_pool().release_unused()
    in_toxic_doc = np.repeat(is_toxic, np.diff(words.bounds))
    token_weights = _inverse_context_frequency(words)
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return _make_null_tagger()
    base_rate = token_weights[in_toxic_doc].sum() / token_weights.sum()
    token_weights[~in_toxic_doc] *= _CLEAN_WEIGHT
    tagger = _fit_crf(words, in_toxic_doc, token_weights, -np.log(base_rate))

    severity = np.concatenate(
        [
            _compute_severity(
                tagger.marginals(_compact_dictionary(batch)), batch.bounds
            )
            for _, batch in _split_into_batches(words)
        ]
    )
    if not (has_spans := severity > 0).any():
        return tagger
    # Centre the severity so that its coefficient is zero if every text with spans is toxic.
    mean_severity = severity[has_spans].mean()
    design_matrix = np.column_stack([np.ones(len(severity)), severity - mean_severity])
    intercept, slope = fit_logistic_regression(
        design_matrix[has_spans], is_toxic[has_spans]
    )
    slope = max(slope, 0.0)
    return tagger._replace(calibration=(intercept - mean_severity * slope, slope))


def fit_tagger(sequences: DataFrame, n_sequences: int = 20_000) -> ToxicityTagger:
    """Fit a tagger on up to `n_sequences` untruncated rows of `tokens` and boolean `tags`.

    Rows with nulls or mismatched array lengths are ignored. If no token is tagged toxic, the
    resulting tagger detects nothing.
    """
    tokens, tags = col("tokens"), col("tags")
    has_nulls = exists(tokens, isnull) | exists(tags, isnull)
    is_valid = ~has_nulls & (size(tokens) == size(tags))
    hash_ordered_df = (
        sequences.filter(is_valid).select(tokens, tags).orderBy(xxhash64(tokens, tags))
    )
    sample = hash_ordered_df.limit(n_sequences).toArrow().combine_chunks()
    labels = pc.list_flatten(sample["tags"]).to_numpy().astype(bool)
    if not labels.any():
        return _make_null_tagger()
    encoded = pc.utf8_lower(
        pc.list_flatten(sample["tokens"]).combine_chunks()
    ).dictionary_encode()
    offsets = lengths_to_offsets(pc.list_value_length(sample["tokens"]).to_numpy())
    words = EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return _fit_crf(words, labels, np.ones(len(labels)), _CERTAIN)


def feature_hashes(words: pa.Array) -> np.ndarray:
    """Return a row of 32-bit hashes per feature, ending with the word as left and right neighbour."""
    word_hashes = hash_strings(words)
    affix_slices = [*((0, n) for n in LEADING_CHARS), *((-n,) for n in TRAILING_CHARS)]
    ngram_hashes = (
        hash_strings(pc.utf8_slice_codeunits(words, *bounds)) for bounds in affix_slices
    )
    rows = enumerate(chain([word_hashes], ngram_hashes, [word_hashes, word_hashes]))
    return np.stack(
        [mix64(hashes + np.uint64(row)).astype(np.uint32) for row, hashes in rows]
    )


def tokenize(texts: pa.Array) -> Tokens:
    data, offsets = to_utf8_buffer(texts)
    in_token = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])[
        data
    ]
    for lead_byte, low, high, length in _PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= low) & (data[positions + 1] <= high)
        ]
        in_token[positions[:, None] + np.arange(length)] = False

    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    encoded = from_utf8_buffer(
        data[in_token], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
    codes = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]
    return Tokens(
        EncodedWords(lowercased.dictionary, codes, np.searchsorted(starts, offsets)),
        starts,
        ends,
    )


def _fit_crf(
    words: EncodedWords,
    is_positive: np.ndarray,
    token_weights: np.ndarray,
    logit_offset: float,
) -> ToxicityTagger:
    """Fit a tagger by maximising the likelihood of the labels, weighted by `token_weights`.

    A positive label adds `logit_offset` to a token's log odds; all other tokens are clean. The
    tokens' own features are fitted first, with the latent tags marginalised out. The full CRF is
    then fitted to the resulting expected tags. If it were fitted to the labels directly, its
    transitions would learn to tag entire documents as toxic.
    """
    hashes, feature_indices = _index_repeated_features(words)
    n_words = len(words.distinct)
    # Parameter vector layout: the feature weights, the bias, then the four transition weights.
    l2_penalties = np.repeat(
        [_OWN_PENALTY, 0.0, _TRANSITION_PENALTY], [len(hashes), 1, 4]
    )
    l2_penalties[feature_indices[-2:]] = _NEIGHBOUR_PENALTY
    l1_penalties = np.repeat(
        [token_weights.sum() * len(feature_indices), _SPARSITY, 0.0],
        [1, len(hashes) - 1, 5],
    )

    def assemble_gradient(
        params: np.ndarray, context_grad: np.ndarray, transition_grad: np.ndarray
    ) -> np.ndarray:
        word_feature_grad = np.repeat(
            context_grad, [len(feature_indices) - 2, 1, 1], axis=0
        )
        feature_grad = np.bincount(
            feature_indices.ravel(), word_feature_grad.ravel(), len(hashes)
        )
        return (
            np.concatenate(
                [feature_grad, [context_grad[0].sum()], transition_grad.ravel()]
            )
            - l2_penalties * params
        )

    positive_counts = np.bincount(words.codes, token_weights * is_positive, n_words)
    total_counts = np.bincount(words.codes, token_weights, n_words)

    def compute_unary_gradient(params: np.ndarray) -> np.ndarray:
        scores = _context_weights(params[feature_indices])[0] + params[-5]
        context_grad = np.zeros((3, n_words))
        context_grad[0] = positive_counts * sigmoid(
            scores + logit_offset
        ) - total_counts * sigmoid(scores)
        return assemble_gradient(params, context_grad, np.zeros(4))

    initial_params = np.repeat([0.0, _FIRST_BIAS, 0.0], [len(hashes), 1, 4])
    initial_params = crf.maximize_rprop(
        compute_unary_gradient, initial_params, _UNCHAINED_STEPS, l1_penalties
    )
    posteriors = sigmoid(
        _context_weights(initial_params[feature_indices])[0]
        + initial_params[-5]
        + logit_offset
    )

    def compute_crf_gradient(params: np.ndarray) -> np.ndarray:
        context_weights = _context_weights(params[feature_indices])
        transitions = params[-4:].reshape(2, 2)
        context_grad = np.zeros((3, n_words))
        transition_grad = np.zeros((2, 2))
        for token_slice, batch in _split_into_batches(words):
            scores = _scores(context_weights, batch) + params[-5]
            tags = posteriors[batch.codes] * is_positive[token_slice]
            gradients = crf.compute_gradients(
                scores, batch.bounds, transitions, tags, token_weights[token_slice]
            )
            for total, codes in zip(context_grad, _context_codes(batch)):
                total += np.bincount(codes, gradients[0], n_words + 1)[:-1]
            transition_grad += gradients[1]
        return assemble_gradient(params, context_grad, transition_grad)

    params = crf.maximize_rprop(
        compute_crf_gradient, initial_params, _CHAINED_STEPS, l1_penalties
    )
    nonzero = np.flatnonzero(params[:-5])
    return ToxicityTagger(
        hashes[nonzero], params[nonzero], params[-5], params[-4:].reshape(2, 2)
    )


def _index_repeated_features(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of repeated features, and each word's indices into them.

    Features that occur only once would overfit, so they all map to index 0, which has weight 0.
    """
    hashes = feature_hashes(words.distinct)
    is_repeated = np.bincount(words.codes, minlength=len(words.distinct)) > 1
    sorted_hashes = np.sort(np.append(hashes, hashes[:, is_repeated]))
    repeated = np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    return np.pad(repeated, (1, 0)), _looked_up(
        hashes, repeated, np.arange(len(repeated)) + 1
    )


def _make_null_tagger() -> ToxicityTagger:
    return ToxicityTagger(
        np.zeros(0, np.uint32), np.zeros(0), -np.inf, np.zeros((2, 2))
    )


def _context_weights(weights: np.ndarray) -> np.ndarray:
    """Return each word's contribution to the scores of the current, next and previous tokens."""
    return np.stack([weights[:-2].sum(axis=0), *weights[-2:]])


def _context_codes(words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the current, previous and next token codes, padding with the vocabulary size."""
    prev_codes = np.roll(words.codes, 1)
    next_codes = np.roll(words.codes, -1)
    is_nonempty = np.diff(words.bounds) > 0
    prev_codes[words.bounds[:-1][is_nonempty]] = len(words.distinct)
    next_codes[words.bounds[1:][is_nonempty] - 1] = len(words.distinct)
    return words.codes, prev_codes, next_codes


def _scores(context_weights: np.ndarray, words: EncodedWords) -> np.ndarray:
    return sum(
        np.append(weights, 0.0)[codes]
        for weights, codes in zip(context_weights, _context_codes(words))
    )


def _compute_severity(toxic_probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, per text, log1p of the surprisal that all span tokens in its worst window are clean."""
    hits = np.flatnonzero(toxic_probs >= 0.5)
    prefix_sums = np.append(
        0, np.cumsum(-np.log1p(-np.minimum(toxic_probs[hits], _SUREST)))
    )
    text_starts = offsets[np.searchsorted(offsets, hits, "right") - 1]
    window_starts = np.searchsorted(
        hits, np.maximum(hits - PASSAGE_TOKENS + 1, text_starts)
    )
    return np.log1p(
        _segment_max(
            prefix_sums[1:] - prefix_sums[window_starts], np.searchsorted(hits, offsets)
        )
    )


def _segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(np.append(values, 0), offsets[:-1]) * (
        np.diff(offsets) > 0
    )


def _inverse_context_frequency(words: EncodedWords) -> np.ndarray:
    """Return, per token, the inverse count of the more frequent n-gram ending or starting at it."""
    word_hashes = hash_strings(words.distinct).astype(np.uint32)
    ngram_hashes = np.zeros(len(words.codes), np.uint32)
    for shift in range(_REPEAT_TOKENS):
        ngram_hashes *= GOLDEN_RATIO_64.astype(np.uint32)
        ngram_hashes += np.roll(word_hashes[words.codes], shift)
    sorted_hashes = np.sort(ngram_hashes)
    repeated, n_duplicates = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], return_counts=True
    )
    ngram_counts = 1 + _looked_up(
        ngram_hashes, repeated, n_duplicates.astype(np.float32)
    )
    return 1 / np.maximum(ngram_counts, np.roll(ngram_counts, 1 - _REPEAT_TOKENS))


def _looked_up(
    query_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up the value of each query key, returning 0 for missing keys."""
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.pad(values, (0, 1))[indices] * (
        np.pad(sorted_keys, (0, 1))[indices] == query_keys
    )


def _concat_words(batches: Sequence[EncodedWords]) -> EncodedWords:
    encoded = pa.chunked_array(
        pa.DictionaryArray.from_arrays(b.codes, b.distinct) for b in batches
    )
    encoded = encoded.unify_dictionaries().combine_chunks()
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(batch.bounds) for batch in batches])
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _split_into_batches(words: EncodedWords) -> list[tuple[slice, EncodedWords]]:
    """Split at text boundaries into (token slice, batch) pairs to keep intermediate arrays small."""
    is_batch_start = np.diff(words.bounds[:-1] // _PART_TOKENS, prepend=-1) > 0
    batches = []
    for start, end in pairwise([*np.flatnonzero(is_batch_start), len(is_batch_start)]):
        offsets = words.bounds[start : end + 1]
        token_slice = slice(offsets[0], offsets[-1])
        batches.append(
            (
                token_slice,
                EncodedWords(
                    words.distinct, words.codes[token_slice], offsets - offsets[0]
                ),
            )
        )
    return batches


def _compact_dictionary(words: EncodedWords) -> EncodedWords:
    used_codes, codes = np.unique(words.codes, return_inverse=True)
    return EncodedWords(words.distinct.take(used_codes), codes, words.bounds)
