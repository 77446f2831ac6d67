"""Document quality scoring with a line-level conditional random field (CRF).

Each non-blank line is classified as good or bad using its own features and those of its
neighbours. The length-weighted mean of the marginals gives the document's good share, which a
fitted logistic regression calibrates into the probability that the document is good.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docferry.llm import crf
from docferry.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    owners,
    segment_sums,
    split_words,
    to_struct_array,
    to_utf8_buffer,
    expand_struct,
)
from docferry.llm.labels import sample_labelled_documents
from docferry.llm.logistic import fit_logistic_regression, sigmoid
from docferry.plans.scratch import scratch_scope

# ASCII character classes whose frequencies are line features. All other bytes form one more class.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_N_FEATURES = len(_CHARACTER_CLASSES) + 7
_SENTENCE_ENDS = list(b".!?\"')")
_GOOD_THRESHOLD = 0.5
_RESULT_SCHEMA = (
    "score double, good_share double, n_lines bigint, bad_lines array<bigint>"
)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    """Zero-based line number of each line within its text, counting blank lines."""

    bounds: np.ndarray

    def in_context(self) -> np.ndarray:
        """Build the design matrix: an intercept plus current, previous and next line features.

        The first and last lines of a text use their own features for the missing neighbour.
        """
        line_idx = np.arange(len(self.lengths))
        text_idx = owners(self.bounds)
        prev_idx = np.maximum(line_idx - 1, self.bounds[text_idx])
        next_idx = np.minimum(line_idx + 1, self.bounds[text_idx + 1] - 1)
        return np.column_stack(
            [
                np.ones(len(line_idx)),
                *(self.features[i] for i in (line_idx, prev_idx, next_idx)),
            ]
        )

    def weighted_mean(self, values: np.ndarray) -> np.ndarray:
        """Average `values` per text, weighted by line length. Texts with no lines get 0."""
        sums = np.bincount(
            owners(self.bounds), values * self.lengths, len(self.bounds) - 1
        )
        return sums / np.maximum(segment_sums(self.lengths, self.bounds), 1)


class QualityModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray
    """Intercept and slope that map a document's good share to the log odds that it is good."""

    def assess(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        good_probs = crf.marginals(
            lines.in_context() @ self.weights, lines.bounds, self.transitions
        )
        good_share = lines.weighted_mean(good_probs)
        n_lines = np.diff(lines.bounds)
        is_bad = good_probs < 0.5
        return to_struct_array(
            score=sigmoid(self.calibration[0] + self.calibration[1] * good_share)
            * (n_lines > 0),
            good_share=good_share,
            n_lines=n_lines,
            bad_lines=to_list_array(
                lengths_to_offsets(is_bad)[lines.bounds], lines.numbers[is_bad]
            ),
        )


@scratch_scope()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    docs_per_class: int = 2_000,
) -> QualityModel:
    """Fit a quality model on up to `docs_per_class` documents per class: good (1) and bad (0).

    This is the only limit on the training set size. Executors extract features for every line of
    the sampled texts, and the driver collects the features rather than the texts. Lines inherit
    their document's label, except that a line in a bad document is relabelled good if it looks good
    in isolation, as boilerplate does. With no labels, any text with a non-blank line scores 0.5.
    """
    features_col = map_texts(
        "text",
        _build_line_feature_array,
        "features array<double>, lengths array<bigint>",
    )
    sample = expand_struct(
        sample_labelled_documents(docs, labels, label, docs_per_class), features_col
    )
    sample = sample.drop("text").toArrow().sort_by("lot")
    is_good = sample["label"].to_numpy().astype(bool)
    features, lengths = (
        pc.list_flatten(sample[name]).to_numpy() for name in LineFeatures._fields[:2]
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["lengths"]).to_numpy())
    lines = LineFeatures(
        features.reshape(-1, _N_FEATURES), lengths, np.arange(len(lengths)), offsets
    )

    features, inherited_labels = lines.in_context(), is_good[owners(lines.bounds)]
    line_features = features[:, : 1 + lines.features.shape[1]]
    predicted_good = (
        sigmoid(
            line_features @ fit_logistic_regression(line_features, inherited_labels)
        )
        > _GOOD_THRESHOLD
    )
    weights, transitions = crf.fit(
        lambda w: features @ w,
        lambda gradients: gradients @ features,
        np.full(features.shape[1], 0.1),
        lines.bounds,
        inherited_labels | predicted_good,
    )
    good_share = lines.weighted_mean(
        crf.marginals(features @ weights, lines.bounds, transitions)
    )
    calibration = fit_logistic_regression(
        np.column_stack([np.ones(len(good_share)), good_share]), is_good
    )
    return QualityModel(weights, transitions, calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, `good_share`, `n_lines` and `bad_lines` (line numbers) to every row.

    Scoring uses only the `text` column, without truncation. Null, empty and blank texts have no
    lines and score 0. No shuffle is required, and task memory scales with the longest text.
    """
    return expand_struct(docs, map_texts("text", model.assess, _RESULT_SCHEMA))


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features for every non-blank line.

    The features cover character class frequencies, the fractions of repeated and non-alphabetic
    words, line and mean word length, and whether the line ends in sentence punctuation.
    """
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.values)
    text_offsets = line_lists.offsets.to_numpy()
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    line_numbers = np.arange(len(trimmed)) - text_offsets[owners(text_offsets)]
    lines = trimmed.filter(is_non_blank)

    data, byte_offsets = to_utf8_buffer(lines)
    lengths = np.diff(byte_offsets)
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters)] = class_id
    bin_indices = (
        np.repeat(np.arange(len(lines)) * n_classes, lengths) + byte_to_class[data]
    )
    class_counts = np.bincount(bin_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )

    words = split_words(lines)
    n_words = np.diff(words.bounds)
    line_idx = owners(words.bounds)
    word_keys = line_idx << 32 | words.codes
    is_consecutive_repeat, is_repeat = (
        np.diff(keys, prepend=-1) == 0 for keys in (word_keys, np.sort(word_keys))
    )
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_flags = is_consecutive_repeat, is_repeat, ~has_letter[words.codes]
    features = np.column_stack(
        [
            np.sqrt(class_counts / lengths[:, None]),
            *(segment_sums(flags, words.bounds) / n_words for flags in word_flags),
            np.log(lengths) / 8,
            np.log(lengths / n_words) / 2,
            np.isin(data[byte_offsets[1:] - 1], _SENTENCE_ENDS),
        ]
    )
    return LineFeatures(
        features,
        lengths,
        line_numbers[is_non_blank],
        lengths_to_offsets(is_non_blank)[text_offsets],
    )


def _build_line_feature_array(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    features = to_list_array(lines.bounds * _N_FEATURES, lines.features.ravel())
    return to_struct_array(
        features=features, lengths=to_list_array(lines.bounds, lines.lengths)
    )
