"""A toxicity classifier with counterfactual regularisation.

The model is a logistic regression on the words and word stems of the full text. Its weights are sparse and
non-negative, so benign padding cannot dilute abuse, and long benign texts do not accumulate a high score. Feature
dropout is applied to toxic examples so that each abusive word learns its own weight.

Labelled data tends to mention some groups mostly in abusive text, so a naive classifier learns that their names are
toxic. To counter this, each identity term in a labelled sentence is swapped for every other term in its category,
and the squared logit difference is added to the loss (counterfactual logit pairing, Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from lanewise.functions.columns import column
from lanewise.llm.batches import apply_text_kernel, iter_slices
from lanewise.llm.fitting import SPARSE_ROW_TYPE, SparseRows, minimize, sigmoid
from lanewise.llm.samples import SampleLimits, sample_labelled_docs
from lanewise.llm.words import Words

THRESHOLD = 0.7

# Neutral, lowercase names for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
    ),
    ("mexican", "chinese", "indian", "american", "nigerian", "russian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

MAX_FEATURES = 1 << 15
MAX_SWAPS = 50_000

_DROPOUT_COPIES = 8
_SWAPS_PER_BATCH = 4096
_STEM_BYTES = (4, 5, 6, 7)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SYMBOL = r"[^\x00-\x7f\pL\pN\pM]"
# Matches one sentence; long sentences are split into chunks of at most 60 words.
_SENTENCE = re.compile(r"(?:[^\s.!?]+[^\S\n]*){1,60}")
# Critical value of the likelihood-ratio (G-test) statistic at p = 0.01.
_MIN_EVIDENCE = 6.63
# The L1 penalty grows as the G statistic falls below this, so spurious features cannot compensate for dropout.
_STRONG_EVIDENCE = 50.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: one weight per feature hash in ``vocabulary``, plus a bias term."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the minimum score."""

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.bias
                    + _extract_features(texts, self.vocabulary).times(self.weights)
                )
            )

        return apply_text_kernel(text, lambda: kernel, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
    l1_penalty: float = 0.1,
    dropout: float = 0.3,
    limits: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the classifier on a sample, capped by ``limits``, of the documents labelled 0 or 1 in ``labels``.

    Spark selects the ``MAX_FEATURES`` features most associated with toxicity and samples up to ``MAX_SWAPS`` swapped
    sentences; the weights are then fitted in numpy. Null labels are ignored, and conflicting labels resolve to
    toxic. If either class is missing, every text scores the smoothed toxic rate, or 0.5 when there are no labels.
    """
    sample = sample_labelled_docs(docs, labels, label_col, limits, id_col, text_col)
    sample = sample.select(
        make_valid_utf8("text").alias("text"),
        (col("label").cast("int") > 0).alias("toxic"),
    )
    vocabulary, g_statistics = _select_significant_features(sample)
    feature_penalties = l1_penalty * (1 + _STRONG_EVIDENCE / g_statistics)

    def featurize(col_name: str) -> Column:
        return apply_text_kernel(
            col_name,
            lambda: lambda texts: _extract_features(texts, vocabulary).to_arrow(),
            SPARSE_ROW_TYPE,
        )

    sort_key = xxhash64("*").alias("order")
    examples = (
        sample.select(sort_key, "toxic", featurize("text").alias("text"))
        .toArrow()
        .sort_by("order")
    )
    swaps = sample.select("text").mapInArrow(
        partial(_generate_identity_swaps, identity_terms),
        "original string, swapped string",
    )
    swaps = swaps.select(sort_key, "*").orderBy("order").limit(MAX_SWAPS)
    swaps = swaps.select(
        featurize("original").alias("original"), featurize("swapped").alias("swapped")
    ).toArrow()

    features, original, swapped = map(
        SparseRows.from_arrow, (examples["text"], swaps["original"], swaps["swapped"])
    )
    targets = examples["toxic"].to_numpy().astype(float)
    num_features = len(vocabulary)
    copies = np.where(targets, _DROPOUT_COPIES, 1)
    row_indices = np.repeat(np.arange(len(targets)), copies)
    dropout_features = features.thinned(row_indices, 1 - dropout * targets[row_indices])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # Parameterise the weights as squares to keep them non-negative and make the L1 penalty smooth.
        bias, sqrt_weights = params[0], params[1:]
        weights = sqrt_weights**2
        loss, bias_grad, residuals = _log_loss(
            bias,
            dropout_features.times(weights),
            targets[row_indices],
            1 / copies[row_indices],
        )
        logit_diffs = original.times(weights) - swapped.times(weights)
        swap_grad = original.transposed_times(
            logit_diffs, num_features
        ) - swapped.transposed_times(logit_diffs, num_features)
        weight_grad = (
            dropout_features.transposed_times(residuals, num_features)
            + 2 * swap_penalty * swap_grad
            + feature_penalties
        )
        return (
            loss
            + swap_penalty * logit_diffs @ logit_diffs
            + feature_penalties @ weights,
            np.append(bias_grad, 2 * sqrt_weights * weight_grad),
        )

    weights = minimize(objective, np.append(0.0, np.full(num_features, 0.1)))[1:] ** 2
    # Dropout inflates the number of toxic texts with no active features, so refit the bias without it.
    weighted_sums = features.times(weights)
    (bias,) = minimize(
        lambda params: _log_loss(params[0], weighted_sums, targets, 1.0)[:2],
        np.zeros(1),
    )
    is_active = weights > 1e-3
    return ToxicityModel(vocabulary[is_active], weights[is_active], float(bias))


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns; ``predicted`` is 1 at or above the threshold."""
    scored = docs.withColumn("score", model.score(column(text_col)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and including duplicates."""
    return docs.filter(model.score(column(text_col)) < threshold)


def _log_loss(
    bias: float,
    weighted_sums: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray | float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted log loss and its gradients with respect to ``bias`` and ``weighted_sums``.

    One pseudo-observation (an empty text labelled 0.5) keeps the optimal bias finite when a class is missing.
    """
    logits = bias + weighted_sums
    residuals = sample_weights * (sigmoid(logits) - targets)
    loss = (
        np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
        + np.logaddexp(0, bias)
        - bias / 2
    )
    return loss, np.array([residuals.sum() + sigmoid(bias) - 0.5]), residuals


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature hash and word hash of every word and stem, ignoring case and punctuation."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL, " "),
        _IS_WORD_BYTE,
    )
    word_hashes = words.hashes()
    stems = [words.stem_hashes(length) for length in _STEM_BYTES]
    word_indices = np.concatenate(
        [np.arange(len(word_hashes)), *(indices for indices, _ in stems)]
    )
    hashes = np.concatenate([word_hashes, *(hashes for _, hashes in stems)])
    return (
        words.owners()[word_indices],
        hashes.view(np.int64),
        word_hashes[word_indices].view(np.int64),
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    text_indices, hashes, _ = _extract_feature_occurrences(texts)
    feature_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocabulary = np.flatnonzero(feature_indices >= 0)
    counts = SparseRows.counting(
        text_indices[in_vocabulary], feature_indices[in_vocabulary], len(texts)
    )
    return replace(counts, values=1 + np.log(counts.values))


def _select_significant_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and G statistics of the features that are significantly more common in toxic texts."""
    total, toxic_total = sample.agg(count("*"), count_if("toxic")).first()
    if not 0 < toxic_total < total:
        return np.empty(0, np.int64), np.empty(0)
    schema = "feature bigint, toxic boolean, texts bigint, word bigint, has_more_words boolean"
    counts = (
        sample.mapInArrow(_count_document_frequencies, schema)
        .groupBy("feature")
        .agg(
            F.sum("texts").alias("texts"),
            expr("sum(texts) FILTER (WHERE toxic) AS hits"),
            expr(
                "min(word) = feature OR min(word) < max(word) OR any(has_more_words) AS is_useful"
            ),
        )
        # Drop stems seen in only one word: they are redundant with that word and could also match benign words.
        .filter("is_useful")
    )
    doc_freq = col("texts")
    toxic_freq = col("hits")
    toxic_rate = toxic_total / total

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    g_statistic = g_test_term(toxic_freq, doc_freq * toxic_rate) + g_test_term(
        doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)
    )
    significant = counts.filter(
        (toxic_freq > doc_freq * toxic_rate) & (g_statistic >= _MIN_EVIDENCE)
    )
    ranked = significant.select("feature", g_statistic.alias("evidence")).orderBy(
        desc("evidence"), "feature"
    )
    top_features = ranked.limit(MAX_FEATURES).toArrow()
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                text_indices, hashes, word_hashes = _extract_feature_occurrences(texts)
                encoded = pa.array(hashes).dictionary_encode()
                codes = encoded.indices.to_numpy()
                representative_words = np.empty(len(encoded.dictionary), np.int64)
                representative_words[codes] = word_hashes
                yield pa.record_batch(
                    {
                        "feature": encoded.dictionary,
                        "toxic": np.full(len(representative_words), is_toxic),
                        "texts": np.bincount(
                            SparseRows.counting(
                                text_indices, codes, len(texts)
                            ).features
                        ),
                        "word": representative_words,
                        "has_more_words": np.bincount(
                            codes, word_hashes != representative_words[codes]
                        )
                        > 0,
                    }
                )


def _generate_identity_swaps(
    identity_terms: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counterfactual sentence pairs, swapping each identity term for every other term in its category."""
    replacements = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    term_regex = re.compile(rf"\b(?:{'|'.join(map(re.escape, replacements))})\b")
    for batch in batches:
        texts = pc.utf8_lower(batch["text"])
        pairs = (
            {
                "original": sentence,
                "swapped": sentence[: match.start()]
                + replacement
                + sentence[match.end() :],
            }
            for text in texts.filter(
                pc.match_substring_regex(texts, term_regex.pattern)
            ).to_pylist()
            for sentence in dict.fromkeys(_SENTENCE.findall(text))
            for match in term_regex.finditer(sentence)
            for replacement in replacements.get(match[0], ())
        )
        while chunk := list(islice(pairs, _SWAPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)
