"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a small latent vector, and each pair of terms in a text contributes the
dot product of their vectors. The model can therefore learn interactions that a linear model cannot,
such as an insult and a group name being toxic together although neither is toxic alone.

Terms are the words of a text and their prefixes, which act as stems shared by inflected forms.
A repeated term adds an extra feature, so repeated use can weigh more than a single occurrence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size, xxhash64

from clearwell.functions.arrays import (
    factorize,
    mix64,
    offsets,
    concat_ranges,
    find_run_starts,
)
from clearwell.llm.words import split_normalized_words, hash_words, per_text
from clearwell.storage.scratch import materialize, release

# Limits on the training sample: the number of labelled rows and their total number of terms.
MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000_000

_STEM_LETTERS = 4
_BATCH_ROWS = 32
_MIN_STEPS = 300
_WEIGHT_RATE, _FACTOR_RATE = 1.0, 0.1
_FACTOR_DECAY = 1e-3


@dataclass
class FactorizationMachine:
    """A model with a global ``bias``, plus a weight and a ``factors`` column per hashed term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        bags = _hash_terms(len(self.weights), texts)
        sizes = bags.value_lengths().to_numpy()
        return pa.array(self.forward(bags.flatten().to_numpy(), sizes)[0])

    def forward(
        self, terms: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probability and the sum of latent vectors for each bag of terms.

        Interactions are divided by the term count so they don't dominate the weights in long texts.
        """
        terms = terms.astype(np.intp)
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]

        def sum_by_bag(values: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(sizes))
            totals[non_empty] = np.add.reduceat(values, starts)
            return totals

        factor_sums = np.zeros((len(self.factors), len(sizes)))
        interactions = np.zeros(len(sizes))
        for factor_sum, factor in zip(factor_sums, self.factors):
            values = factor[terms]
            factor_sum += sum_by_bag(values)
            interactions += (factor_sum**2 - sum_by_bag(values**2)) / 2
        margin = (
            self.bias
            + sum_by_bag(self.weights[terms])
            + interactions / np.maximum(sizes, 1)
        )
        return np.exp(-np.logaddexp(0, -margin)), factor_sums


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    n_buckets: int = 1 << 20,
    rank: int = 4,
    epochs: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label (0 = clean).

    Training uses a random sample of at most ``max_examples`` labelled documents, downsampled if it
    exceeds ``max_terms`` terms. Null ids and labels are ignored, null text is treated as empty, and
    examples with the same terms and label are deduplicated. With no examples, every text scores 0.
    """
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    matched_df = valid_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample_df = matched_df.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id", "toxic"
    ).limit(max_examples)
    texts_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    terms = per_text(texts_df, n_buckets, _hash_terms, "array<int>")
    examples_df = materialize(texts_df.select("toxic", terms.alias("terms")).distinct())
    model = _train(
        *_collect_training_sample(examples_df, max_terms, seed),
        n_buckets,
        rank,
        epochs,
        seed,
    )
    release(examples_df)
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    documents: DataFrame, model: FactorizationMachine, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each row's full ``text`` is toxic.

    A null or empty text is scored from the bias alone.
    """
    score = per_text(documents, model, FactorizationMachine.score, "double")
    return documents.withColumn(output_col, score)


def _hash_terms(n_buckets: int, texts: pa.Array) -> pa.Array:
    """Hash each text's terms to even buckets; a repeated term also sets the next (odd) bucket."""
    words = split_normalized_words(texts)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, _STEM_LETTERS
    ).dictionary_encode()
    hashes = (
        hash_words(words.vocabulary),
        mix64(hash_words(stems.dictionary))[stems.indices.to_numpy()],
    )
    buckets = (np.stack(hashes) % (n_buckets // 2)).astype(np.int64) * 2
    keys = np.sort(
        buckets.take(words.codes, axis=1) + words.rows() * n_buckets, axis=None
    )
    keys[1:] += keys[1:] == keys[:-1]
    keys = keys[find_run_starts(keys)]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * n_buckets)
    return pa.ListArray.from_arrays(bounds, (keys % n_buckets).astype(np.int32))


def _collect_training_sample(
    examples: DataFrame, max_terms: int, seed: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect a bounded sample of term bags and labels to the driver in a deterministic order."""
    sample_hash = xxhash64(lit(seed), "terms", "toxic")
    n_terms = examples.agg(F.sum(size("terms"))).first()[0] or 1
    sample = (
        examples.filter(pmod(sample_hash, n_terms) < max_terms)
        .orderBy(sample_hash)
        .toArrow()
    )
    return sample["terms"].combine_chunks(), sample["toxic"].to_numpy()


def _train(
    bags: pa.ListArray,
    labels: np.ndarray,
    n_buckets: int,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize the logistic loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(seed)
    all_terms = bags.flatten().to_numpy()
    all_sizes = bags.value_lengths().to_numpy()
    factors = 0.05 * rng.standard_normal((rank, n_buckets), np.float32)
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    model = FactorizationMachine(np.log(odds), np.zeros(n_buckets, np.float32), factors)
    if not len(labels):
        model.bias = -np.inf
        return model

    learning_rates = _WEIGHT_RATE * _compute_term_relevance(
        all_terms, all_sizes, labels, n_buckets
    )
    weight_accum = np.ones(n_buckets)
    factor_accum = np.full(n_buckets, 1e-4)
    starts, bias_accum = offsets(all_sizes), 1.0
    n_epochs = max(epochs, _MIN_STEPS * _BATCH_ROWS // len(labels))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(n_epochs)]
    )
    for batch in np.array_split(shuffled_indices, len(shuffled_indices) // _BATCH_ROWS):
        sizes = all_sizes[batch]
        terms = all_terms[concat_ranges(starts[batch], sizes)]
        probability, factor_sums = model.forward(terms, sizes)
        error = probability - labels[batch]
        active_terms, term_codes = factorize(terms)

        def sum_by_term(bag_values: np.ndarray) -> np.ndarray:
            return np.bincount(term_codes, np.repeat(bag_values, sizes))

        bias_accum += error.sum() ** 2
        model.bias -= _WEIGHT_RATE * error.sum() / np.sqrt(bias_accum)
        weight_grad = sum_by_term(error)
        weight_accum[active_terms] += weight_grad**2
        model.weights[active_terms] -= (
            learning_rates[active_terms]
            * weight_grad
            / np.sqrt(weight_accum[active_terms])
        )
        if rank:
            pair_error, active_factors = (
                error / np.maximum(sizes, 1),
                factors[:, active_terms],
            )
            factor_grad = np.array(
                [sum_by_term(pair_error * factor_sum) for factor_sum in factor_sums]
            )
            factor_grad = factor_grad + active_factors * (
                _FACTOR_DECAY - sum_by_term(pair_error)
            )
            factor_accum[active_terms] += (factor_grad**2).mean(axis=0)
            factors[:, active_terms] = (
                active_factors
                - _FACTOR_RATE * factor_grad / np.sqrt(factor_accum[active_terms])
            )
    return model


def _compute_term_relevance(
    terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Score from 0 to 1 how well each term separates the classes, using a likelihood-ratio test.

    The score scales the learning rate of the term's weight. This favours a few discriminative words
    over the hundreds of rare ones that would let the model overfit a small sample.
    """
    doc_freq = np.zeros(n_buckets, np.int64)
    np.add.at(doc_freq, terms, 1)
    toxic_freq = np.bincount(terms[np.repeat(labels, sizes)], minlength=n_buckets)

    def loglik(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        class_counts = (positives, total - positives)
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1)) for n in class_counts
        )

    n_toxic, n_rows = labels.sum(), len(labels)
    gain = (
        loglik(toxic_freq, doc_freq)
        + loglik(n_toxic - toxic_freq, n_rows - doc_freq)
        - loglik(n_toxic, n_rows)
    )
    # Approximately the largest gain expected by chance among this many terms.
    chance_gain = np.log(np.count_nonzero(doc_freq) + 2)
    return gain**4 / (gain**4 + chance_gain**4)
