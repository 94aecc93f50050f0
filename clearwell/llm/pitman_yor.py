"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables sends one customer to the root restaurant, the shared
parent of all contexts. The root backs off to a uniform distribution over the vocabulary plus one
unknown token. Gibbs sweeps resample both levels, and a token's probability is its predictive
probability averaged over the sweeps after burn-in.

The model is unpruned and fully distributed. A *cell* is a bigram: a context and a dish (the next
word). Cells are partitioned into shards of bounded size, and each word has a *home* shard that
aggregates its counts from all shards. A sweep is one round trip from cell shards to home shards and
back, so contexts are resampled against the root state of the previous sweep.

Most cells are singletons, with one customer and therefore exactly one table. Their counts are sent
to the home shards once, so only *shared* cells, which have several customers, take part in sweeps.
"""

from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    lower,
    octet_length,
    split,
)

from clearwell.functions.arrays import (
    distinct,
    factorize,
    mix64,
    offsets,
    find_run_starts,
    sum_by_group,
)
from clearwell.llm import seating, shards
from clearwell.llm.shards import (
    ScatterRecordType,
    Records,
    Rows,
    SingleShardRecordType,
    by_shard,
    filter_by_kind,
    hash_to_shard,
)
from clearwell.llm.words import hash_words, split_words
from clearwell.storage.scratch import materialize, release, transient_shuffles

# Target shard size, in bytes of input text.
SHARD_BYTES = 12 << 20

_MIN_SHARDS = 8
# Approximate sample size for finding frequent words. They get short ids purely to save space.
_SHORT_ID_SAMPLE_BYTES = 16 << 20
# A cell that occurs more often than this in a block is requested only once, to avoid hot shards.
_POOLING_THRESHOLD = 4
# The end-of-text token, which is also the context of a text's first word.
_END_TOKEN = 0

_I, _U = np.int64, np.uint64
# Requester ids (``asker``) index a block's documents first, followed by its pooled cells.
_BLOCK_RECORD = SingleShardRecordType(
    "block", doc_id=_I, has_id=_I, learned=_I, n_tokens=_I, n_pooled=_I, pooled=_I
)
_TOKENS_RECORD = ScatterRecordType(
    "tokens", context=_U, dish=_U, customers=_I, block=_I, asker=_I
)
_SCORE_REQUESTS_RECORD = SingleShardRecordType(
    "askers", per_cell=_I, blocks=_I, block=_I, asker=_I
)
_SCORE_RESPONSES_RECORD = ScatterRecordType(
    "answers", asker=_I, unknown=_I, base=np.float64, score=np.float32
)
# A shard's cells are sorted by context and reference words by slot (index in the shard vocabulary).
_CELLS_RECORD = SingleShardRecordType("cells", per_context=_I, dish=_I, customers=_I)
_SHARED_CELLS_RECORD = SingleShardRecordType(
    "shared", words=_U, per_context=_I, dish=_I, customers=_I
)
_TABLES_RECORD = SingleShardRecordType("tables", sweep=_I, tables=_I)
# Per word: its count, and the number of singleton cells that have it as context and as dish.
_WORD_COUNT_FIELDS = {"count": _I, "lone_context": _I, "lone_dish": _I}
_COUNTS_RECORD = ScatterRecordType(
    "counts", word=_U, origin=_I, slot=_I, **_WORD_COUNT_FIELDS
)
# A home shard's words sorted by id, and the shards that use each word.
_WORDS_RECORD = SingleShardRecordType("words", **_WORD_COUNT_FIELDS)
_SUBSCRIBERS_RECORD = SingleShardRecordType("users", per_word=_I, origin=_I, slot=_I)
# Per word: the table count of its own restaurant, and its customer and table counts at the root.
_WORD_TOTAL_FIELDS = {"opened": _I, "at_root": _I, "root_tables": _I}
_REPORTS_RECORD = ScatterRecordType(
    "reports", word=_U, origin=_I, slot=_I, opened=_I, at_root=_I
)
_REPLIES_RECORD = ScatterRecordType(
    "replies", slot=_I, rate=np.float32, at_root=_I, root_tables=_I
)
_TOTALS_RECORD = SingleShardRecordType("totals", sweep=_I, **_WORD_TOTAL_FIELDS)
_SAMPLE_RECORD = SingleShardRecordType(
    "sample", sweep=_I, tables=_I, **_WORD_TOTAL_FIELDS
)
_SIZES_RECORD = SingleShardRecordType("sizes", count=_I)

_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


class _SamplerState(NamedTuple):
    """The hyperparameters and global counts of one sweep, shared by all shards."""

    seed: int
    sweep: int
    discount: float
    strength: float = 1.0
    root_discount: float = 0.5
    root_strength: float = 1.0
    n_tokens: int = 0
    n_types: int = 0
    root_customers: int = 0
    root_tables: int = 0

    def random(self, step: int, shard: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same values."""
        return np.random.default_rng([self.seed, self.sweep, step, shard])

    def root_probabilities(self, words: Records) -> np.ndarray:
        backoff_mass = (self.root_strength + self.root_discount * self.root_tables) / (
            self.n_types + 1
        )
        discounted = words.at_root - self.root_discount * words.root_tables
        return (discounted + backoff_mass) / (self.root_strength + self.root_customers)


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    burn_in: int = 3,
    samples: int = 3,
    smoothing: float = 0.1,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows where ``train_filter`` is true, and score the ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is
    treated as empty, so it has one token. Rows are not deduplicated for training or scoring,
    regardless of their integer ``doc_id``; other columns are ignored. The output columns are:

    - ``doc_id``, and ``learned``: whether the row was used for training;
    - ``n_tokens``, ``n_known`` (those seen in training), and ``train_tokens`` (the training total);
    - ``score``, the log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``, the log10 probability under a unigram baseline with additive ``smoothing``.

    With no training rows, the vocabulary contains only the unknown token and both scores are 0.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("there must be at least one sample, and no negative burn-in")
    spark = documents.sparkSession
    is_train = coalesce(train_filter, lit(False)).alias("learned")
    texts = documents.select(col("doc_id").cast("long"), is_train, "text")
    n_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 1
    )
    n_shards = max(_MIN_SHARDS, ceil(n_bytes / shard_bytes))

    with transient_shuffles(spark):
        frequent = spark.sparkContext.broadcast(_find_frequent_words(texts, n_bytes))
        tokens = shards.map_blocks(
            texts, n_shards, partial(_scatter_tokens, frequent, n_shards)
        )
        gather_fn = partial(_gather_cells, n_shards)
        corpus = materialize(by_shard(tokens, n_shards, gather_fn, [_TOKENS_RECORD]))
        states, seatings = _run_gibbs_sampler(corpus, n_shards, burn_in, samples, seed)

    model = reduce(
        DataFrame.union,
        seatings,
        filter_by_kind(corpus, _CELLS_RECORD, _SCORE_REQUESTS_RECORD),
    )
    score_fn = partial(_score_cells, states, smoothing)
    responses = by_shard(
        model,
        n_shards,
        score_fn,
        [_CELLS_RECORD, _SCORE_REQUESTS_RECORD, _SIZES_RECORD, _SAMPLE_RECORD],
    )
    responses = responses.union(filter_by_kind(corpus, _BLOCK_RECORD))
    scores = by_shard(
        responses,
        n_shards,
        _aggregate_document_scores,
        [_BLOCK_RECORD, _SCORE_RESPONSES_RECORD],
        _SCORES_SCHEMA,
    )
    return scores.withColumns(
        {
            "train_tokens": lit(states[0].n_tokens).cast("long"),
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
        }
    )


def _find_frequent_words(texts: DataFrame, n_bytes: int) -> pa.Array:
    sample = texts.sample(min(1.0, _SHORT_ID_SAMPLE_BYTES / n_bytes), seed=0)
    counts = sample.select(explode(split(lower("text"), r"\s+"))).groupBy("col").count()
    short_words = counts.filter(length("col") <= 32)
    top_words = (
        short_words.orderBy(desc("count"), "col")
        .limit(shards.WIDE_VALUE_SENTINEL - 1)
        .select("col")
    )
    return top_words.toArrow()["col"].combine_chunks()


def _run_gibbs_sampler(
    corpus: DataFrame, n_shards: int, burn_in: int, samples: int, seed: int
) -> tuple[list[_SamplerState], list[DataFrame]]:
    """Return each sweep's state and the retained samples. Sweep 0 is a heuristic initialization."""
    count_of_counts = shards.totals(corpus)
    if not len(count_of_counts):
        return [_SamplerState(seed, 0, 0.5)], []
    # Materialize the shared cells again with the words, so that sweeps do not rescan the corpus.
    counts = filter_by_kind(corpus, _COUNTS_RECORD, _SHARED_CELLS_RECORD)
    static = materialize(by_shard(counts, n_shards, _gather_words, [_COUNTS_RECORD]))
    cells = filter_by_kind(static, _SHARED_CELLS_RECORD)
    words = filter_by_kind(static, _WORDS_RECORD)
    state = _SamplerState(seed, 0, seating.estimate_discount(*count_of_counts))
    states, retained, previous = [], {}, None
    for sweep in range(1 + burn_in + samples):
        state = state._replace(sweep=sweep)
        inputs = (
            cells.union(filter_by_kind(previous, _REPLIES_RECORD)) if sweep else cells
        )
        resample_fn = partial(_resample_context_tables, state, n_shards)
        reports = by_shard(
            inputs, n_shards, resample_fn, [_SHARED_CELLS_RECORD, _REPLIES_RECORD]
        ).union(words)
        resample_fn = partial(_resample_root_tables, state)
        current = materialize(
            by_shard(reports, n_shards, resample_fn, [_WORDS_RECORD, _REPORTS_RECORD])
        )
        if sweep and not retained:
            release(previous)
        state = _update_state(state, shards.totals(current))
        previous = current
        states.append(state)
        if sweep > burn_in:
            retained[sweep] = current
    sampled = materialize(
        _distribute_samples(
            filter_by_kind(static, _WORDS_RECORD, _SUBSCRIBERS_RECORD),
            retained,
            n_shards,
        )
    )
    release(static, *retained.values())
    return states, [sampled]


def _distribute_samples(
    home_records: DataFrame, retained: dict[int, DataFrame], n_shards: int
) -> DataFrame:
    """Send each shard its word statistics, in one record per word covering all retained sweeps."""
    columns = {
        f"{name}_{sweep}": _I for sweep in retained for name in _WORD_TOTAL_FIELDS
    }
    stats_type = ScatterRecordType("figures", slot=_I, count=_I, **columns)
    seatings = reduce(DataFrame.union, retained.values())
    inputs = home_records.union(
        filter_by_kind(seatings, _TOTALS_RECORD, _TABLES_RECORD)
    )
    scattered = by_shard(
        inputs,
        n_shards,
        partial(_scatter_word_stats, stats_type),
        [_WORDS_RECORD, _SUBSCRIBERS_RECORD, _TOTALS_RECORD],
    )
    return by_shard(scattered, n_shards, _pack_samples, [_TABLES_RECORD, stats_type])


def _update_state(state: _SamplerState, totals: np.ndarray) -> _SamplerState:
    """Return the state after a sweep, given the summed tallies from ``_resample_root_tables``."""
    n_tokens, n_types, customers, tables, n_singletons, n_doubletons = map(
        int, totals[:6]
    )
    root_discount = (
        state.root_discount
        if state.sweep
        else seating.estimate_discount(n_singletons, n_doubletons)
    )
    root_log_likelihood = seating.strength_log_likelihood(
        np.array([customers]), np.array([tables]), root_discount
    )
    rng = state.random(0)
    return state._replace(
        strength=seating.draw_strength(totals[6:], rng),
        root_discount=root_discount,
        root_strength=seating.draw_strength(root_log_likelihood, rng),
        n_tokens=n_tokens,
        n_types=n_types,
        root_customers=customers,
        root_tables=tables,
    )


def _scatter_tokens(
    frequent: Broadcast, n_shards: int, number: int, block: pa.RecordBatch
) -> Rows:
    """Tokenize a block and route each token to the shard that owns its cell."""
    words = split_words(block["text"])
    rank = pc.index_in(words.vocabulary, frequent.value).fill_null(-1).to_numpy()
    ids = np.where(
        rank < 0, hash_words(words.vocabulary) | _U(1 << 63), (rank + 1).astype(_U)
    )
    ids, end_code = np.append(ids, _U(_END_TOKEN)), len(ids)
    dish = np.insert(words.codes, offsets(words.per_text)[1:], end_code).astype(_I)
    cells, cell_idx = factorize(np.roll(dish, 1) * len(ids) + dish)
    row_idx = np.repeat(np.arange(len(block)), words.per_text + 1)
    is_train = block["learned"].to_numpy(zero_copy_only=False)

    is_pooled = np.bincount(cell_idx) > _POOLING_THRESHOLD
    pooled = np.flatnonzero(is_pooled)
    in_pool = is_pooled[cell_idx]
    yield _BLOCK_RECORD.pack(
        number,
        doc_id=block["doc_id"].fill_null(0),
        has_id=block["doc_id"].is_valid(),
        learned=is_train,
        n_tokens=words.per_text + 1,
        n_pooled=np.bincount(row_idx[in_pool], minlength=len(block)),
        pooled=(np.cumsum(is_pooled) - 1)[cell_idx[in_pool]],
    )
    pooled_customers = sum_by_group(cell_idx, is_train[row_idx], len(cells))[pooled]
    row_idx = row_idx[~in_pool]
    context, dish = np.divmod(cells[np.append(cell_idx[~in_pool], pooled)], len(ids))
    context, dish = ids[context], ids[dish]
    # Partition cells by their rarer word, so that few words are needed in more than one shard.
    rarer_word = np.maximum(context, dish)
    yield _TOKENS_RECORD.send(
        hash_to_shard(
            np.where(
                rarer_word < shards.WIDE_VALUE_SENTINEL,
                mix64(context) + dish,
                rarer_word,
            ),
            n_shards,
        ),
        context=context,
        dish=dish,
        customers=np.append(is_train[row_idx], pooled_customers),
        block=number,
        asker=np.append(row_idx, len(block) + np.arange(len(pooled))),
    )


def _gather_cells(n_shards: int, shard: int, tokens: Records) -> Rows:
    """Aggregate a shard's tokens into cell counts, sorted to be independent of arrival order."""
    words = distinct(np.append(pc.unique(tokens.context), pc.unique(tokens.dish)))
    keys = pc.index_in(tokens.context, pa.array(words)).to_numpy() * _I(len(words))
    keys += pc.index_in(tokens.dish, pa.array(words)).to_numpy()
    del tokens.context, tokens.dish
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    keys = keys[order[starts]]
    customers = np.add.reduceat(tokens.customers[order], starts)
    block_ids, block_idx = factorize(tokens.block)
    del tokens.customers, tokens.block
    yield _SCORE_REQUESTS_RECORD.pack(
        shard,
        per_cell=np.diff(starts, append=len(order)),
        blocks=block_ids,
        block=block_idx[order],
        asker=tokens.asker[order],
    )
    del tokens.asker, block_idx, order, starts
    yield from _emit_cell_records(
        n_shards, shard, words, *np.divmod(keys, len(words)), customers
    )
    yield shards.tally(np.sum(customers == 1), np.sum(customers == 2))


def _emit_cell_records(
    n_shards: int,
    shard: int,
    words: np.ndarray,
    context: np.ndarray,
    dish: np.ndarray,
    customers: np.ndarray,
) -> Rows:
    """Emit all cells for scoring, static counts for home shards, and shared cells for sampling."""
    n_words = len(words)
    per_context = np.bincount(context, minlength=n_words)
    yield _CELLS_RECORD.pack(
        shard, per_context=per_context, dish=dish, customers=customers
    )
    is_singleton = customers == 1
    is_shared = customers > 1
    yield _COUNTS_RECORD.send(
        hash_to_shard(words, n_shards),
        word=words,
        origin=shard,
        slot=np.arange(n_words),
        count=sum_by_group(dish, customers, n_words),
        lone_context=np.bincount(context[is_singleton], minlength=n_words),
        lone_dish=np.bincount(dish[is_singleton], minlength=n_words),
    )
    context = context[is_shared]
    dish = dish[is_shared]
    slots = distinct(np.append(context, dish))
    yield _SHARED_CELLS_RECORD.pack(
        shard,
        words=words[slots],
        per_context=np.bincount(context, minlength=n_words)[slots],
        dish=np.searchsorted(slots, dish),
        customers=customers[is_shared],
    )


def _gather_words(home: int, counts: Records) -> Rows:
    """Aggregate a home shard's static word counts and record which shards use each word."""
    order = np.argsort(counts.word)
    starts = find_run_starts(counts.word[order])
    sums = {
        name: np.add.reduceat(getattr(counts, name)[order], starts)
        for name in _WORD_COUNT_FIELDS
    }
    yield _WORDS_RECORD.pack(home, **sums)
    yield _SUBSCRIBERS_RECORD.pack(
        home,
        per_word=np.diff(starts, append=len(order)),
        origin=counts.origin[order],
        slot=counts.slot[order],
    )


def _resample_context_tables(
    state: _SamplerState,
    n_shards: int,
    shard: int,
    stored: list[Records],
    replies: Records,
) -> Rows:
    """Sample table counts for a shard's shared cells and send per-word sums to the home shards."""
    [cells] = stored
    n_words = len(cells.words)
    context = np.repeat(np.arange(n_words), cells.per_context)
    if state.sweep:
        word_stats = _sort_by_slot(replies)
        rates = (
            word_stats.rate[context] * state.root_probabilities(word_stats)[cells.dish]
        )
        tables = seating.draw_tables(
            cells.customers, rates, state.discount, state.random(1, shard)
        )
    else:
        tables = np.rint(cells.customers**state.discount).astype(_I)
    yield _TABLES_RECORD.pack(shard, sweep=[state.sweep], tables=tables)
    yield _REPORTS_RECORD.send(
        hash_to_shard(cells.words, n_shards),
        word=cells.words,
        origin=shard,
        slot=np.arange(n_words),
        opened=sum_by_group(context, tables, n_words),
        at_root=sum_by_group(cells.dish, tables, n_words),
    )


def _resample_root_tables(
    state: _SamplerState, home: int, stored: list[Records], reports: Records
) -> Rows:
    """Sample root table counts for a home shard's words and reply to each report.

    Every token is followed by another, so a word's count is also its restaurant's customer count.
    The reported words are therefore those whose singleton count, as either context or dish, is
    below their total count.
    """
    [words] = stored
    count, n_words = words.count, len(words.count)
    reported = np.flatnonzero(np.minimum(words.lone_context, words.lone_dish) < count)
    word_idx = reported[np.unique(reports.word, return_inverse=True)[1]]
    context_tables = words.lone_context + sum_by_group(
        word_idx, reports.opened, n_words
    )
    root_customers = words.lone_dish + sum_by_group(word_idx, reports.at_root, n_words)
    rng = state.random(2, home)
    if state.sweep:
        root_params = (state.root_tables, state.root_discount, state.root_strength)
        rate = seating.draw_table_rates(*root_params, state.random(3)) / (
            state.n_types + 1
        )
        rates = np.full(n_words, rate)
        root_tables = seating.draw_tables(
            root_customers, rates, state.root_discount, rng
        )
    else:
        root_tables = np.minimum(root_customers, 1)
    yield _TOTALS_RECORD.pack(
        home,
        sweep=[state.sweep],
        opened=context_tables,
        at_root=root_customers,
        root_tables=root_tables,
    )
    yield _REPLIES_RECORD.send(
        reports.origin,
        slot=reports.slot,
        rate=seating.draw_table_rates(
            context_tables, state.discount, state.strength, rng
        )[word_idx],
        at_root=root_customers[word_idx],
        root_tables=root_tables[word_idx],
    )
    yield shards.tally(
        *map(
            np.sum,
            (
                count,
                count > 0,
                root_customers,
                root_tables,
                root_customers == 1,
                root_customers == 2,
            ),
        ),
        *seating.strength_log_likelihood(count, context_tables, state.discount),
    )


def _scatter_word_stats(
    figures: ScatterRecordType,
    _home: int,
    stored: list[Records],
    used: list[Records],
    totals: list[Records],
) -> Rows:
    [words], [subscribers] = stored, used
    word_idx = np.repeat(np.arange(len(words.count)), subscribers.per_word)
    columns = {
        f"{name}_{sweep_totals.sweep[0]}": getattr(sweep_totals, name)[word_idx]
        for sweep_totals in totals
        for name in _WORD_TOTAL_FIELDS
    }
    yield figures.send(
        subscribers.origin,
        slot=subscribers.slot,
        count=words.count[word_idx],
        **columns,
    )


def _pack_samples(shard: int, seatings: list[Records], figures: Records) -> Rows:
    word_stats = _sort_by_slot(figures)
    yield _SIZES_RECORD.pack(shard, count=word_stats.count)
    for sample in seatings:
        totals = {
            name: getattr(word_stats, f"{name}_{sample.sweep[0]}")
            for name in _WORD_TOTAL_FIELDS
        }
        yield _SAMPLE_RECORD.pack(
            shard, sweep=sample.sweep, tables=sample.tables, **totals
        )


def _sort_by_slot(replies: Records) -> Records:
    order = np.argsort(replies.slot)
    return Records(**{name: column[order] for name, column in vars(replies).items()})


def _score_cells(
    states: list[_SamplerState],
    smoothing: float,
    _shard: int,
    stored: list[Records],
    asked: list[Records],
    sizes: list[Records],
    samples: list[Records],
) -> Rows:
    """Compute the probability of each cell in a shard and send partial sums to each requester."""
    [cells], [requests], count = stored, asked, sizes[0].count
    context = np.repeat(np.arange(len(count)), cells.per_context)
    shared_idx = np.flatnonzero(cells.customers > 1)
    probability = np.zeros(len(context))
    for sample in sorted(samples, key=lambda sample: sample.sweep[0]):
        state = states[sample.sweep[0]]
        discounted = cells.customers * (1 - state.discount)
        discounted[shared_idx] = (
            cells.customers[shared_idx] - state.discount * sample.tables
        )
        backoff_weight = (state.strength + state.discount * sample.opened)[context]
        backoff_mass = backoff_weight * state.root_probabilities(sample)[cells.dish]
        probability += (discounted + backoff_mass) / (state.strength + count)[context]
    corpus_stats = states[0]
    unigram_probs = (count + smoothing) / (
        corpus_stats.n_tokens + smoothing * (corpus_stats.n_types + 1)
    )

    requester_keys, requester_idx = factorize((requests.block << 32) + requests.asker)

    def sum_by_requester(per_cell: np.ndarray) -> np.ndarray:
        return np.bincount(requester_idx, np.repeat(per_cell, requests.per_cell))

    yield _SCORE_RESPONSES_RECORD.send(
        requests.blocks[requester_keys >> 32],
        asker=requester_keys & 0xFFFFFFFF,
        unknown=sum_by_requester((count == 0)[cells.dish]),
        base=sum_by_requester(np.log10(unigram_probs)[cells.dish]),
        score=sum_by_requester(np.log10(probability / len(samples))),
    )


def _aggregate_document_scores(
    _number: int, stored: list[Records], answers: Records
) -> Rows:
    """Sum the partial scores of each document in a block, including those of its pooled cells."""
    [block] = stored
    n_rows = len(block.doc_id)
    row_idx = np.repeat(np.arange(n_rows), block.n_pooled)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(answers.asker, values, n_rows)
        return sums[:n_rows] + np.bincount(row_idx, sums[n_rows + block.pooled], n_rows)

    yield pa.record_batch(
        {
            "doc_id": pa.array(block.doc_id, mask=block.has_id == 0),
            "learned": block.learned == 1,
            "n_tokens": block.n_tokens,
            "n_known": block.n_tokens - sum_by_document(answers.unknown).astype(_I),
            "base_score": sum_by_document(answers.base),
            "score": sum_by_document(answers.score),
        }
    )
