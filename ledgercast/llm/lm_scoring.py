"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on in-domain documents, and a background model on all documents. They share
vocabulary, order and smoothing, and background counts are scaled to the size of the target set. Scoring is
leave-one-out, so a document gains no advantage from being in the target set.

The vocabulary includes every word of every document, and no n-gram is pruned. Words and n-grams are keyed by
hash, so neither the vocabulary nor the models are ever collected on a single node:

1. Documents are stored as blocks of token IDs, each with its own table of word hashes. Blocks are never shuffled.
2. The blocks send their word hashes through a ``KeyExchange`` once to compute the vocabulary size.
3. Each block sends the local counts of its distinct n-grams and receives the global counts. An n-gram is sent
   only once per block, regardless of its frequency.
4. Each block scores its tokens using the global counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    flatten_bytes,
    offsets_within_runs,
    run_indices,
    slice_texts_by_bytes,
)
from ledgercast.llm.exchange import (
    REQUEST_SCHEMA,
    KeyExchange,
    KeyGroups,
    RoutingSettings,
)
from ledgercast.llm.varints import pack, unpack
from ledgercast.llm.words import hash_words, split_tokens
from ledgercast.operators.joins import join_lookup
from ledgercast.sources.folders import materialize_buckets

# Sentinel word hash for the end-of-document token.
END_TOKEN = 0
_KEY_BITS = 63


def cross_entropy_difference(
    docs: DataFrame,
    target: str | DataFrame = "in_target",
    order: int = 2,
    prior: float = 200.0,
    block_bytes: int = 2**23,
    routing: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Score each document against the target and background models.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_bits``, ``background_bits`` and ``difference``. The
    bits columns are mean losses per token, and a lower difference means closer to the target. ``target`` is either
    a boolean column name (null counts as false) or a DataFrame of ``doc_id`` values of any size (null IDs never
    match). Tokens are the unmodified words and punctuation, however rare, plus an end token. Given a history h, a
    token's probability is (count(h, token) + prior * p) / (count(h) + prior), where p is the next lower-order
    probability, down to the add-one smoothed unigram frequency.

    Null or empty text is scored on its end token alone, and long text is never truncated. Duplicate rows are
    counted and returned separately, and null IDs are preserved. Other columns are ignored regardless of their
    names. With no target documents every difference is 0, and empty input returns no rows. ``block_bytes`` and
    ``routing`` do not affect results.
    """
    if order not in (1, 2, 3):
        raise ValueError("order must be 1, 2 or 3")
    in_target = (
        F.col(target).eqNullSafe(True) if isinstance(target, str) else F.lit(False)
    )
    input_df = docs.select(
        "doc_id", F.col("text").cast("string"), in_target.alias("in_target")
    )
    id_type = input_df.dtypes[0][1]
    hops = partial(routing.hops, docs.sparkSession)
    blocks = input_df.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes),
        f"documents array<struct<doc_id: {id_type}, in_target: boolean, n_tokens: long>>, "
        "n_words long, words binary, tokens binary",
    )
    blocks = materialize_buckets(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "tokens",
        "block",
        "zstd",
    )
    if not isinstance(target, str):
        blocks = _mark_target_docs(blocks, target)

    sizes = blocks.select(F.inline("documents")).selectExpr(
        "count_if(in_target)",
        "count(*)",
        "sum(if(in_target, n_tokens, 0))",
        "sum(n_tokens)",
    )
    doc_counts, token_counts = np.reshape([size or 0 for size in sizes.first()], (2, 2))
    vocab_exchange = KeyExchange(
        _KEY_BITS, hops(blocks.agg(F.sum("n_words")).first()[0] or 0)
    )
    words = blocks.select("block", "words").mapInArrow(
        partial(_build_vocabulary_requests, census=vocab_exchange), REQUEST_SCHEMA
    )
    ngram_exchange = KeyExchange(
        _KEY_BITS, hops(token_counts[1] * order), (np.add, np.add)
    )
    models = _ModelStats(
        order,
        prior,
        ngram_exchange,
        vocab_exchange.count_keys(words),
        doc_counts,
        token_counts,
    )

    replies = ngram_exchange.replies(
        blocks.mapInArrow(models.request_counts, REQUEST_SCHEMA)
    ).groupBy("asker")
    schema = f"doc_id {id_type}, in_target boolean, n_tokens long, target_bits double, background_bits double"
    scores = (
        blocks.groupBy("block")
        .cogroup(replies)
        .applyInArrow(lambda left, right: models.score(left, right), schema)
    )
    return scores.withColumn(
        "difference", F.col("target_bits") - F.col("background_bits")
    )


def _mark_target_docs(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Set ``in_target`` on each block's documents that appear in ``target_ids``. Only IDs are shuffled."""
    target_flags = target_ids.select("doc_id", F.lit(True).alias("listed")).distinct()
    documents = blocks.select("block", F.posexplode("documents")).select(
        "*", "col.doc_id"
    )
    flagged_doc = F.struct(
        "pos",
        F.col("col")
        .withField("in_target", F.col("listed").isNotNull())
        .alias("document"),
    )
    block_docs = (
        join_lookup(documents, target_flags, ["doc_id"], spread_nulls_by="block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(flagged_doc))["document"].alias("documents"))
    )
    return blocks.drop("documents").join(
        materialize_buckets(block_docs, "targets", "block").hint("shuffle_hash"),
        "block",
    )


class _NgramBlock:
    """Distinct n-grams of a stored block. ``ngrams[k]`` holds the index of the (k + 1)-gram ending at each token."""

    def __init__(self, stored: pa.RecordBatch, order: int):
        self.documents = pa.RecordBatch.from_struct_array(stored["documents"].flatten())
        self.lengths = self.documents["n_tokens"].to_numpy()
        self.in_target = np.repeat(
            self.documents["in_target"].to_numpy(zero_copy_only=False), self.lengths
        )
        tokens = unpack(stored["tokens"])[0]
        position = offsets_within_runs(self.lengths)
        self.opens_document = position == 0

        vocab = flatten_bytes(stored["words"])[0].view("<u8")
        hashes, keys = 0, []
        for lag in range(order):
            hashes = pd.util.hash_array(
                hashes
                + np.where(position < lag, END_TOKEN, vocab[np.roll(tokens, lag)])
            )
            # Encode the n-gram length in key % order so that different lengths never collide.
            keys.append((hashes % (2**_KEY_BITS // order) * order + lag).view(np.int64))
        groups = KeyGroups(np.concatenate(keys))
        self.keys = groups.distinct
        self.ngrams = groups.spread(np.arange(len(self.keys), dtype=np.int32)).reshape(
            order, -1
        )

    def uses_in_own_document(self, ngrams: np.ndarray) -> np.ndarray:
        doc_ngram_ids, _ = pd.factorize(
            run_indices(self.lengths) * len(self.keys) + ngrams
        )
        return np.bincount(doc_ngram_ids).astype(np.int32)[doc_ngram_ids]


@dataclass(frozen=True)
class _ModelStats:
    """Model settings and corpus statistics shared by all tasks. Pairs are ordered (target, background)."""

    order: int
    prior: float
    exchange: KeyExchange
    vocabulary_size: int
    documents: np.ndarray
    tokens: np.ndarray

    def request_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for stored in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            block = _NgramBlock(stored, self.order)
            ngrams_by_model = (block.ngrams[:, block.in_target], block.ngrams)
            counts = (
                np.bincount(ngrams.ravel(), minlength=len(block.keys))
                for ngrams in ngrams_by_model
            )
            yield self.exchange.ask(stored["block"][0].as_py(), block.keys, *counts)

    def score(self, stored: pa.Table, replies: pa.Table) -> pa.Table:
        block = _NgramBlock(stored.combine_chunks().to_batches()[0], self.order)
        totals = self.exchange.totals(replies).T
        in_doc_counts = [block.uses_in_own_document(ngrams) for ngrams in block.ngrams]
        scores = block.documents
        for model, (name, in_model) in enumerate(
            [("target_bits", block.in_target), ("background_bits", True)]
        ):
            other_counts = [
                totals[model][ngrams] - n * in_model
                for ngrams, n in zip(block.ngrams, in_doc_counts)
            ]
            losses = -np.log2(self._probabilities(block, model, in_model, other_counts))
            scores = scores.append_column(
                name,
                pa.array(
                    np.bincount(run_indices(block.lengths), losses) / block.lengths
                ),
            )
        return pa.Table.from_batches([scores])

    def _probabilities(
        self,
        block: _NgramBlock,
        model: int,
        in_model: np.ndarray | bool,
        counts: list[np.ndarray],
    ) -> np.ndarray:
        """Compute token probabilities from leave-one-out ``counts``. ``in_model`` flags the training tokens."""
        scale = self.tokens[0] / max(self.tokens[model], 1)
        other_tokens = (
            self.tokens[model] - np.repeat(block.lengths, block.lengths) * in_model
        )
        probabilities = (scale * counts[0] + 1) / (
            scale * other_tokens + self.vocabulary_size
        )
        for lower_order, higher_order in zip(counts, counts[1:]):
            history_counts = np.where(
                block.opens_document,
                self.documents[model] - in_model,
                np.roll(lower_order, 1),
            )
            probabilities = (scale * higher_order + self.prior * probabilities) / (
                scale * history_counts + self.prior
            )
        return probabilities


def _build_vocabulary_requests(
    batches: Iterator[pa.RecordBatch], census: KeyExchange
) -> Iterator[pa.RecordBatch]:
    for stored in (row for batch in batches for row in batch.to_pylist()):
        keys = np.frombuffer(stored["words"], "<u8") >> (64 - _KEY_BITS)
        yield census.ask(stored["block"], KeyGroups(keys.view(np.int64)).distinct)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts_by_bytes(batch["text"], block_bytes)
    ):
        hashes, lengths = hash_words(docs["text"].to_pylist(), split_tokens)
        codes, vocab = pd.factorize(np.insert(hashes, np.cumsum(lengths), END_TOKEN))
        # Give frequent words the smallest IDs, which take fewer bytes as varints.
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        tokens = np.argsort(frequency_order)[codes]
        documents = (
            docs.drop_columns(["text"])
            .append_column("n_tokens", pa.array(lengths + 1))
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
                "n_words": [len(vocab)],
                "words": [vocab[frequency_order].astype("<i8").tobytes()],
                "tokens": pack(tokens, np.array([len(tokens)])),
            }
        )
