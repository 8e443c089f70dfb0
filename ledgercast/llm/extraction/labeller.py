"""Classify the blocks of a page as main content or boilerplate (based on Leonhardt, Anand and Khosla, 2020).

A bidirectional LSTM processes all leaf blocks of a page, so each prediction uses the full page as context. Training
needs no manual labels: it uses weak labels from the markup of sampled pages, plus synthetic pages built from their text.
"""

import random
from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import slice_texts_by_bytes
from ledgercast.llm.extraction.blocks import (
    ARTICLE,
    DOUBTFUL,
    FURNITURE,
    REGION,
    Block,
    extract_leaf_blocks,
)
from ledgercast.llm.extraction.features import vectorize_blocks, container_shares
from ledgercast.llm.extraction.layouts import LabelledPage
from ledgercast.llm.extraction.lstm import BiLstm, train

MAX_BATCH_HTML_BYTES = 2**21
MAX_BATCH_BLOCKS = 2**12
# Fallback text for synthetic pages when the sample contains no prose.
_PLACEHOLDER_TEXT = "This sentence only fills a page, so that its layout can be learnt from where it stands."


def infer_markup_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Infer a weak label for each block from its markup: 1 for main content, 0 for other content, NaN if unknown."""
    categories = np.array([block.element.marking for block in blocks])
    main_category = ARTICLE if ARTICLE in categories else REGION
    labels = np.where(categories == FURNITURE, 0, np.nan)
    if main_category in categories:
        labels[~np.isin(categories, (ARTICLE, REGION, DOUBTFUL))] = 0
        labels[
            (categories == main_category)
            & np.array([block.link_share < 0.5 for block in blocks])
        ] = 1
    return labels


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = 500,
    layouts: int = 2500,
    epochs: int = 5,
    seed: int = 0,
    sample_page_bytes: int = 2**18,
    sample_page_blocks: int = 1000,
) -> BiLstm:
    """Train on up to ``sample_pages`` hash-sampled pages and ``layouts`` synthetic pages built from their text.

    To bound the sample size, pages exceeding ``sample_page_bytes`` or ``sample_page_blocks`` are excluded from
    training. These limits do not apply to extraction.
    """
    sample_hash = F.xxhash64(F.lit(seed), "page_id", "url")
    candidates = pages.filter(
        F.pmod(sample_hash, F.lit(max(pages.count(), 1))) < 2 * sample_pages
    )
    candidates = (
        candidates.filter(F.octet_length("html") <= sample_page_bytes)
        .select(sample_hash.alias("draw"), "html")
        .distinct()
    )
    sample = [
        extract_leaf_blocks(row.html)
        for row in candidates.orderBy("draw", "html").take(sample_pages)
    ]
    labelled = [
        (blocks, infer_markup_labels(blocks))
        for blocks in sample
        if 0 < len(blocks) <= sample_page_blocks
    ]

    prose = [
        block.text
        for blocks, labels in labelled
        for block in compress(blocks, labels != 0)
    ] or [_PLACEHOLDER_TEXT]
    rng = random.Random(seed)
    generated_pages = (LabelledPage(prose, rng) for _ in range(layouts))
    synthetic = (
        (extract_leaf_blocks(page.html), np.array(page.labels, float))
        for page in generated_pages
    )
    examples = [
        (vectorize_blocks(blocks, container_shares(blocks)), labels)
        for blocks, labels in chain(labelled, synthetic)
    ]
    return train(examples, epochs, seed)


def extract_main_text(pages: DataFrame, model: BiLstm) -> DataFrame:
    """Return one row per page: ``page_id``, ``url``, ``text`` (one main-content block per line) and ``n_chars``.

    The HTML is parsed in full, even if long or malformed. Character references are decoded, and whitespace within
    a block is collapsed. Null or empty HTML, or a page with no main content, produces an empty string. Duplicate
    rows and null ids and URLs are preserved, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        texts = (
            extract_main_texts(html[chunk].to_pylist(), model)
            for chunk in slice_texts_by_bytes(html, MAX_BATCH_HTML_BYTES)
        )
        return pa.array(chain.from_iterable(texts), pa.string())

    extracted = pages.select(
        "page_id", "url", main_text_udf(F.col("html").cast("string")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_texts(pages: Sequence[str | None], model: BiLstm) -> list[str]:
    """Extract the main text from each HTML page in a batch."""
    parsed = [extract_leaf_blocks(page) for page in pages]
    blocks = list(chain(*parsed))
    shares = list(chain(*map(container_shares, parsed)))
    if not blocks:
        return [""] * len(pages)
    chunks = (
        slice(start, start + MAX_BATCH_BLOCKS)
        for start in range(0, len(blocks), MAX_BATCH_BLOCKS)
    )
    embeddings = np.concatenate(
        [
            model.embed(vectorize_blocks(blocks[chunk], shares[chunk]))
            for chunk in chunks
        ]
    )
    is_main = iter(
        (model.logits(embeddings, np.array(list(map(len, parsed)))) > 0).tolist()
    )
    return ["\n".join(block.text for block in page if next(is_main)) for page in parsed]
