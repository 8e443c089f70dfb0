"""Queries that run the corpus operators on a folder of tables with production settings.

The folder contains ``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations`` and ``embeddings``, each as
``<name>.parquet``. A query requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from ledgercast.llm.conversations import repair_conversations
from ledgercast.llm.decontamination import build_contamination_report
from ledgercast.llm.exact_dedup import find_exact_duplicates, without_whitespace
from ledgercast.llm.extraction import extract_main_text, train_block_labeller
from ledgercast.llm.hard_negatives import mine_hard_negatives
from ledgercast.llm.language_id import identify_languages, train_language_model
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.lm_scoring import cross_entropy_difference
from ledgercast.llm.mixing import mix_sources, compute_temperature_weights
from ledgercast.llm.pii import VERIFIED_KINDS, find_personal_data, train_pii_model
from ledgercast.llm.simhash import find_near_duplicates
from ledgercast.llm.substring_dedup import remove_repeated_passages
from ledgercast.sources.folders import output_folder

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER by_merit = 1 AS kept, text_sha256
FROM texts
WINDOW by_merit AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), passages AS (
    SELECT *, if(place + 49 <= n_words, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS copied FROM passages
), covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, train_block_labeller(pages))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the supporting sentences."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's positions in a mixture that weights each source by the square root of its size."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited copy of a benchmark item."""
    return build_contamination_report(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of verified PII spans, plus all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, folder, "documents")
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    spans_df = find_personal_data(docs, train_pii_model(docs))
    return spans_df.withColumn(
        "verified", F.filter("spans", lambda span: span["verified"])
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(verified, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in VERIFIED_KINDS
        ),
        f"sha2({format_spans_sql('verified')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality, non-toxic subset and the full corpus."""
    target_df = read_corpus_table(spark, folder, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return cross_entropy_difference(
        read_corpus_table(spark, folder, "documents"), target=target_df
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to web archives and read back each page's record."""
    pages = read_corpus_table(spark, folder, "pages")
    archive_dir = output_folder(spark, output) / "web_archives"
    write_archives(pages, archive_dir.uri, min_revisit_bytes=0)
    records = resolve_revisits(
        read_records(read_index(spark, archive_dir.uri)).drop("payload")
    )
    page_id, refers_to = (
        F.col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_whitespace(F.col("text")), 256)
    return find_exact_duplicates(
        read_corpus_table(spark, folder, "documents"), carry={"text_sha256": digest}
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of each remaining text."""
    deduped_df = remove_repeated_passages(read_corpus_table(spark, folder, "documents"))
    # The pattern skips single spaces to avoid a replacement after nearly every word.
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return each remaining text and the removed word ranges."""
    return remove_repeated_passages(read_corpus_table(spark, folder, "documents"))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant alternate."""
    return repair_conversations(
        read_corpus_table(spark, folder, "conversations")
    ).turns()


def conversation_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation repair edit with its cost and the affected row's turn, role and fault."""
    return repair_conversations(
        read_corpus_table(spark, folder, "conversations")
    ).edits()


def training_triples(
    spark: SparkSession, folder: str, anchors: str = "true"
) -> DataFrame:
    """Return each anchor embedding's nearest positives (same label), each with its hard negatives."""
    return mine_hard_negatives(
        read_corpus_table(spark, folder, "embeddings"), F.expr(anchors)
    )
