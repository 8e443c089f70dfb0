"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage. Every stage processes
texts of any length without truncation and returns empty output for empty input. The four filter stages preserve
all input columns regardless of name; mixing overwrites any that collide with its schedule columns.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm.decontamination import drop_contaminated
from ledgercast.llm.exact_dedup import drop_exact_duplicates
from ledgercast.llm.language_id import filter_by_language, train_language_model
from ledgercast.llm.mixing import mix_sources, compute_temperature_weights
from ledgercast.llm.queries import is_held_out, read_corpus_table
from ledgercast.llm.simhash import drop_near_duplicates
from ledgercast.sources.folders import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents where no language has a probability above 0.5.

    Null texts and texts without letters are dropped, as are all rows if none is labelled. Rows with a null
    ``lang`` or id are still classified by their text, and duplicate rows get the same result.
    """
    return filter_by_language(
        docs, train_language_model(docs.filter(~is_held_out())), min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last).

    Null text is treated as empty, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster SimHash fingerprints linked within Hamming distance 3 and keep each cluster's smallest id (nulls last).

    Null texts and texts without words form one cluster, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table.

    Null and empty texts are kept. Rows that share an id are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build a mixture the same size as the input, weighting each source by the square root of its size.

    ``position`` gives the read order. Small sources are upsampled and large ones are downsampled to their target
    share. Null is treated as its own source. Schedule columns overwrite input columns with the same names.
    """
    return mix_sources(docs, compute_temperature_weights(docs)).filter(
        "position IS NOT NULL"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the ``documents`` table, cleaning up temporary tables after each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = scratch_folder(spark, name) / "documents"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_output.uri)
        docs = spark.read.parquet(stage_output.uri)
    return docs
