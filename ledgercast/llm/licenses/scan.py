"""Rule-based licence detection using only built-in Spark functions, with no shuffle.

Text is normalised and split into sentences, each sentence is mapped to its catalogue ID, and the sequence of IDs
is matched against the rules (German, Manabe and Inoue, 2010). Only whole sentences match, so text that merely
mentions a licence, or says that it does not apply, is not flagged.
"""

import re
from collections.abc import Iterable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.licenses.catalogue import CATALOGUE, CATEGORIES, Catalogue, Rule

OTHER = "-"

_NOTICE_OPENING = (
    r"(?:(?:(?:this |the |all |our )?(?:\p{L}++ ){1,3}?(?:is|are) )?"
    r"(?:licensed|released|distributed|published|(?:made )?available) under (?:the terms of )?(?:the |an? )?"
    r"|spdx license identifier )"
).replace(" ", r"\s++")

# Applied in order to lower-cased text. Only words, spaces, line breaks and a pilcrow after each sentence remain.
_NORMALISATION_RULES = (
    (r"v(?<![a-km-z]v)(?:(?:ersion|\.)[^\p{L}\p{N}.]*+|\s?)(?=\d)|\.0\b", " "),
    (r"""[.!?]["'”)\]]{0,2}(?=\s|$)|:(?=\W++\d\.\s)|\n[^\p{L}\p{N}\n]*+\n""", "¶"),
    (r"[^\p{L}\p{N}¶\n]++", " "),
    (r"licence", "license"),
    (rf"([¶\n]) ?{_NOTICE_OPENING}", "$1licensed under "),
    (
        r"neither\s++the\s++name\s++of\s[^¶]{1,120}?\snor\s++the\s++names",
        "neither the name nor the names",
    ),
)


def normalise(text: Column) -> Column:
    """Lower-case text, strip punctuation, comment markers and copyright holder names, and standardise notices."""
    delimited = F.concat(F.lit("¶"), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ¶"))
    return reduce(
        lambda column, rule: F.regexp_replace(column, *rule),
        _NORMALISATION_RULES,
        delimited,
    )


def scan_licenses(docs: DataFrame, catalogue: Catalogue = CATALOGUE) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category``, ``license_sentences`` and ``n_sentences`` for each document.

    ``licenses`` holds the sorted SPDX identifiers of all rules that match anywhere in the text, and ``category``
    is their most restrictive category. ``license_sentences`` lists the matched sentence IDs in text order. Text
    without a licence, including null or empty text, gets an empty list and the category ``none``. Duplicate rows
    and null IDs are preserved, and empty input returns no rows. Text is never truncated, and other columns are
    ignored regardless of their names.
    """
    phrase_to_id = _normalise_license_phrases(docs.sparkSession, catalogue)
    lookup = F.str_to_map(F.lit(",".join(map(":".join, phrase_to_id.items()))))
    sentences = F.regexp_extract_all(
        normalise(F.col("text")), F.lit(_build_sentence_pattern(phrase_to_id)), 1
    )
    sentence_ids = F.transform(
        sentences,
        lambda phrase: F.when(phrase == "", OTHER).otherwise(
            lookup[F.regexp_replace(phrase, r"\s+", " ")]
        ),
    )
    parsed_df = docs.select("doc_id", sentence_ids.alias("sequence")).select(
        "doc_id",
        F.array_remove("sequence", OTHER).alias("license_sentences"),
        F.size("sequence").cast("long").alias("n_sentences"),
        F.concat_ws(" ", F.lit(""), "sequence", F.lit("")).alias("spelt"),
    )

    rule_matches = [
        F.when(_matches_rule(rule), rule.license_id) for rule in catalogue.rules
    ]
    license_ids = F.when(
        F.size("license_sentences") > 0, F.array(*rule_matches)
    ).otherwise(F.array())
    scanned_df = parsed_df.withColumn(
        "licenses", F.sort_array(F.array_distinct(F.array_compact(license_ids)))
    )
    return scanned_df.select(
        "doc_id",
        "licenses",
        _strictest_category(catalogue),
        "license_sentences",
        "n_sentences",
    )


def _normalise_license_phrases(
    spark: SparkSession, catalogue: Catalogue
) -> dict[str, str]:
    """Map each phrase to its sentence ID, normalising it with the same expression used for documents."""
    ids, phrases = zip(
        *(
            (key, phrase)
            for key, variants in catalogue.sentences.items()
            for phrase in variants
        )
    )
    phrase_array = F.split(F.lit("\x1f".join(phrases)), "\x1f")
    (normalised,) = spark.range(1).select(F.transform(phrase_array, normalise)).first()
    return {
        " ".join(phrase.strip("¶ ").split()): sentence_id
        for phrase, sentence_id in zip(normalised, ids)
    }


def _build_sentence_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches one sentence and captures it if it is a known phrase.

    A line break ends a sentence unless it falls inside a known phrase, so wrapped licence texts and single-line
    notices both parse correctly. Phrases are grouped by first word to reject most sentences early.
    """
    separator, branches = r"\s++", []
    for first_word, group in groupby(
        sorted(map(str.split, phrases), reverse=True), key=lambda words: words[0]
    ):
        suffixes = "|".join(
            "".join(separator + word for word in words[1:]) for words in group
        )
        branches.append(f"{first_word}(?:{suffixes})")
    return rf"({'|'.join(branches)})(?= ?[¶\n])|[^ ¶\n][^¶\n]*+"


def _matches_rule(rule: Rule) -> Column:
    def any_of(sentence_ids: Iterable[str]) -> str:
        return f"(?:{'|'.join(map(re.escape, sentence_ids))})"

    gap = rf"(?: \S++){{0,{rule.max_gap}}}? "
    id_sequence = F.col("spelt")
    suffix = rf"(?!{gap}{any_of(rule.unless_then)} ) " if rule.unless_then else " "
    is_match = id_sequence.rlike(
        " " + gap.join(map(re.escape, rule.sentences)) + suffix
    )
    return (
        is_match & ~id_sequence.rlike(f" {any_of(rule.unless_anywhere)} ")
        if rule.unless_anywhere
        else is_match
    )


def _strictest_category(catalogue: Catalogue) -> Column:
    strictest = F.lit("none")
    for category in CATEGORIES:
        license_ids = [
            license_id
            for license_id, value in catalogue.categories.items()
            if value == category
        ]
        strictest = F.when(
            F.arrays_overlap("licenses", F.lit(license_ids)), category
        ).otherwise(strictest)
    return strictest.alias("category")
