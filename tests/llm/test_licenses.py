import random
import re
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pyspark
import pytest

from ledgercast.llm import queries
from ledgercast.llm.licenses import CATALOGUE, Catalogue, Rule, scan_licenses
from ledgercast.llm.licenses.catalogue import ALL_RIGHTS_RESERVED
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.support import collect_sorted_tuples


def make_license_header(*sentences: str, prefix: str = "") -> str:
    """Build a line-wrapped license header from catalogue sentence names or literal text."""
    paragraphs = (
        textwrap.fill(CATALOGUE.sentences.get(sentence, [sentence])[0], 58)
        for sentence in sentences
    )
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda _: True)


BSD = (
    "Copyright (c) 2020 Made-up Ltd. All rights reserved.",
    "bsd_grant",
    "1.",
    "bsd_source",
    "2.",
    "bsd_binary",
)
CUSTOM_ENDORSEMENT_CLAUSE = CATALOGUE.sentences["bsd_endorsement"][0].replace(
    "the copyright holder", "Made-up Widgets"
)

CASES = [
    (
        "Some text without a full stop\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "THIS SOFTWARE IS DISTRIBUTED UNDER THE TERMS OF THE MIT LICENCE!",
        ["MIT"],
        "permissive",
    ),
    (
        "Intro. Licensed under the Apache License,\r\nVersion 2.0. More.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Released under GPLv3", ["GPL-3.0-only"], "copyleft"),
    (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0.\nLicensed under MIT. Licensed under MIT",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    ("© 2021 Personne. Tous droits réservés.", [ALL_RIGHTS_RESERVED], "proprietary"),
    (
        make_license_header("mit_grant", "mit_condition", prefix=" * "),
        ["MIT"],
        "permissive",
    ),
    (
        make_license_header("gpl_3.0_grant", "gnu_no_warranty", prefix="# "),
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    (make_license_header("mpl_grant"), ["MPL-2.0"], "copyleft"),
    (make_license_header(*BSD), ["BSD-2-Clause"], "permissive"),
    (
        make_license_header(*BSD, "3.", CUSTOM_ENDORSEMENT_CLAUSE, prefix="// "),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (make_license_header("mit_condition", "mit_grant"), [], "none"),
    (
        make_license_header("mit_grant", "One.", "Two.", "Three.", "mit_condition"),
        [],
        "none",
    ),
    ("This work is not licensed under the MIT License.", [], "none"),
    ("We compared the MIT License with others. Not all rights reserved.", [], "none"),
    (None, [], "none"),
    ("", [], "none"),
    (
        "." * 200_000
        + "\n" * 200_000
        + generate_text(0, 100_000)
        + "\nAll rights reserved",
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
]


def test_detects_notices_and_wrapped_headers_without_false_positives(spark):
    result_df = scan_licenses(documents(spark, enumerate(case[0] for case in CASES)))
    assert collect_sorted_tuples(result_df, "doc_id", "licenses", "category") == [
        (n, *case[1:]) for n, case in enumerate(CASES)
    ]


def test_rules_match_all_sentence_variants(spark):
    cases = [
        (
            rule.license_id,
            make_license_header(
                *rule.sentences[:index], variant, *rule.sentences[index + 1 :]
            ),
        )
        for rule in CATALOGUE.rules
        for index, name in enumerate(rule.sentences)
        for variant in CATALOGUE.sentences[name]
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == [
        (doc_id, [license_id]) for doc_id, (license_id, _) in enumerate(cases)
    ]


COMMON_LICENSES_DIR = Path("/usr/share/common-licenses")
SPDX_IDS_BY_FILENAME = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-3": "GPL-3.0-or-later",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.mark.skipif(
    not COMMON_LICENSES_DIR.exists(), reason="the system has no folder of licence texts"
)
def test_detects_published_licenses_and_headers_verbatim_and_rewrapped(spark):
    texts = [
        (license_id, (COMMON_LICENSES_DIR / filename).read_text())
        for filename, license_id in SPDX_IDS_BY_FILENAME.items()
    ]
    asf_header = Path(pyspark.__file__).read_text().partition('"""')[0].replace("#", "")
    texts += [
        ("Apache-2.0", asf_header),
        ("Apache-2.0", texts[0][1].rpartition("copyright owner]")[2]),
    ]
    texts.append(("MIT", make_license_header(BSD[0], "mit_grant", "mit_condition")))

    def rewrap(text: str, width: int) -> str:
        paragraphs = (
            textwrap.fill(" ".join(paragraph.split()), width)
            for paragraph in re.split(r"\n\s*\n", text)
        )
        return textwrap.indent(
            "\n\n".join(paragraphs), ("", "# ", " * ")[width % 3], lambda _: True
        )

    cases = [
        (license_id, variant)
        for license_id, text in texts
        for variant in (text, *(rewrap(text, width) for width in range(40, 101)))
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(variant for _, variant in cases))),
        "doc_id",
        "licenses",
    )
    assert actual == [
        (doc_id, [license_id]) for doc_id, (license_id, _) in enumerate(cases)
    ]


def test_rule_matching_agrees_with_brute_force_search(spark):
    def matches_at(
        rule: Rule, sequence: list[str], position: int, sentence_index: int
    ) -> bool:
        lookahead = range(position + 1, min(position + rule.max_gap + 2, len(sequence)))
        if sequence[position] != rule.sentences[sentence_index]:
            return False
        if sentence_index + 1 == len(rule.sentences):
            return not any(sequence[i] in rule.unless_then for i in lookahead)
        return any(matches_at(rule, sequence, i, sentence_index + 1) for i in lookahead)

    def reference_licenses(sequence: list[str]) -> list[str]:
        rules = (
            rule
            for rule in CATALOGUE.rules
            if not set(rule.unless_anywhere) & set(sequence)
        )
        positions = range(len(sequence))
        return sorted(
            {
                rule.license_id
                for rule in rules
                if any(matches_at(rule, sequence, i, 0) for i in positions)
            }
        )

    rng = random.Random(4)
    multi_sentence_rules = [rule for rule in CATALOGUE.rules if len(rule.sentences) > 1]
    fillers = ["Something else.", "Something else.", "rights_reserved", "mit_notice"]
    base_sequences = (
        [
            name
            for rule in rng.sample(multi_sentence_rules, 2)
            for name in rule.sentences
        ]
        for _ in range(400)
    )
    sequences = [
        sum(([name, *rng.sample(fillers, rng.randrange(4))] for name in names), [])
        for names in base_sequences
    ]
    result_df = scan_licenses(
        documents(
            spark, enumerate(make_license_header(*sequence) for sequence in sequences)
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == list(
        enumerate(map(reference_licenses, sequences))
    )


def test_custom_catalogue_with_duplicate_rows_and_null_ids(spark):
    sentences = {"look": ["You may look."], "touch": ["You may not touch."]}
    catalogue = Catalogue(
        sentences,
        [Rule("Museum", ["look", "touch"], max_gap=1)],
        {"Museum": "proprietary"},
    )
    rows = [(None, "You may look. Yes! You may\nnot touch.")] * 2
    result_df = scan_licenses(documents(spark, rows), catalogue)
    assert (
        collect_sorted_tuples(result_df)
        == [(None, ["Museum"], "proprietary", ["look", "touch"], 3)] * 2
    )
    with pytest.raises(ValueError, match="unknown sentences"):
        Catalogue(sentences, [Rule("Museum", ["smell"])], catalogue.categories)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_finds_all_licenses_without_shuffles_or_python_udfs(spark, medium_book):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        ALL_RIGHTS_RESERVED: "rights reserved",
        "MIT": "MIT License",
    }
    docs = pq.read_table(f"{medium_book}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            [
                license_id
                for license_id, marker in markers.items()
                if marker in doc["text"]
            ],
        )
        for doc in docs
    ]
    result_df = queries.document_licenses(spark, medium_book)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == sorted(expected)
