"""All pages in these tests are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm import extraction, queries
from ledgercast.llm.extraction import lstm
from ledgercast.llm.extraction.blocks import extract_leaf_blocks
from ledgercast.llm.extraction.labeller import extract_main_texts
from ledgercast.llm.extraction.layouts import LabelledPage
from tests.llm.support import create_pages_df, generate_text
from tests.support import collect_sorted_tuples

HTML_FRAGMENTS = (
    "x <p> </p> <li> </ul> <ul> <td> <tr> <a> </a> <b> </b> <div> </div> <br>".split()
)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<P>&lt;i&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy 1 < 2",
            ["<i> &amp; éé © 1 < 2"],
        ),
        (
            '<title>t</title><style>p{}</style><script>"</p><p>"</SCRIPT >a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<div title='a > b' data-x=\"<p>\">a</span></div></div>b", ["a", "b"]),
        (
            '<p hidden>a<p style="display: none">b<p>c<span hidden>d</span><textarea><p>e</textarea>',
            ["c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("a<div class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<p>a <span class=ad>b</span> c <i class=ad-hoc>d</i>", ["b", "a c d"]),
        (
            "<div>a<ins class=ad>b<div>c</div></ins>d</div>e<b class=ad>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
    ],
    ids=range(12),
)
def test_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, "<b class=ad>"])))
def test_preserves_all_text_in_malformed_html(fragments):
    assert "".join(
        block.text for block in extract_leaf_blocks("".join(fragments))
    ) == "x" * fragments.count("x")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.BiLstm(
        *(weights.astype(float) for weights in lstm.BiLstm.random(4, 3, 2, rng))
    )
    vectors = 5 * rng.normal(size=(8, 4))
    lengths = np.array([4, 1, 3])
    labels = np.array([1, 0, np.nan, 1, 0, 0, 1, 1])

    def compute_loss() -> float:
        logits = network.logits(network.embed(vectors), lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for weights, gradient in zip(network, network.gradients(vectors, lengths, labels)):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_network_uses_bidirectional_context():
    """Identical inputs are labelled positive only between a start marker and an end marker."""
    rng, examples = np.random.default_rng(1), []
    for _ in range(600):
        start, end = sorted(rng.choice(14, 2, replace=False))
        vectors = np.zeros((14, 2), np.float32)
        labels = np.zeros(14)
        vectors[start, 0] = vectors[end, 0] = labels[start + 1 : end] = 1
        examples.append((vectors, labels))
    network = lstm.train(examples[:500], epochs=12, seed=0)
    vectors, labels = map(np.concatenate, zip(*examples[500:]))
    assert (
        np.mean(
            (network.logits(network.embed(vectors), np.full(100, 14)) > 0) == labels
        )
        > 0.99
    )


@pytest.fixture(scope="module")
def network(spark, small_book):
    return extraction.train_block_labeller(
        queries.read_corpus_table(spark, small_book, "pages")
    )


ARTICLE = [
    "River towns prepare for a wet spring",
    "Officials in three towns said on Monday that they had ordered sandbags, and that volunteers would be needed.",
    "What residents can do",
    "Clear the drains",
    "Move papers upstairs",
    "The last flood, nine years ago, closed the bridge for a month. Nobody expects anything like it this time.",
]
BODY = "<h1>{}</h1><p>{}</p>{{}}<h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *ARTICLE
)
MENU = (
    "<ul><li><a href=/>Front</a><li><a href=/w>World</a><li><a href=/s>Sport</a></ul>"
)
READER_COMMENT = "I have lived here for forty years and I can tell you that the council never does anything in time."
LAYOUTS = {
    "semantic": f"<header><h1>The Valley Post</h1><nav>{MENU}</nav></header><main><article>"
    f"{BODY.format('<aside><p>Also read our long guide to the best walks in the valley.</p></aside>')}</article>"
    f"<section id=comments><article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>"
    "<form><label>Get the morning letter</label><input><button>Go</button></form><footer>Made in the valley</footer>",
    "classes": f"<body class=has-sidebar><div id=cookieNotice>We store small files on your device.</div>"
    f"<div class=top-menu>{MENU}</div><div class='wrap with-sidebar'><div class='post tag-social'>"
    f"{BODY.format('<div class=ad-slot>Boots at half price, this week only.</div>')}"
    f"<div class=comment><div class=content><p>{READER_COMMENT}</p></div></div></div>"
    f"<div class=sidebar><p>{READER_COMMENT}</p></div></div><div id=footer><p>Made in the valley</p></div>",
    "unnamed": f"<title>{ARTICLE[0]}</title><div class=x1>{MENU}</div><div class=x2>{BODY.format('')}</div>"
    f"<div><h3>Comments</h3><div><div><a>Ann</a> says:</div><p>{READER_COMMENT}</p><div><a>Reply</a></div></div></div>"
    "<div><p>© 2023 The Valley Post. All rights reserved.</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_handwritten_pages_in_unseen_language(network, layout):
    assert extract_main_texts([LAYOUTS[layout]], network)[0].split("\n") == ARTICLE


POLICY_TEXT = "The council's new plan gives every tenant the right to a hearing, and it sets aside money for repairs."
INSERTS = {
    "<table><tr><th>Town<th>Bags<tr><td>Eastwick<td>1,200<tr><td>Norby<td>850</table>": "Bags\nEastwick\n1,200\nNorby",
    f"<section id=social-policy><h2>Social policy</h2><p>{POLICY_TEXT}</p></section>": f"Social policy\n{POLICY_TEXT}",
    f"<section id=search-warrants><p>{POLICY_TEXT}</p></section>": POLICY_TEXT,
    "<ins class=adsbygoogle>Boots at half price, this week only.</ins>": "",
    f"<p>{POLICY_TEXT} <span class=ad>Boots at half price, this week only.</span> {READER_COMMENT}</p>": f"{POLICY_TEXT} {READER_COMMENT}",
}


@pytest.mark.parametrize("insert", INSERTS, ids=range(len(INSERTS)))
def test_keeps_tables_and_ambiguously_named_sections_and_drops_inline_ads(
    network, medium_book, insert
):
    pages = pq.read_table(f"{medium_book}/pages.parquet")["html"].to_pylist()
    pages = [
        page for page in pages if re.search("(?s)<article>.*</p>.*</article>", page)
    ][:200]
    texts = extract_main_texts(
        [
            re.sub("(?s)(<article>.*?</p>)", rf"\1{insert}", page, count=1)
            for page in pages
        ],
        network,
    )
    assert sum(
        INSERTS[insert] in text and "Boots" not in text for text in texts
    ) >= 0.92 * len(pages)


def test_precision_and_recall_on_held_out_layouts(network):
    rng = random.Random(99)
    texts = [generate_text(i, 5 + i % 60) + "." for i in range(500)]
    true_positives = extracted_count = expected_count = 0
    for page in (LabelledPage(texts, rng) for _ in range(300)):
        expected = {
            block.text
            for block, label in zip(
                extract_leaf_blocks(page.html), page.labels, strict=True
            )
            if label
        }
        extracted = set(extract_main_texts([page.html], network)[0].split("\n"))
        true_positives = true_positives + len(expected & extracted)
        extracted_count = extracted_count + len(extracted)
        expected_count = expected_count + len(expected)
    assert (
        true_positives / extracted_count > 0.97
        and true_positives / expected_count > 0.97
    )


def test_handles_edge_case_rows_and_very_long_pages(spark, network):
    lines = [f"{generate_text(i, 20)}." for i in range(6000)]
    long_page = "<div>" * 5000 + "<article>" + "".join(f"<p>{line}" for line in lines)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (4, "u", long_page),
    ]
    result_df = extraction.extract_main_text(
        create_pages_df(spark, rows + [(None, None, LAYOUTS["semantic"])] * 2), network
    )
    expected_texts = [*["\n".join(ARTICLE)] * 2, "", "", "", "\n".join(lines)]
    keys = [(None, None), (None, None), *(row[:2] for row in rows)]
    assert collect_sorted_tuples(result_df) == [
        (*key, text, len(text)) for key, text in zip(keys, expected_texts)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_pages_df(spark, [])
    assert extraction.extract_main_text(
        empty_df, extraction.train_block_labeller(empty_df, layouts=5)
    ).isEmpty()


def test_query_returns_exact_article_text(spark, data_root):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist()
    actual = collect_sorted_tuples(
        queries.page_main_text(spark, str(data_root / "sf0.1")), "page_id", "text"
    )
    assert actual == sorted(
        (page["page_id"], extract_article_text(page["html"])) for page in pages
    )
