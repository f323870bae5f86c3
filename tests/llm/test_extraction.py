"""Main-text extraction tests on hand-written, held-out and malformed pages, all synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from shelfspark.errors import InputError
from shelfspark.llm import dom, extraction, queries
from shelfspark.llm.boosted_trees import BoostedTrees
from shelfspark.llm.starter import models
from shelfspark.llm.starter.pages import SCHEMA, generate_labelled_pages
from tests.llm.support import (
    LONG_TEXT,
    sort_null_safe,
    pages,
    read_stored_rows,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import make_df

FIRST_PARAGRAPH = "The harbor froze over in January, and the ferries stayed at their moorings for six weeks."
SECOND_PARAGRAPH = "When the ice broke, the town held a fair on the quay that lasted until the morning."
ARTICLE_HTML = f"<h1>A hard winter</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody left.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"A hard winter\n{FIRST_PARAGRAPH}\nNobody left.\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>Local news</a><li><a href=/b>Weather</a></ul>"
READER_COMMENT_HTML = (
    "<p>I remember that winter very well, and it was far colder than this piece says. "
    * 3
)
AD_HTML = "<div class=ad>Boots at half price</div>"

LAYOUTS = {
    "tags": (
        f"<header><h1>The Gazette</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id=comments><article>{READER_COMMENT_HTML}</article></section></main>"
        f"<aside>{READER_COMMENT_HTML}</aside><footer>Printed weekly since 1901.</footer>"
    ),
    "classes": (
        f'<div class="cookieBanner">This site stores a little data.</div><div id=menu>{MENU_HTML}</div>'
        f'<div class="layout has-sidebar"><div class="entry-content">{ARTICLE_HTML}</div>'
        f'<div class="sidebar">{READER_COMMENT_HTML}</div></div><ol class="comment-list"><li>{READER_COMMENT_HTML}</ol>'
    ),
    "no names": (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div>"
        "<div>&copy; 2020 The Gazette</div>"
    ),
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; The Gazette</table>",
    "one form": (
        f"<form id=page><nav>{MENU_HTML}</nav><div id=content>{ARTICLE_HTML}</div><footer>Bye</footer></form>"
    ),
    "intruders": (
        f"<article>{ARTICLE_HTML.replace('<p>Nobody', f'{AD_HTML}<p>Nobody')}"
        f"<form><label>Your address</label><input></form><div class=share>{MENU_HTML}</div></article>"
    ),
    "bare": ARTICLE_HTML,
    "misleading ids": (
        f"<nav>{MENU_HTML}</nav><article><h1>A hard winter</h1><p>{FIRST_PARAGRAPH}</p>"
        f"<section id=legal-status><h2>Nobody left.</h2><p>{SECOND_PARAGRAPH}</p></section></article>"
        f"<div id=related-stories><h3>More</h3>{MENU_HTML}</div>"
    ),
    "linked paragraph": (
        f"<article>{ARTICLE_HTML.replace('Nobody left.', '<a href=/x>Nobody left.</a>')}</article>"
    ),
    "inline adverts": (
        f"<article>{ARTICLE_HTML.replace('ice ', 'ice <span class=ad><span>Boots</span> now</span> ')}"
        '<ins class="adsbygoogle">Boots at half price</ins></article>'
    ),
}

FRAGMENTS = (
    "<div>|</div>|<p>|</p>|<li>|<a href=x>|</a>|<b hidden>|</b>|<!--|-->|<script>|</script>"
    '|<|>|<i x="|"|&#|word| |<svg>|<td/>'
).split("|")
TAG_SOUP = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture
def model(spark):
    return models.extractor(spark)


def blocks(page: str) -> list[str]:
    forest = dom.parse([page])
    return list(forest.lines(np.flatnonzero(forest.kind == dom.NodeKind.TEXT)).values())


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e&amp;lt;&#x41;&nbsp;f", ["ab c d", "e&lt;A f"]),
        ("<div>a<p>b</p>c</div><hr>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</Script ><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        ('<p title="a > b">c < d</p></span></div>e', ["c < d", "e"]),
        ('<p hidden>x<p>a<span style="display: none"><span>x</span>x</span>b', ["ab"]),
        (
            "<p>a<svg><title>x</title><path/></svg><select><option>x</select>b<img hidden>c",
            ["abc"],
        ),
        ('<p>cut <a href="x', ["cut"]),
        ("<p>a &#" + "9" * 5000 + ";", ["a \N{REPLACEMENT CHARACTER}"]),
        ("<p>a<i class=ad>b<i>c</i></i> <i class=ad> d</i><img class=ad>e", ["abc de"]),
    ],
    ids=range(9),
)
def test_parses_text_blocks_from_malformed_html(page, expected):
    assert blocks(page) == expected


@settings(deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=3))
def test_node_features_are_finite_and_independent_of_batching(batch):
    batched = dom.compute_node_features(dom.parse(batch))
    per_page = [dom.compute_node_features(dom.parse([page])) for page in batch]
    for name, values in batched.items():
        assert np.isfinite(values).all()
        assert np.array_equal(
            values, np.concatenate([features[name] for features in per_page])
        ), name


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(-5, 5), min_size=9, max_size=9))
def test_decode_maximizes_log_odds_without_orphan_nodes(scores):
    forest = dom.parse(["<div><p>a<p>b</div>c", "d"])
    log_odds = np.array(scores, float)
    candidates = (np.array(flags) for flags in product([False, True], repeat=9))
    best_score = max(
        log_odds[mask].sum()
        for mask in candidates
        if (mask <= mask[forest.parent]).all()
    )
    mask = extraction.decode(forest, log_odds)
    assert (mask <= mask[forest.parent]).all() and log_odds[mask].sum() == best_score


def test_exported_trees_match_mllib_probabilities(spark):
    train_df = spark.range(300, numPartitions=1).selectExpr(
        "array(sin(id), cos(id * 3) * 1e-5, id % 4) AS x",
        "double(sin(id) > 0.6 OR id % 7 = 0) AS label",
    )
    train_df = train_df.withColumn("features", array_to_vector(col("x")))
    gbt_model = GBTClassifier(maxIter=4, maxDepth=3).fit(train_df)
    predictions = gbt_model.transform(train_df).collect()
    log_odds = BoostedTrees.of(gbt_model).log_odds(
        np.array([row.x for row in predictions])
    )
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
        [row.probability[1] for row in predictions]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_hand_written_layouts(model, layout):
    assert extraction.extract_batch_texts([LAYOUTS[layout]], model) == [MAIN_TEXT]


def test_precision_and_recall_on_held_out_pages(model):
    held_out = generate_labelled_pages(300, seed=2)
    extracted = extraction.extract_batch_texts([page for page, _ in held_out], model)
    pairs = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, (_, expected) in zip(extracted, held_out)
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives >= 0.98 * sum(len(actual) for actual, _ in pairs)
    assert true_positives >= 0.98 * sum(len(expected) for _, expected in pairs)


def test_query_returns_article_element_text(spark, small):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>?", inner_html)
        )
        return "\n".join(filter(None, parts))

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_stored_rows(small, "pages")
    ]
    assert to_sorted_tuples(queries.main_texts(spark, small)) == sort_null_safe(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{MENU_HTML}</nav><div class=ad>{FIRST_PARAGRAPH}</div>", ""),
        (3, None, LAYOUTS["tags"], MAIN_TEXT),
        (3, None, LAYOUTS["tags"], MAIN_TEXT),
        (4, "u", f"<article><p>{LONG_TEXT}😀", LONG_TEXT + "😀"),
        (5, "u", "<div>" * 20_000 + f"<article>{ARTICLE_HTML}", MAIN_TEXT),
    ]
    pages_df = with_clashing_columns(pages(spark, [case[:3] for case in cases]))
    result = extraction.extract_main_text(
        pages_df.withColumn("text", lit("old")), model
    )
    assert to_sorted_tuples(result) == sort_null_safe(
        (i, url, text, len(text)) for i, url, _, text in cases
    )
    assert extraction.extract_main_text(pages(spark, []), model).isEmpty()


def test_training_requires_a_fully_labelled_page(spark):
    with pytest.raises(InputError, match="no labelled pages"):
        extraction.train_extractor(make_df(spark, SCHEMA, [{"html": ARTICLE_HTML}]))


def test_extracts_article_directly_inside_table_cell(spark):
    expected_blocks = [
        "Notes on my garden railway",
        "The line runs for forty metres between the shed and the pond, and climbs about one in"
        " fifty.",
        "Frost lifted the track last winter, so this year I laid it on a deeper bed of gravel.",
    ]
    page = """<body><table width=100%><tr><td width=150><a href=a.htm>About</a><br><a href=l.htm>
        Links</a><br><a href=g.htm>Guestbook</a></td><td><h2>{}</h2><p>{}<p>{}</td></tr></table>
        <center><small>You are visitor 10482</small></center></body>""".format(
        *expected_blocks
    )
    assert extraction.extract_batch_texts([page], models.extractor(spark)) == [
        "\n".join(expected_blocks)
    ]
