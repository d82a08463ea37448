from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_preserves_other_columns,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from zonelytics.llm.html.boosting import BoostedTrees
from zonelytics.llm.html.dom import Forest
from zonelytics.llm.html.extraction import decode_tree, extract_main_text, fit_extractor
from zonelytics.llm.html.features import node_features
from zonelytics.llm.html.layouts import Layout

# Handwritten test pages, independent of the generated training layouts.
TITLE = "Harbour reopens after storm"
LINES = [
    f"{generate_text(1, 45)}.",
    "Yes.",
    f"{generate_text(2, 70)}.",
    f"{generate_text(3, 25)}.",
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
NOISE = f"{generate_text(9, 30)}."
MENU = "<ul>" + "<li><a href='/a'>World news</a></li>" * 5 + "</ul>"
PAGES = {
    "semantic": f"""<header><h1><a href=/>The Daily</a></h1><nav>{MENU}</nav></header><main><article><h1>{TITLE}</h1>
        {BODY}<aside>{NOISE}</aside></article><section id=comments><h2>3 comments</h2>
        {f"<article class=comment><p>{NOISE} {NOISE}</p></article>" * 3}</section></main><footer>{NOISE}</footer>""",
    "classes": f"""<div class=cookie-bar>{NOISE}<button>OK</button></div><div id=topMenu>{MENU}</div>
        <div class="layout with-sidebar"><div class=post-body><h1>{TITLE}</h1><p>{LINES[0]}<p>{LINES[1]}
        <div class=ad-slot>{NOISE}</div><p>{LINES[2]}<p>{LINES[3]}</div><div class=sidebar><p>{NOISE}</div></div>
        <form><label>Get our weekly letter.</label><input></form><div id=footer>&copy; 2026 The Daily</div>""",
    "unnamed": f"""<div class=q1>{MENU}</div><div class=q2><h1>{TITLE}</h1>{BODY}</div>
        <div class=q3><h3>Read on</h3>{MENU}</div><div class=q4>&copy; 2026 The Daily. All rights reserved.</div>""",
    "misleading": f"""<form id=page><div class=menu>{MENU}</div><div class="post has-comments author-jo">
        <h1>{TITLE}</h1>{BODY}<span class=sponsored>{NOISE}</span></div>
        <div class=footer-content><p>{NOISE}</p></div></form>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{"<br><br>".join(LINES)}
        <tr><td>&copy; The Daily <a href=/>Contact</a></table>""",
}


def make_pages_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("text", "html")


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        with_conflicting_columns(
            make_pages_df(spark, [None, "", f"<article>{generate_text(8)}</article>"])
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e&amp;&lt;p&gt;&#233;&nbsp;f", ["a bc d", "e&<p>é f"]),
        (
            "<script>x = '</p><p>'</script><style>p {}</style><!-- <p>no --><title>t</title>a",
            ["a"],
        ),
        ("<P title='a > b'>1 < 2<BR>3</div></p></p>4", ["1 < 2", "3", "4"]),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>a<button>no<br></button>b",
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><svg/><p>e<a href='",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>&#" + "9" * 5000 + ";<![bogus]><script>unended", ["�"]),
    ],
    ids=range(6),
)
def test_parsed_text_matches_browser_rendering(page, blocks):
    assert list(filter(None, Forest([page]).texts)) == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <h1> <svg> <!-- < ' & x".split()
        )
    )
)
def test_page_features_are_independent_of_other_pages_in_batch(fragments):
    single_page_features = node_features(Forest(["".join(fragments)]))
    assert np.array_equal(
        node_features(Forest([PAGES["semantic"], "".join(fragments)]))[
            -len(single_page_features) :
        ],
        single_page_features,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 100), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_finds_optimal_consistent_labelling(nodes):
    parents = [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    log_odds = [odds for _, odds in nodes]
    consistent_labellings = [
        list(keep_mask)
        for keep_mask in product([False, True], repeat=len(nodes))
        if all(np.take(keep_mask, parents) >= keep_mask)
    ]
    decoded = decode_tree(parents, log_odds)
    assert decoded in consistent_labellings and np.dot(decoded, log_odds) == max(
        np.dot(consistent_labellings, log_odds)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    trees = BoostedTrees.fit(features[:3000], labels[:3000])
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_extracts_exact_article_text_from_handwritten_pages(spark, model):
    actual = collect_by_id(
        extract_main_text(make_pages_df(spark, PAGES.values()), model), "text"
    )
    for doc_id, name in enumerate(PAGES):
        assert actual[doc_id].split("\n") == [TITLE, *LINES], name


def test_accuracy_on_unseen_layouts(spark, model):
    layouts = [Layout(seed) for seed in range(10_000, 10_200)]
    actual = collect_by_id(
        extract_main_text(
            make_pages_df(spark, [layout.html for layout in layouts]), model
        ),
        "text",
    )
    assert (
        np.mean(
            [
                actual[doc_id] == "\n".join(layout.main_text)
                for doc_id, layout in enumerate(layouts)
            ]
        )
        > 0.85
    )


def test_handles_edge_case_pages(spark, model):
    long_page = f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{BODY * 1500}</article>"
    rows = [None, "", f"<nav>{MENU}</nav><script>x</script>", long_page, "<div>" * 5000]
    rows += [(None, PAGES["semantic"])] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows)).selectExpr(
            "*", "1 AS text"
        ),
        model,
    )
    texts = [
        text for _, text in collect_sorted_tuples(extracted_df.select("doc_id", "text"))
    ]
    assert texts == [
        *["\n".join([TITLE, *LINES])] * 2,
        "",
        "",
        "",
        "\n".join([TITLE, *LINES * 1500]),
        "",
    ]
    assert_preserves_other_columns(extracted_df)


def test_empty_table(spark):
    pages = make_pages_df(spark, [])
    assert (
        collect_sorted_tuples(extract_main_text(pages, fit_extractor(pages, layouts=5)))
        == []
    )
