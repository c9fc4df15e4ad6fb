from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.extraction import (
    crf,
    extract_main_text,
    given_examples,
    self_labelled_examples,
    train_extractor,
)
from tallyhouse.llm.extraction.blocks import Page
from tallyhouse.llm.extraction.features import extract_block_features
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df

TITLE = generate_text("title", 5)
FIRST = generate_text("first", 70) + "."
SECOND = generate_text("second", 45) + "."
UNRELATED_TEXT = generate_text("other", 40) + "."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Home</a>' * 5 + "</ul>"
BODY_HTML = f"<p>{FIRST}</p><h2>Next</h2><ul><li>One<li>Two</ul><p>Yes.<p>{SECOND}</p>"
ARTICLE_TEXT = "\n".join([TITLE, FIRST, "Next", "One", "Two", "Yes.", SECOND])
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY_HTML}"
USER_COMMENTS_HTML = (
    f'<div><a href="/someone">Someone</a><p>{UNRELATED_TEXT}</p></div>' * 6
)
LAYOUTS = {
    "comments as articles": f"<div class=post>{ARTICLE_HTML}</div>"
    f"<section>{f'<article><p>{UNRELATED_TEXT}</article>' * 6}</section>",
    "unnamed comments": f"<main><div>{ARTICLE_HTML}</div><section>{USER_COMMENTS_HTML}</section></main>",
    "captioned comments": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>{f'<p>{UNRELATED_TEXT}' * 12}</div>",
    "labelled comments": f'<article>{ARTICLE_HTML}<div aria-label="Comments"><p>{UNRELATED_TEXT}</div></article>',
    "teasers": f"<article>{ARTICLE_HTML}</article>"
    f"<div>{f'<article><h3><a href=/>More</a></h3><p>{UNRELATED_TEXT}</article>' * 3}</div>",
    "misleading names": f'<div class="layout-sidebar"><article class="comments-open">{ARTICLE_HTML}'
    f"</article></div><div class=comments>{USER_COMMENTS_HTML}</div>",
    "halves": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML.replace("Yes.", "Yes.</div><div>")}</div>""",
    "links inside": f"<article>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div></article>",
    "columns": f'<div class="site-content"><div>{ARTICLE_HTML}</div><div><p>{UNRELATED_TEXT}{NAV_LINKS_HTML}</div></div>',
    "tags": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>{TITLE}
        </h1></header>{BODY_HTML}<footer>{UNRELATED_TEXT}</footer></article><aside><p>{UNRELATED_TEXT}</aside></main>""",
    "names": f"""<body class="has-sidebar"><div class="cookieBar">{UNRELATED_TEXT}</div><div id="top-menu">
        {NAV_LINKS_HTML}</div><div class="post tag-ads"><h1>{TITLE}</h1><div class="entry-content">{BODY_HTML}
        </div></div><div id="sidebar"><h3>More</h3><p>{UNRELATED_TEXT}</div>
        <div id="footer">{UNRELATED_TEXT}</div>""",
    "interrupted": f"""<article><h1>{TITLE}</h1><div class="ad-slot">{UNRELATED_TEXT}</div>{BODY_HTML}<form><p>
        {UNRELATED_TEXT}</p><button>Send</button></form><section id="comments"><h2>Replies</h2>
        {f'<article class="comment"><div class="content"><p>{UNRELATED_TEXT}</div></article>' * 30}""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div><h1>{TITLE}</h1>{BODY_HTML}</div><div>&copy; Nobody</div>",
    "sections": f"""<div>{NAV_LINKS_HTML}</div><div><h1>{TITLE}</h1><div>
        {BODY_HTML.replace("<h2>", "</div><div><h2>")}</div></div><div>{UNRELATED_TEXT}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>{BODY_HTML}<tr><td>&copy; Nobody</table>",
    "framed": f"<form><nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{BODY_HTML}</article></form>",
    "unnamed asides": f"<div class=x1>{UNRELATED_TEXT}</div><article><h1>{TITLE}</h1>{BODY_HTML}</article>"
    f"<div class=x2><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>",
}


def pages(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(df.selectExpr("*", "'stale' AS text"))


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [
        (
            n,
            None,
            f"<nav>{NAV_LINKS_HTML}</nav><article><p>{generate_text(n, 90)}</article>",
        )
        for n in range(20)
    ]
    return train_extractor(
        self_labelled_examples(pages(spark, [*rows, (99, None, None)]))
    )


def test_strips_markup_and_decodes_entities_once():
    html = """<!DOCTYPE html><title>No</title><script>x = "</p>no"</script><!-- <p>no -->
        <P title="a > b">A&amp;lt;\t&#x42;&nbsp; <b>c<i>d</b></i> 1 < 2<br>e<style>no</STYLE>
        <p hidden>no<p>f<span style="display: none">no</span><svg/><div>g</div>h</q><a href="open"""
    assert [block.text for block in Page(html).blocks] == [
        "A&lt; B cd 1 < 2",
        "e",
        "f",
        "g",
        "h",
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' x", *"<p> </p> <b> </b> <li> </div> <!--".split()])
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    page = Page("".join(fragments))
    assert all(block.text and block.text == block.text.strip() for block in page.blocks)
    assert len(extract_block_features(page)) == len(page.blocks)


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    for size in (1, 2, 6, 6, 6):
        shapes = {"emission": size, "transition": (2, 2, 2)}
        weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
        link_types, true_labels = rng.integers(2, size=(2, size))

        def score(labels) -> float:
            transitions = zip(link_types[1:], pairwise(labels))
            return weights["emission"] @ labels + sum(
                weights["transition"][k][p] for k, p in transitions
            )

        labellings = list(product((0, 1), repeat=size))
        decoded = crf.viterbi(
            weights["emission"].tolist(), link_types, weights["transition"].tolist()
        )
        assert tuple(decoded) == max(labellings, key=score)

        sequences = crf.LabelledSequences(
            np.array([size]),
            np.ones(size, int),
            np.arange(size),
            link_types,
            true_labels,
        )
        for name, gradient in crf.compute_gradients(weights, sequences).items():
            for idx in np.ndindex(gradient.shape):
                losses = []
                for step in (1e-6, -1e-6):
                    weights[name][idx] += step
                    losses.append(
                        np.logaddexp.reduce(list(map(score, labellings)))
                        - score(true_labels)
                    )
                assert (losses[0] - losses[1]) / 1e-6 == pytest.approx(
                    gradient[idx], abs=1e-4
                )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert extractor.predict(pa.array([LAYOUTS[layout]]))["text"] == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "html",
    [
        f"<article><p>{FIRST}</article><article><p>{SECOND}</article><footer>{UNRELATED_TEXT}</footer>",
        f"<article><p>{FIRST}<p class=ad>{UNRELATED_TEXT}<p>{SECOND}<p class=ad>{UNRELATED_TEXT}</article>",
    ],
    ids=["nothing but cards", "alone between adverts"],
)
def test_keeps_main_text_regardless_of_adjacent_blocks(extractor, html):
    assert extractor.predict(pa.array([html]))["text"] == [f"{FIRST}\n{SECOND}"]


def test_extracts_edge_case_pages_in_full_and_preserves_columns(spark, extractor):
    lines = [generate_text(n, 8) for n in range(20_000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{UNRELATED_TEXT}</footer>": "",
        FIRST: FIRST,
        f"<article>{'<div>' * 5000}{FIRST}": FIRST,
        "<article><p>" + "<p>".join(lines): "\n".join(lines),
    }
    pages_df = pages(spark, [(None, None, html) for html in expected] * 2)
    actual = extract_main_text(
        pages_df.selectExpr("*", "html AS was"), extractor
    ).collect()
    assert len(actual) == 2 * len(expected) and {row.key for row in actual} == {"mine"}
    assert {row.was: row.text for row in actual} == expected


def test_manual_labels_determine_main_text(spark):
    rows = [
        (f"<article>{generate_text(n, 30)}</article><aside>{n}</aside>", str(n))
        for n in range(20)
    ]
    labelled_df = make_df(
        spark, "html string, main_text string", [*rows, (None, "a"), ("a", None)]
    )
    aside_extractor = train_extractor(given_examples(labelled_df))
    assert aside_extractor.predict(pa.array([f"<article>{FIRST}<aside>77"]))[
        "text"
    ] == ["77"]


def test_untrained_extractor_returns_no_text_and_handles_empty_input(spark):
    untrained_extractor = train_extractor(
        self_labelled_examples(pages(spark, []), layouts=0)
    )
    assert untrained_extractor.predict(pa.array([LAYOUTS["tags"]]))["text"] == [""]
    assert extract_main_text(pages(spark, []), untrained_extractor).isEmpty()
