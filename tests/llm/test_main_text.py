import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringfence.llm.html_blocks import PageParser, build_feature_vectors
from ringfence.llm.lstm import Tagger
from ringfence.llm.main_text import MainTextExtractor
from ringfence.llm.page_layouts import generate_labelled_page
from tests.llm.support import (
    assert_clashing_columns_kept,
    prose,
    with_clashing_columns,
    random_words,
)
from tests.support.tables import frame

ONE, TWO, THREE, OTHER = (prose(36, seed) for seed in range(4))
MENU = '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a>'
ARTICLE = f"<h1>A title</h1><p>{ONE}<p>{TWO}</p>{{}}<h2>More</h2><p>{THREE}</p>"
EXPECTED = f"A title\n{ONE}\n{TWO}\nMore\n{THREE}"

FRAGMENTS = [
    *"<>/=\"' &#;x1ſ\n",
    "<p",
    "<a href",
    "</",
    "<!--",
    "script",
    "br",
    "<li>",
    "</li>",
]

# Synthetic page layouts that all contain the same article.
LAYOUTS = {
    "landmarks": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><h1>The Site</h1><nav>{MENU}</nav></header>
        <div class="cookie-banner"><p>{OTHER}</p><button>Accept</button></div>
        <main><article>{ARTICLE.format('<div class="ad">Buy one today.</div>')}</article>
        <section id="comments"><h3>2 comments</h3><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><label>Your name</label><input></form>
        <footer>&copy; The Site</footer><script>let a = "</p><p>no";</script></body></html>""",
    "class names": f"""<div id="topBar">{MENU}</div><div class="row"><div class="post-body">
        {ARTICLE.format(f'<div class="sponsored"><p>{OTHER}</p></div>')}</div>
        <div class="sidebar"><h3>Most read</h3><p>{OTHER}</p></div></div>
        <div class="comment"><p>{OTHER}</p></div><div id="footer">All rights reserved.</div>""",
    "no hints": f"""<div class="x1">{MENU}</div><div class="x2">{ARTICLE.format("")}</div>
        <div class="x3"><ul><li><a href="/a">Another story</a><li><a href="/b">Older</a></ul></div>
        <div>&copy; 2026 The Site</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE.format('')}<tr><td>&copy; The Site</table>",
    "page in a form": f"<form><nav>{MENU}</nav><article>{ARTICLE.format('')}</article></form>",
    "wrapper": f"<div class='sidebar-layout'><main>{ARTICLE.format('')}</main>{OTHER}</div>",
    "bare": ARTICLE.format(""),
}


def make_pages(spark, html_pages):
    return frame(spark, "page_id long, html string", [*enumerate(html_pages)])


@pytest.fixture(scope="module")
def extractor(spark, samples):
    return MainTextExtractor.fit(
        spark.read.parquet(str(samples / "sf0.01" / "pages.parquet"))
    )


@pytest.mark.parametrize(
    "source, texts",
    [
        ("<p>a <b>b</b>c\n d<br>e<p>f<br> <br>g", ["a bc d e", "f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2 &am",
            ["<b> &amp; é😀 1 < 2 &am"],
        ),
        ("<P title='a > b'>x<!-- <p>no --></SPAN>y</div>z</P>", ["xyz"]),
        ("<p>a<SCRIPT>if (a<b) x='</p>'</script >b<style>never closed", ["ab"]),
        ("<ul><li>a<li>b</ul>c<a href='cut off", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep &#" + "9" * 5_000 + ";", ["deep �"]),
        ("text" + "<a " * 50_000, ["text"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(source, texts):
    assert [block.text for block in PageParser().blocks(source)] == texts


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_html_yields_trimmed_blocks_with_finite_features(fragments):
    blocks = PageParser().blocks("start" + "".join(fragments))
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert np.isfinite(build_feature_vectors([blocks])).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5])
    tagger = Tagger(
        *(rng.normal(size=p.shape) for p in Tagger.untrained(4, 3, 2).parameters)
    )
    inputs = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - tagger.predict(inputs, lengths))).mean()

    for param, grad in zip(
        tagger.parameters, tagger.gradients(inputs, lengths, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_tagger_is_bidirectional_and_isolates_sequences():
    tagger = Tagger.untrained(4)
    lengths = np.array([5, 2])
    inputs = np.random.default_rng(0).normal(size=(7, 4))
    for endpoint in (0, 4):
        perturbed = inputs + 9 * (np.arange(7) == endpoint)[:, None]
        prediction_changed = tagger.predict(perturbed, lengths) != tagger.predict(
            inputs, lengths
        )
        assert prediction_changed.tolist() == [True] * 5 + [False] * 2


def test_extracts_main_text_from_unseen_layouts(spark, extractor):
    rows = extractor.extract(make_pages(spark, LAYOUTS.values())).collect()
    assert {name: row.text for name, row in zip(LAYOUTS, rows)} == dict.fromkeys(
        LAYOUTS, EXPECTED
    )


def test_accuracy_on_held_out_generated_pages(extractor):
    held_out_pages = [
        generate_labelled_page(random_words(500, 1), 10**6 + n, PageParser())
        for n in range(300)
    ]
    blocks, labels = zip(*held_out_pages)
    predictions = (
        extractor.tagger.predict(
            build_feature_vectors(blocks), np.array([*map(len, blocks)])
        )
        >= 0.5
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.97


def test_handles_edge_case_and_long_pages(spark, extractor):
    lines = [prose(20, seed) for seed in range(5_000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(lines)}</article><footer>end</footer>"
    html_pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU}</nav>",
        "<article>😀 é",
        long_page,
        long_page,
    ]
    rows = extractor.extract(
        with_clashing_columns(make_pages(spark, html_pages), "text")
    ).collect()
    expected = ["", "", "", "", "😀 é", *["\n".join(lines)] * 2]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]
    assert_clashing_columns_kept(rows)


def test_empty_table(spark):
    empty_df = make_pages(spark, [])
    assert (
        MainTextExtractor.fit(empty_df, generated_pages=20, steps=2)
        .extract(empty_df)
        .collect()
        == []
    )
