"""Tests for HTML block parsing and main-content labelling. All pages are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partledger.llm import queries
from partledger.llm.pages.blocks import parse_blocks
from partledger.llm.pages.encoding import EncodedPages
from partledger.llm.pages.examples import generate_synthetic_page
from partledger.llm.pages.extraction import extract_main_text, fit_labeller, main_texts
from partledger.llm.pages.labeller import BlockLabeller, ForwardPass
from tests.llm.support import generate_prose, table, with_clashing_columns
from tests.support.tables import values

MAIN_CONTENT = [
    "How bridges stand",
    generate_prose(1, 60),
    "Arches",
    generate_prose(2, 45),
    "Stone lasts",
    "Steel bends",
    generate_prose(3, 30),
]
ARTICLE = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p>INSERT<ul><li>{}<li>{}</ul><p>{}</p>".format(
    *MAIN_CONTENT
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>World news</a><li><a href='/b'>Sport</a></ul>"
LAYOUTS = {
    "semantic tags": f"""<header><h1>The Daily Span</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{generate_prose(4, 70)}</p></article></section></main>
        <aside><h3>About</h3><p>{generate_prose(5, 50)}</p></aside><footer><p>&copy; The Daily Span</p></footer>""",
    "class names": f"""<div class="cookieNotice">This site uses cookies. <button>OK</button></div>
        <div id="topMenu">{LINKS}</div><div class="row"><div class="col post-body">
        {ARTICLE.replace("INSERT", f'<div class="ad-slot"><p>{generate_prose(6, 20)}</p></div>')}</div>
        <div class="col sidebar"><p>{generate_prose(5, 50)}</p></div></div><div class="comment-list"><div class="comment">
        <b>Sam</b><p>{generate_prose(4, 70)}</p></div></div><form><label>Your name</label><input></form>
        <div class="site-footer">{generate_prose(7, 20)}</div>""",
    "no names": f"""<div class="x1">{LINKS}</div><div class="x2">{ARTICLE}</div>
        <div class="x3"><h3>More stories</h3>{LINKS}</div><div class="x4">&copy; 2024 The Daily Span</div>""",
}
SOUP_TAGS = "<a> <b> <br> <div> <li> <option> <p> <td> <tr> <x-card>".split()


def make_pages(spark, rows):
    rows_with_text = [(*row, "old") for row in rows]
    return with_clashing_columns(
        table(spark, "page_id long, html string, text string", rows_with_text)
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(make_pages(spark, []))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;&#x1F600;<br>d<p>e</p>f",
            ["a bc &😀 d", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<div>a<span hidden>x<span>y</span>z</span>b<div style='display: none'><p>x</div>c</div>",
            ["ab", "c"],
        ),
        ("<p>a<script>x</script>b<svg><g><text>x</text></g></svg>c</p>", ["abc"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b>1 < 2<hr>3",
            ["a", "b", "c", "1 < 2", "3"],
        ),
        ("<![broken[ x ]]>a &lt;b&gt; &am", ["a <b> &am"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=[
        "inline",
        "invisible",
        "hidden",
        "invisible within a line",
        "unclosed",
        "broken",
        "deep",
    ],
)
def test_parse_blocks_extracts_visible_text(html, expected):
    assert [block.text for block in parse_blocks(html)] == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        pytest.param("<p>a<a href='x", ["a"], id="cut off in a tag"),
        pytest.param("<p>a<!-- <p>b", ["a"], id="cut off in a comment"),
        pytest.param("<p>a<script>b", ["a"], id="cut off in a script"),
        pytest.param(
            f"a&#{'1' * 5000};b&#{'0' * 5000}67;", ["a\ufffdbC"], id="long references"
        ),
        pytest.param(
            "<P TITLE='a > b' x=it's>c<!-->d<!-- > --!>e</P>",
            ["cde"],
            id="brackets that close nothing",
        ),
        pytest.param(
            "<p>a<script src='x'/>b<SCRIPT>1<2</Script >c", ["abc"], id="script endings"
        ),
        pytest.param(
            "<p>a<textarea></p></textarea><select><option>x</select>b",
            ["ab"],
            id="form controls",
        ),
        pytest.param("<div>a</br>b</p>c</div>", ["a b", "c"], id="stray end tags"),
        pytest.param(
            "<b><p>one</b> two</p>three", ["one two", "three"], id="misnested"
        ),
        pytest.param(
            "<li>a <x-term>b</x-term> <math><mi>c</mi></math>",
            ["a b c"],
            id="unknown within a line",
        ),
        pytest.param(
            "<x-card>a</x-card> <x-card>b</x-card>",
            ["a", "b"],
            id="unknown on their own",
        ),
    ],
)
def test_parse_blocks_handles_malformed_or_unusual_markup(html, expected):
    assert [block.text for block in parse_blocks(html)] == expected


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "<!--", "</", "<?"])
def test_unterminated_markup_is_parsed_in_single_pass(opening):
    assert [block.text for block in parse_blocks("<p>a" + opening * 200_000)] == ["a"]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*SOUP_TAGS, *[tag.replace("<", "</") for tag in SOUP_TAGS], "x", "y", " "]
        )
    )
)
def test_arbitrary_nesting_preserves_visible_text(fragments):
    texts = [block.text for block in parse_blocks("".join(fragments))]
    assert all(texts) and "".join(texts).replace(" ", "") == "".join(
        filter(str.isalpha, fragments)
    )


def test_unclosed_anchor_does_not_close_article():
    blocks = parse_blocks("<a name=top><article><p><a href=/news/>one</a> two<p>three")
    assert [(block.text, block.linked_chars) for block in blocks] == [
        ("one two", 3),
        ("three", 0),
    ]
    assert all("article" in block.container.path for block in blocks)


def test_unclosed_svg_does_not_change_path_of_preceding_text():
    (block,) = parse_blocks("<p>a<svg></p>")
    assert block.container.path == {"p"}


def test_block_records_container_path_and_linked_chars():
    (block,) = parse_blocks(
        "<div id='mainMenu' class='top-bar'><p>see <a href='/'>this</a>"
    )
    assert (
        block.container.path == {"div", "p", ".main", ".menu", ".top", ".bar"}
        and block.linked_chars == 4
    )


def test_backpropagation_matches_finite_differences():
    blocks, labels = zip(*[generate_synthetic_page([], seed) for seed in range(3)])
    encoded, labels = EncodedPages.of([*blocks, []]), np.concatenate(labels)
    model = BlockLabeller.fit(encoded, labels, steps=3)

    def loss(weights):
        log_odds = ForwardPass(BlockLabeller(model.features, weights), encoded).log_odds
        return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).mean()

    gradient = ForwardPass(model, encoded, keep_steps=True).gradient(labels)
    for step in np.random.default_rng(0).normal(0, 1e-6, (5, len(gradient))):
        assert gradient @ step == pytest.approx(
            (loss(model.weights + step) - loss(model.weights - step)) / 2, rel=1e-3
        )


def test_labeller_uses_bidirectional_context_from_same_page_only(labeller):
    def predict_log_odds(*pages):
        return ForwardPass(
            labeller, EncodedPages.of([parse_blocks(html) for html in pages])
        ).log_odds[2]

    render_page = "<div><p>{}</p></div><p>two<p>three<p>four<div><p>{}</p></div>".format
    baseline = predict_log_odds(render_page("one", "five"))
    assert (
        predict_log_odds(render_page("<a>one", "five"))
        != baseline
        != predict_log_odds(render_page("one", "<a>five"))
    )
    assert predict_log_odds(
        render_page("one", "five"), LAYOUTS["no names"]
    ) == pytest.approx(baseline, abs=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(labeller, layout):
    assert main_texts([LAYOUTS[layout].replace("INSERT", "")], labeller) == [
        "\n\n".join(MAIN_CONTENT)
    ]


def test_labeller_accuracy_on_held_out_layouts(labeller):
    blocks, labels = zip(
        *[generate_synthetic_page([], seed) for seed in range(50_000, 50_200)]
    )
    assert (
        np.mean(labeller.is_main(EncodedPages.of(blocks)) == np.concatenate(labels))
        > 0.985
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(html):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                [
                    " ".join(unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ],
            )
        )

    rows = values(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in rows
    ]
    assert values(queries.page_main_texts(spark, sample_dir)) == expected


def test_extract_main_text_handles_edge_cases(spark, labeller):
    paragraphs = [generate_prose(seed, 5 + seed % 60) for seed in range(3000)]
    long_html = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint</footer>"
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{LINKS}</nav>"),
        (3, long_html),
        (3, long_html),
    ]
    extracted_df = extract_main_text(make_pages(spark, rows), labeller)
    assert extracted_df.columns == make_pages(spark, rows).columns
    assert values(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        *[(3, "\n\n".join(paragraphs))] * 2,
    ]
    assert extract_main_text(make_pages(spark, []), labeller).isEmpty()
