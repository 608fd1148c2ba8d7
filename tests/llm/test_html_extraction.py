import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_passthrough_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wakeline.llm.html_extraction import extract_main_text, main_text

# All pages in this module are synthetic test data.
ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
NOISE = generate_text("noise", 80)
ASIDE = generate_text("aside", 20)
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 6)}</a>' for i in range(9))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"<header><h1>Site</h1></header><article><h1>Hi</h1></article><footer>{NOISE}</footer>",
            ["Hi"],
        ),
        (
            f"<article><header><h1>Hi</h1></header><p>{ONE}<footer>tags</footer></article><p>{NOISE}",
            ["Hi", ONE],
        ),
        (
            f"<article><p>{ONE}<div class='top-ad'>{NOISE}</div><p>A<p>B<p>C<p>D</article>",
            [ONE, *"ABCD"],
        ),
        (
            f"<main><p>{ONE}</p><section id=userComments><article><p>{NOISE}</article></section></main>",
            [ONE],
        ),
        (
            f"<div class=cookie_notice>{NOISE}</div><div><p>{ONE}<form><p>{NOISE}</form></div><aside>{NOISE}",
            [ONE],
        ),
        (
            f'<title>T</title><style>p{{}}</style><script>x="</p>{NOISE}"</script><!-- {NOISE} --><p>{ONE}',
            [ONE],
        ),
        (
            f"<p hidden>{NOISE}<p style='display: none'>{NOISE}<p>{ONE}<noscript>{NOISE}</noscript>",
            [ONE],
        ),
        (
            "<p>a&amp;b &lt;p&gt;\n\t&#233;&#xE9;&nbsp; x<b>y</b><br>z<br> <br>next",
            ["a&b <p> éé xy z", "next"],
        ),
        (
            f"<p><b>{ONE}<br><p>see <a href=/x>this</a>.</i></span><ul><li>a<li>b</ul>",
            [ONE, "see this.", "a", "b"],
        ),
        (f"<article><p>{ONE}<p><a href=/x>source</a></article>", [ONE, "source"]),
        (f"<p>{ONE}<pre><span class=comment># why</span></pre>", [ONE, "# why"]),
        (
            f"<form><div class=content-sidebar><h1>Hi</h1><p>{ONE}<div class=sidebar>{NOISE}</form>",
            ["Hi", ONE],
        ),
        (
            f"<body class=nav-open><div class='has-sidebar shadow'><p>{ONE}<![odd[x]]>",
            [ONE],
        ),
        (
            f"<nav>{NOISE}</nav><ul>{LINKS}</ul><div class=ad>{NOISE}</div><article></article>",
            [],
        ),
        (
            f"<div>{ASIDE}</div><div><p>{ONE}<p>{TWO}</div><div>{ASIDE}</div>",
            [ONE, TWO],
        ),
        (
            f"<div><div>{ONE}</div><div><p>A</div><div>{TWO}</div></div><div>{ASIDE}</div>",
            [ONE, "A", TWO],
        ),
        (
            f"<h1>Hi</h1><div><p>{ONE}<div><p>A<p>B</div><p>{TWO}</div><p>Thanks",
            ["Hi", ONE, "A", "B", TWO],
        ),
        (
            f"<table><tr><td>{ASIDE}<td>{ONE}<br><br>{TWO}<td>{ASIDE}</table>",
            [ONE, TWO],
        ),
        (
            f"<div><h1>Hi</h1><p>{ONE}<p>{TWO}</div><article>{ASIDE}</article>",
            ["Hi", ONE, TWO],
        ),
        (
            f"<div class=sidebar-wrap><main><header><h1>Hi</h1></header><p>{ONE}</main></div><p>{ASIDE}",
            ["Hi", ONE],
        ),
        ("just words", ["just words"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_strips_boilerplate_and_markup(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


def test_finds_main_content_by_text_distribution_without_semantic_markup():
    def wrap_in_divs(content):
        return f"<div><div>{content}</div></div>"

    short_block = wrap_in_divs(generate_text(3, 5))
    medium_block = wrap_in_divs(generate_text(4, 20))
    article = wrap_in_divs(f"<h2>Hi</h2><p>{ONE}</p><p>Short.</p><div>{TWO}</div>")
    page = f"{short_block}{wrap_in_divs(LINKS)}{article}{wrap_in_divs(LINKS)}{wrap_in_divs(TWO)}{medium_block}{short_block}"
    assert main_text(page).split("\n\n") == ["Hi", ONE, "Short.", TWO, TWO]


TAGS = "<p> </p> <div> </div> <article> <h1> <form> <script>".split()
MALFORMED_FRAGMENTS = "< > </ <! <![ <!-- --> &# &#x110000; &#xD800; = ' x".split()


@given(
    st.lists(
        st.sampled_from(TAGS + MALFORMED_FRAGMENTS) | st.text(max_size=3), max_size=25
    )
)
@settings(deadline=None, max_examples=500)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block == " ".join(block.split())
        for block in text.encode().decode().split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    deeply_nested_html, oversized_char_ref = (
        "<div>" * 30_000 + "end",
        f"a&#{'9' * 5000};",
    )
    pages = [
        (1, None),
        (2, ""),
        (None, f"<p>{ONE}" * 5000),
        (3, deeply_nested_html),
        (3, deeply_nested_html),
        (4, oversized_char_ref),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "page_id bigint, html string"), "text"
    )
    assert_passthrough_preserved(extracted_df := extract_main_text(pages_df))
    expected_texts = [
        "",
        "",
        "\n\n".join([ONE] * 5000),
        "end",
        "end",
        "a\N{REPLACEMENT CHARACTER}",
    ]
    assert_rows(
        extracted_df.select("page_id", "text"),
        zip((page[0] for page in pages), expected_texts),
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
