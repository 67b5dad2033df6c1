"""Test main text extraction on synthetic HTML pages."""

import pytest

from tastemill.llm.extraction import extract_main_text, extract_page_text

LONG_SENTENCE = "A sentence with some length, a few commas, and enough further words to count as a real paragraph."
LINK_BLOCK_HTML = (
    "<div>"
    + "<p><a href='/'>Another story, with a long title, that is not part of this one</a>"
    * 9
    + "</div>"
)
HTML_CASES = [
    (
        "<nav>Home</nav><article><h1>T</h1><p><b>a &amp;\n b<br>c<p>d<i>e</i></article><footer>f",
        "T\n\na & b c\n\nde",
    ),
    (
        f"<script>x='</p>'</script>{LINK_BLOCK_HTML}<div><p>{LONG_SENTENCE}<div class='ad'>Buy</div><p>End.</div>",
        f"{LONG_SENTENCE}\n\nEnd.",
    ),
    (
        f"<div><p>{LONG_SENTENCE}</div><div id='comments'>{f'<p>{LONG_SENTENCE}' * 9}</div>",
        LONG_SENTENCE,
    ),
    (
        f"<h1>T</h1><div><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}</div>{LINK_BLOCK_HTML}<div><p>{LONG_SENTENCE}</div>",
        "\n\n".join(["T", LONG_SENTENCE, LONG_SENTENCE, LONG_SENTENCE]),
    ),
    (
        f"<main><p>{LONG_SENTENCE}<ul><li>one<li>two</ul><form>Name</form><p hidden>no</main>",
        f"{LONG_SENTENCE}\n\none\n\ntwo",
    ),
    ("<div>" * 5000 + "deep", "deep"),
    ("<![broken]><p>text</span></div>", "text"),
    (LINK_BLOCK_HTML, ""),
]


@pytest.mark.parametrize(("html", "text"), HTML_CASES, ids=range(len(HTML_CASES)))
def test_extracts_main_text(html, text):
    assert extract_page_text(html) == text


def test_preserves_null_and_duplicate_pages(spark):
    rows = [
        (1, None, None, "x"),
        (None, "u", "<p>😀é", "x"),
        (None, "u", "<p>😀é", "x"),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    result = extract_main_text(pages).orderBy("n_chars").collect()
    assert list(map(tuple, result)) == [
        (1, None, "", 0),
        (None, "u", "😀é", 2),
        (None, "u", "😀é", 2),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
