"""Test that text extraction removes boilerplate and recovers the original articles exactly."""

import pytest

from cartlake.llm import site_templates
from cartlake.llm.markup import ParsedPage
from cartlake.llm.site_templates import extract_text, find_templates
from tests.comparison import rows
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def create_pages_df(spark, pages: list[tuple]):
    records = [(n, f"https://{host}/{n}", html) for n, (host, html) in enumerate(pages)]
    return spark.createDataFrame(records, SCHEMA)


def collect_texts(extracted_df) -> list[str]:
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a\n  b<b>c</b> <i>d</i><p> e <br>f", "a bc d\ne\nf"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &nosuch; 1 < 2",
            "<p> &amp; ééé &nosuch; 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a',
            "a",
        ),
        ("<p title=\"a > b\" data-x='<'>a</p><script>never closed <p>b", "a"),
        (
            "<p hidden>a</p><p style='display: none'>b</p><select><option>c</select>d",
            "d",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<b><p>a</b>b</p></div></span>c", "ab\nc"),
        (
            "<header>a</header><div>b</div><article><header><h1>c</h1></header>d</article>",
            "c\nd",
        ),
        (
            "<main>a <span class=ad>b</span>c<form>d</form><div id='comments'>e</div></main>",
            "a c",
        ),
        ("<article>a</article><aside><article>b</article></aside>", "a"),
        (
            "<div class='with-sidebar'><main>a</main><div class=sidebar>b</div></div>",
            "a",
        ),
        (
            "<form><h1>Title</h1><p>All of it</p></form><footer>b</footer>",
            "Title\nAll of it",
        ),
        (
            "<ul><li><a href=/a>a</a><li><a href=/b>b</a></ul><p class='lead shadow'>c",
            "c",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert ParsedPage(html).text(template=(), keep_frame=False) == (text, 0)


@pytest.mark.parametrize("max_broadcast_bytes", [2**25, -1])
def test_block_frequency_removes_boilerplate_without_semantic_markup(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(site_templates, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    layout = "<div><a href='/?s={0}'>Home</a> News</div><div><p><b>Note</b> {0}</p><p>Call us</div>"
    pages = [("big.example", layout.format(n)) for n in range(6)]
    pages += [("other.example", "<p>Call us</p><p>Tomorrow</p>")]
    extracted_df = extract_text(create_pages_df(spark, pages), trust_markup=False)
    assert collect_texts(extracted_df) == [
        *(f"Note {n}" for n in range(6)),
        "Call us\nTomorrow",
    ]
    assert rows(extracted_df, "n_template_blocks") == [(0,), *[(2,)] * 6]


def test_keeps_duplicate_articles_and_quotations_but_removes_rotating_ads(spark):
    layout = "<div>Offer {}</div><article><p>{}</p><p>{}</p><p>Share this story</p></article>"
    stories = [(f"Story {n}", "A quotation" if n < 4 else f"End {n}") for n in range(9)]
    stories += [stories[0]] * 40
    pages = [
        ("news.example", layout.format(n % 3, *story))
        for n, story in enumerate(stories)
    ]
    extracted_df = extract_text(create_pages_df(spark, pages), trust_markup=False)
    assert collect_texts(extracted_df) == ["\n".join(story) for story in stories]


def test_applies_templates_from_previous_crawl_to_new_pages(spark):
    previous_crawl_df = create_pages_df(
        spark, [("A.example", f"<p>Welcome</p><p>{n}</p>") for n in range(3)]
    )
    new_pages_df = create_pages_df(spark, [("a.example", "<p>Welcome</p><p>Fresh</p>")])
    assert collect_texts(
        extract_text(new_pages_df, find_templates(previous_crawl_df))
    ) == ["Fresh"]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    records = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (None, "http://a/", "<p>x"),
    ]
    records += [(3, "http://b/", "<p>" + long_text.replace("\n", "<p>"))]
    records += [(4, "http://c/", "<p>same")] * 5
    records += [(5 + n, None, f"<p>shared<p>{n}") for n in range(3)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(records, SCHEMA), "host", "text", "template"
    )
    expected = [
        "x",
        "",
        "",
        long_text,
        *["same"] * 5,
        *(f"shared\n{n}" for n in range(3)),
    ]
    assert collect_texts(extract_text(pages_df)) == expected


def test_empty_table(spark):
    assert extract_text(create_pages_df(spark, [])).collect() == []
