"""HTML parsing matches browser behaviour. The test pages are synthetic, and most are deliberately malformed."""

import random
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import array, lit, size, struct, upper, xpath

from gleanery.functions.markup import get_conversion_error, well_formed
from gleanery.functions.text import drop_thousands_mark
from gleanery.functions.xpath import extract_nodes, extract_nodes_by_position
from gleanery.jobs import JOBS
from gleanery.operators.selectors import Field, extract_fields, select_nodes
from gleanery.plans.crawl.result_pages import (
    extract_ad_links,
    extract_next_page_links,
    build_pagination_requests,
    parse_results,
)
from gleanery.sources.store import Store
from tests.samples import (
    ad_html_a,
    ad_html_b,
    make_ad_url,
    make_date,
    make_listing,
    make_page,
    make_results_html_a,
    make_results_html_b,
)
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    create_df,
    collect_sorted_rows,
    write_tables,
)

BODIES = {
    "<P>a<p>b<div>c</div>": "<p>a</p><p>b</p><div>c</div>",
    "<ul><li>a<ul><li>b</ul><li>c</ul>": "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>",
    "<dl><dt>a<dd><span>b<dt>c": "<dl><dt>a</dt><dd><span>b</span></dd><dt>c</dt></dl>",
    "<table> <td>a<tr><th>b": "<table> <tbody><tr><td>a</td></tr><tr><th>b</th></tr></tbody></table>",
    "<table>a<i>b</i><tr><td>c</table>": "a<i>b</i><table><tbody><tr><td>c</td></tr></tbody></table>",
    "<p><b>a<p>b</b>c": "<p><b>a</b></p><p><b>b</b>c</p>",
    "<b>1<p>2</b>3</p>": "<b>1</b><p><b>2</b>3</p>",
    "<a href=1>x<a HREF='2' href=3>y": '<a href="1">x</a><a href="2">y</a>',
    "<h1>a</h2>b</i>c</p>d<td>e": "<h1>a</h1>bc<p></p>de",
    "a<!-- <p> -->b<!x>c<!--": "a<!---->b<!---->c<!---->",
    'x<script>"</p>&lt;"</SCRIPT >y': 'x<script>"&lt;/p&gt;&amp;lt;"</script>y',
    "1 < 2 &amp 3 &nbsp;&#x2019;&#150;&bogus;": "1 &lt; 2 &amp; 3 \xa0’–&amp;bogus;",
    '<a href="?a&copy=1&amp;b" title="x>y">': '<a href="?a&amp;copy=1&amp;b" title="x&gt;y"></a>',
    "<svg><path/></svg><div/>x</body></html>y": "<svg><path></path></svg><div>xy</div>",
    "<svg><title/><style/></svg>x<svg/>y": "<svg><title></title><style></style></svg>x<svg></svg>y",
    "x<script/><p>a</script>b": "x<script>&lt;p&gt;a</script>b",
    'x<script src=/a/>if(a<b){x="<!--"}</script>y': 'x<script src="/a/">if(a&lt;b){x="&lt;!--"}</script>y',
    "<svg><script/><title/><g>a</g><title>b</title></svg>&lt;": (
        "<svg><script></script><title></title><g>a</g><title>b</title></svg>&lt;"
    ),
    "x<template><p>a<template>b</template>c</TEMPLATE>d": "x<template></template>d",
    "<pre>\n\na</pre>": "<pre>\na</pre>",
    'a\r\nb<a href="cut off': "a\nb",
}


def test_well_formed_matches_browser_dom():
    expected = [
        f"<html><head></head><body>{body}</body></html>" for body in BODIES.values()
    ]
    assert evaluate_column_function(well_formed, BODIES) == expected


def generate_tag_soup(count: int, tags: str, fragments: list[str]) -> list[str]:
    rng = random.Random(5)
    tokens = [
        template.format(tag)
        for tag in tags.split()
        for template in ("<{}>", "<{}>", "</{}>", "<{} x='1'/>")
    ] + fragments
    return ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(count)]


def test_malformed_pages_do_not_fail_the_job():
    tags = "html head body p b a i div table tr td tbody caption col li dd svg br pre h1 title script select x:y 1 é"
    fragments = [
        "<",
        ">",
        "&",
        "]]>",
        '"',
        "<!--",
        "-->",
        "<?",
        "<a 1=",
        "&#0;",
        "&#xD800;",
        "&#xFFFF;",
        "\0",
        "\x01",
        "t",
        " ",
    ]
    oversized_pages = [
        "<div>" * 20_000,
        "<b><p>x" * 3_000,
        "<table><td>" * 2_000,
        f"&#{'9' * 5_000};",
        f"<{'x' * 5_000} xmlns=a>",
    ]
    many_attributes = "<a " + " ".join(f"a{number}" for number in range(11_000)) + ">"
    pages = [
        *generate_tag_soup(4_000, tags, fragments * 3),
        *oversized_pages,
        many_attributes,
        chr(0xFFFF),
        "",
        None,
    ]
    assert None not in evaluate_column_function(
        lambda html: size(extract_nodes(well_formed(html), "//text()")), pages
    )


def test_extracts_all_links_from_hundreds_of_unclosed_divs():
    html = "<div data-test=result-list>" + "".join(
        f'<div><a href="/ad/{ad_id}">Ad</a>' for ad_id in range(700)
    )
    results_df = parse_results(
        create_df(
            [make_page(1, "results", "https://b.example/list", html)], "fetched_pages"
        )
    )
    assert_same_rows(
        extract_ad_links(results_df).select("link_url"),
        [(make_ad_url(ad_id, "b"),) for ad_id in range(700)],
    )


def test_page_is_fully_converted_or_reports_conversion_error():
    def make_tag_with_attributes(count):
        return "<a " + " ".join(f"a{number}=1" for number in range(count)) + ">"

    cases = {
        "<div>" * 4_990: None,
        "<div>" * 5_010: "nested_too_deeply",
        make_tag_with_attributes(10_000): None,
        make_tag_with_attributes(10_001): "too_many_attributes",
        f"<{'x' * 1_000}>": None,
        f"<{'x' * 1_001}>": None,
        make_tag_with_attributes(20_000).replace("=1", ""): None,
        "<svg>" + "<title/><style/>" * 20_000 + "</svg>": None,
    }

    def get_error_and_body_text(html):
        return array(
            get_conversion_error(well_formed(html)),
            extract_nodes_by_position(well_formed(html), [("//body", 1)])[0],
        )

    expected = [[reason, "" if reason else "end"] for reason in cases.values()]
    assert (
        evaluate_column_function(
            get_error_and_body_text, [html + "end" for html in cases]
        )
        == expected
    )


def make_portal_tables(html_prefix: str) -> dict[str, list]:
    """Build sample pages of each type prefixed with `html_prefix`, plus the stored rows for the price-checked ad."""
    pages = [
        make_page(
            1,
            "start",
            "https://a.example/list",
            make_results_html_a("/ad/7", last_page="2"),
            page_template="p{page}",
        ),
        make_page(
            2,
            "start",
            "https://b.example/list",
            make_results_html_b("/ad/8", next_page="?ep=2"),
        ),
        make_page(3, "ad", make_ad_url(7), ad_html_a()),
        make_page(4, "ad", make_ad_url(8, "b"), ad_html_b()),
        make_page(5, "price", make_ad_url(9), ad_html_a()),
    ]
    return {
        "fetched_pages": [
            {**row, "html": html_prefix + row["html"]} for row in pages * 2
        ],
        "listings": [make_listing(0, make_ad_url(9), seen=29)],
        "prices": [(0, make_ad_url(9), make_date(1), 1800)],
    }


def test_excessive_page_count_is_reported_without_blocking_other_pages(
    spark, tmp_path, target
):
    page_counts = {1: "9" * 15, 2: "999999999", 3: "3"}
    pages = [
        make_page(
            seq, "start", "u", make_results_html_a(last_page=n), page_template="{page}"
        )
        for seq, n in page_counts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        fetched_pages=[
            *pages,
            make_page(4, "ad", "v", "<i>" * 6_000),
            make_page(5, "ad", "w", None),
        ],
    )
    assert collect_sorted_rows(
        JOBS["expand_result_pages"](spark, data_dir, target).select("seq", "page_no")
    ) == [(3, 2), (3, 3)]
    expected_skipped = [(1, "u", "absurd_pager"), (2, "u", "absurd_pager")]
    assert (
        collect_sorted_rows(Store(spark, target).read("skipped_pages"))
        == expected_skipped
    )
    unreadable_df = JOBS["unreadable_pages"](spark, data_dir).select(
        "seq", "url", "reason"
    )
    assert collect_sorted_rows(unreadable_df) == [
        *expected_skipped,
        (4, "v", "nested_too_deeply"),
        (5, "w", "fetch_failed"),
    ]


def test_invalid_utf8_bytes_are_replaced():
    texts = evaluate_column_function(
        lambda raw: extract_nodes(well_formed(raw.cast("string")), "//p/text()"),
        [b"<p>Z\xfcrich"],
        "BINARY",
    )
    assert texts == [["Z\N{REPLACEMENT CHARACTER}rich"]]


def test_control_characters_and_long_texts_are_preserved():
    texts = [
        "a\x01\x0c\x7f\x85\N{LINE SEPARATOR}b",
        "🏠é " * 200_000,
        "\x02" + "🏠]" * 50_000,
    ]
    nodes = evaluate_column_function(
        lambda html: extract_nodes(well_formed(html), "//p/text() | //p/@id"),
        [f'<p id="{t}">{t}' for t in texts],
    )
    assert nodes == [[text, text] for text in texts]


@pytest.mark.parametrize(
    "path",
    [
        '//div[h2="t"]//p//text()',
        "//div[1]/h2/text()",
        '//p[@x="1"]/following-sibling::*[1]//text()',
    ],
)
def test_node_extraction_matches_builtin_xpath_on_nested_pages(path):
    def extract_with_each_method(html):
        document = well_formed(html)
        positional_nodes = extract_nodes_by_position(
            document, [(path, position) for position in range(1, 13)]
        )
        return struct(
            xpath(document, lit(path)), extract_nodes(document, path), positional_nodes
        )

    results = evaluate_column_function(
        extract_with_each_method,
        generate_tag_soup(300, "div div p span", ["<h2>t</h2>"] * 4 + list("abcdefgh")),
    )
    assert max(len(expected) for expected, _, _ in results) > 3
    for expected, nodes, positional_nodes in results:
        assert nodes == expected
        assert positional_nodes == (expected + [""] * 12)[:12]


class ReferenceSelectorParser(HTMLParser):
    """Reference implementation of the default selectors using the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.lists = set(), ([], [], [], [])
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside.add(tag)
        if tag == "a" and "nav" in self.inside:
            self.lists[3].append(dict(attrs)["href"])

    def handle_endtag(self, tag):
        self.inside.discard(tag)

    def handle_data(self, data):
        for nodes, ancestors in zip(
            self.lists, ({"title"}, {"article", "h1"}, {"article", "p"})
        ):
            if ancestors <= self.inside:
                nodes.append(data)


def test_supports_custom_selectors_and_cleaning_steps():
    pages_df = create_df([(1, "<ul><li>a<li>b"), (2, None)], "id INT, html STRING")
    assert collect_sorted_rows(select_nodes(pages_df, {"items": "//li/text()"})) == [
        (1, ["a", "b"]),
        (2, []),
    ]
    assert collect_sorted_rows(
        extract_fields(pages_df, {"second": Field("//li/text()", 2, (upper,))})
    ) == [(1, "B"), (2, None)]


def test_result_pages_yield_ad_links_next_page_links_and_pagination_requests():
    portal_a_html = make_results_html_a("/ad/1?s=1", last_page="\xa020003")
    portal_b_html = '<base href="../ad/"><base href="/no/">' + make_results_html_b(
        " 2?x=1 ", "", next_page="?ep=2"
    )
    pages = [
        make_page(
            1,
            "start",
            "https://a.example/list",
            portal_a_html,
            page_template="p{page}/{page}",
        ),
        make_page(2, "results", "https://b.example/list/zh", portal_b_html),
        make_page(
            3,
            "results",
            "https://a.example/list",
            make_results_html_a(last_page="5"),
            page_template="p{page}",
        ),
    ]
    results_df = parse_results(create_df(pages, "fetched_pages"))
    assert collect_sorted_rows(
        extract_ad_links(results_df).select("seq", "link_no", "link_url", "link_key")
    ) == [
        (1, 1, make_ad_url("1?s=1"), make_ad_url(1)),
        (2, 1, make_ad_url("2?x=1", "b"), make_ad_url("2?x=1", "b")),
        (2, 2, make_ad_url("", "b"), make_ad_url("", "b")),
    ]
    assert collect_sorted_rows(
        extract_next_page_links(results_df).select("next_url")
    ) == [(make_ad_url("?ep=2", "b"),)]
    expected = [(1, f"p{page_no}/{page_no}") for page_no in range(2, 20_004)]
    assert_same_rows(
        build_pagination_requests(results_df).select("seq", "request_url"), expected
    )
