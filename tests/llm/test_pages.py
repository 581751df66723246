"""Tests for main text extraction and URL rules. All pages and URLs are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm import queries
from fundlake.llm.page_outline import parse_outline
from fundlake.llm.site_templates import extract_main_text
from fundlake.llm.url_filters import evaluate_url_rules
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import prose, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"
MARKUP_CASES = {
    "<p>a &amp;amp; b&#33; <b>c</b>d\n\t e<p>f<br>g": "a &amp; b! cd e|f|g",
    "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->text": "text",
    "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>body": "T|body",
    "<article><h1>T</h1><p>a<aside>s</aside><p>b<footer>f</footer></article><p>after": "T|a|b",
    "<article><p>a</p><article><p>a much longer reply</article></article>": "a",
    "<p>text</p><div id=userComments><article><p>a much longer reply</article></div>": "text",
    "<div class='with-sidebar'><form><main><p>text</main></form><p>other</div>": "text",
    "<p>a<span class=ad>b<span>c</span>d</span>e<button>f</button><p hidden>g<p>h": "ae|h",
    "<div><a href=/>Home</a> | <a href=/x>More</a></div><p>see <a href=/y>it</a> now": "see it now",
    "<div><div><h1>T</h1><p>the whole story</div><div><p>a reply</div></div>": "T|the whole story",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>": "a|b|c|d|e",
    "<body class=no-sidebar><div class=post-header><h1>T</h1></div><p>the story": "T|the story",
    "</div><p>a < b</i></p></p><![odd]>c": "a < b|c",
}


@pytest.mark.parametrize("page", MARKUP_CASES)
def test_parse_outline_extracts_article_from_markup(page):
    assert "|".join(filter(None, parse_outline(page).blocks)) == MARKUP_CASES[page]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^<>]*>|[^<>]+", "".join(MARKUP_CASES)) + [*"<>&'!"]
        )
    )
)
def test_parse_outline_returns_valid_ranges_for_malformed_html(fragments):
    blocks, subtrees = parse_outline("".join(fragments))
    assert all(0 <= subtree.start < subtree.end <= len(blocks) for subtree in subtrees)


def test_removes_unmarked_boilerplate_only_for_hosts_that_repeat_it(spark):
    def make_page(page_id):
        quote = "<p>A much quoted line.</p>" * (page_id % 3 == 0)
        ad = f"<div id=b{page_id}><p>Offer {page_id % 4}</p></div>"
        return f"<div>Welcome</div><p>{prose(page_id)}</p>{ad}{quote}<p>All rights reserved.</p>"

    rows = [
        (i, f"http://{'BIG' if i % 2 else 'big'}.example/{i}", make_page(i))
        for i in range(20)
    ]
    rows += [(20, "http://small.example/", make_page(20)), (21, None, make_page(20))]
    expected = [prose(i) + "\nA much quoted line." * (i % 3 == 0) for i in range(20)]
    expected += [f"Welcome\n{prose(20)}\nOffer 0\nAll rights reserved."] * 2
    result_df = extract_main_text(make_df(PAGES_SCHEMA, rows))
    assert_rows(result_df.select("page_id", "text"), enumerate(expected))


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    article = "<div><p>One</p><p>story</p></div><div>Note</div>"
    rows = [(i, f"http://a.example/{i}", f"<nav>{i}</nav>{article}") for i in range(10)]
    assert set(
        collect_sorted_rows(extract_main_text(make_df(PAGES_SCHEMA, rows)), "text")
    ) == {("One\nstory\nNote",)}


def test_extract_main_text_handles_edge_cases(spark):
    texts = [prose(i, 10) for i in range(20_000)]
    rows = [
        (1, None, None, ""),
        (None, "http://a/", "", ""),
        *[(2, "http://a/", "<p>😀é", "😀é")] * 2,
        (3, "junk", "".join(f"<p>{text}" for text in texts), "\n".join(texts)),
        (
            5,
            "http://a/",
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;",
            "\N{REPLACEMENT CHARACTER}A",
        ),
        (4, "http://a/", "<div>" * 20_000 + "deep", "deep"),
    ]
    result_df = extract_main_text(
        add_conflicting_columns(make_df(PAGES_SCHEMA, rows)).coalesce(2)
    ).drop("n_templates")
    assert_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert extract_main_text(make_df(PAGES_SCHEMA, [])).collect() == []


def test_extracts_articles_from_stored_pages(spark, large_data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = queries.read_table(spark, large_data_dir, "pages").collect()
    result_df = queries.main_texts(spark, large_data_dir)
    assert_rows(
        result_df.select("page_id", "text"),
        [(row[0], extract_article(row.html)) for row in pages],
    )
    assert not result_df.where("n_templates > 0").isEmpty()


@pytest.mark.parametrize("colliding", [False, True])
def test_url_verdicts_match_brute_force(spark, configure, monkeypatch, colliding):
    if colliding:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(
            "fundlake.llm.url_filters._short_prefix", lambda sha: sha.substr(1, 1)
        )
    rng = random.Random(8)

    def random_location(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_length)))[: rng.randint(0, 5)],
        )

    rules = [(*random_location(3), rng.choice(["allow", "block"])) for _ in range(60)]
    locations = [random_location(4) for _ in range(300)]

    def evaluate_brute_force(host, path):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        return host, path, rule, verdict

    pages_df = make_df(
        PAGES_SCHEMA,
        [(i, f"x://{host}{path}?a/") for i, (host, path) in enumerate(locations)],
    )
    expected = [
        (i, *evaluate_brute_force(*location)) for i, location in enumerate(locations)
    ]
    assert_rows(
        evaluate_url_rules(pages_df, make_df(RULES_SCHEMA, rules), default="block"),
        expected,
    )


def test_evaluate_url_rules_handles_edge_cases(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "/", None),
        ("b", "x", "block"),
    ]
    rules_df = make_df(
        RULES_SCHEMA, [*invalid_rules, ("A", None, "allow"), *[("a", "", "block")] * 2]
    )
    pages_df = make_df(
        PAGES_SCHEMA, [*[(1, "x://a")] * 2, (2, "x://b/"), (3, "x://bx"), (None, None)]
    )
    expected = [(1, "a", "", "a", "block"), (2, "b", "/", None, "allow")]
    expected += [(3, "bx", "", None, "allow"), (None, "", "", None, "allow")]
    assert_rows(
        evaluate_url_rules(add_conflicting_columns(pages_df), rules_df), expected
    )
    assert set(
        collect_sorted_rows(
            evaluate_url_rules(pages_df, make_df(RULES_SCHEMA, [])), "verdict"
        )
    ) == {("allow",)}
    assert evaluate_url_rules(make_df(PAGES_SCHEMA, []), rules_df).collect() == []
