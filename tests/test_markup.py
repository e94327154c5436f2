"""Tests for feed and page parsing. The malformed documents are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from newsloom.functions import markup
from newsloom.operators.pages import get_latest_bodies, with_paragraphs
from newsloom.sources.store import Table
from tests.support import at_hour, collect_as_dict, collect_rows, make_rss

ORDINARY_FEEDS = [
    '<?xml version="1.0" encoding="UTF-8"?>\n<rss xmlns:m="urn:m"><channel><title>c</title><item>'
    "<title> a <![CDATA[ & <b> ]]> &lt; </title><link>u?a&b</link><m:t>x</m:t></item>"
    "<item><pubDate>d</pubDate><description>e</description></item></channel></rss>",
    '<feed xmlns="urn:a"><entry><title type="text">a</title><link rel="self" href="s"/>'
    '<link href="u"/><updated>d</updated></entry><entry><published>p</published></entry></feed>',
]


def test_extracts_paragraphs(frame):
    cases = {
        "<p>one <b>two</b> three</p>": ["onetwothree"],
        "<P CLASS=x>one<p>two</P>three<p></p><p>two": ["one", "two", "", "two"],
        "<div><p>in</div>out<p>a<ul><li>b</ul>": ["in", "a"],
        "<pre>x</pre><picture>y</picture><p>a<progress>b</progress><br/>c</p>": ["abc"],
        "<script>'<p>x</p>'</script><!-- <p>y</p> --><style>p>a{}</style>": [],
        "<p>a <script>if (1<2) '</p>'</script> b <!-- </p> --> c</p>": ["abc"],
        "<script>'<!--'</script><p>a</p><!-- <script> --><p>b</p>": ["a", "b"],
        """<p title="a > b">x <a title='</p>' href=it's>y</a></p><i alt="<p>z">""": [
            "xy"
        ],
        "<p>1 < 2 <3 and  a\n b</p>": ["1 < 2 <3 and  a\n b"],
        "<p>&nbsp;&amp;lt; &#7879;&#x1EC7; &euro; R&D & &lt;b&gt;&nbsp;</p>": [
            "&lt; ệệ € R&D & <b>"
        ],
        "<p>&am<b></b>p;</p>": ["&amp;"],
        '<p>cut <a href="x': ["cut"],
        "<p>cut <!-- <p>x": ["cut"],
        "<p>cut <script><p>x": ["cut"],
        '<a href="x"><p>teaser</a>menu text': ["teaser"],
        "<noscript><p>enable &amp; js</NOSCRIPT>Login<p>next": ["enable & js", "next"],
        "<span><p>a<span><b>b</b></span>c</span>d": ["abc"],
        "<i>x</i><p>stray</i>end<b><p>closed</b>later</p>": ["strayend", "closedlater"],
        "": [],
        None: None,
    }
    for page in filter(None, cases):
        paragraphs = [
            "".join(map(str.strip, fragments))
            for fragments in markup._parse_nested_fragments(page)
        ]
        assert paragraphs == cases[page]
    pages_df = frame("page string, html string", [(page, page) for page in cases])
    assert collect_as_dict(with_paragraphs(pages_df), "page", "paragraphs") == cases
    spaced_df = with_paragraphs(
        frame("html string", [("<p>one <b>two</b> <i>3</i>",)]), separator=" "
    )
    assert spaced_df.first().paragraphs == ["one two 3"]


def test_large_page_is_not_truncated(frame):
    page = f"<script>{'x<y;' * 200_000}</script><p>{'<b>ab</b> ' * 100_000}&#{'1' * 5000};<p>end"
    first, last = with_paragraphs(frame("html string", [(page,)])).first().paragraphs
    assert first.startswith("ab" * 100_000) and last == "end"


def test_body_comes_from_latest_successful_fetch(frame):
    long_text, short_text = "📈" * 30, "x" * 29
    fetches = [
        (1, "a", at_hour(1), 200, f"<p>old {long_text}"),
        (3, "a", at_hour(2), 304, f"<p>{long_text}<p>{short_text}<p>{long_text}"),
        (2, "a", at_hour(2), 200, f"<p>tied {long_text}"),
        (4, "a", at_hour(3), 404, f"<p>error {long_text}"),
        (5, "b", at_hour(1), 200, f"<p>{long_text}"),
        (6, "b", at_hour(2), 200, None),
        (7, "c", at_hour(1), None, f"<p>{long_text}"),
    ]
    assert collect_rows(get_latest_bodies(frame("page_fetches", fetches * 2))) == [
        ("a", 3, 2, f"{long_text}\n{long_text}"),
        ("b", 6, 0, ""),
        ("c", None, 0, ""),
    ]


def test_paragraph_fragments_are_extracted_without_split_in_plan(frame, capsys):
    # Synthetic pages, most of them deliberately malformed.
    rng = random.Random(0)
    tokens = """<p> <P> </p> <b> </b> <div> < > << <3 </ <! <? <!-- --> <script> </script> <style
        <a\ttitle=">"> <a\tb=' x é 📷 &amp; \n""".split(
        " "
    )
    pages = ["<p>" + "".join(rng.choices(tokens, k=n % 16)) for n in range(2000)]
    pages += [
        None,
        "",
        "<p>one<b>two</b>",
        "<p>" + "< x" * 20_000,
        *["<p>twice</p>"] * 2,
    ]
    pages_df = frame("html string", [(page,) for page in pages]).repartition(2)
    result_df = pages_df.select(
        "html", markup.extract_paragraph_fragments("html").alias("pieces")
    )
    result_df.explain()
    assert "split(" not in capsys.readouterr().out

    paragraphs = F.array_remove(
        F.regexp_extract_all("html", F.lit(markup._PARAGRAPH_OR_MARKUP), 1), ""
    )
    expected = F.transform(
        paragraphs, lambda p: F.array_remove(F.split(p, f"(?is){markup._MARKUP}"), "")
    )
    assert collect_rows(result_df) == collect_rows(
        pages_df.select("html", expected.alias("pieces"))
    )
    assert ("<p>one<b>two</b>", [["one", "two"]]) in collect_rows(result_df)
