"""Tests for extracting text and attributes from HTML. The malformed pages are synthetic."""

import time

import pyarrow as pa
import pytest

from tallyworks.operators.markup import (
    Extract,
    _extract,
    _extract_in_chunks,
    html_extract,
)
from tests.support import to_pandas


def test_extracts_arbitrary_tags_and_attributes(table):
    page = "<title>A <b> c</title><h1>Top <i>line</i></h1><img alt=\"x > y\" SRC='a.png?x=1&copy=2&#38;'><img>"
    specs = {
        "title": Extract("title"),
        "heading": Extract("H1"),
        "image": Extract("img", "src"),
    }
    result = to_pandas(
        html_extract(table("id int, html string", [(1, page)]), ["id"], "html", specs)
    )
    assert dict(zip(result.kind, result.content)) == {
        "title": "A <b> c",
        "heading": "Top line",
        "image": "a.png?x=1&copy=2&",
    }


@pytest.mark.parametrize(
    ("page", "tag", "texts"),
    [
        ("<button><p>in</button>out", "p", ["in"]),
        ("<object><p>in</object>out", "p", ["in"]),
        ("<div><button><p>in</div>out", "p", ["in"]),
        ("<table><tbody><tr><td><p>in</tbody>out", "p", ["in"]),
        ("<span><p>in</span>side", "p", ["inside"]),
        ("<p>a<button><p>b</button>c<hr>d", "p", ["abc", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>e", "li", ["abc", "b", "c", "d"]),
        (
            "<table><tr><td>a<td>b<tr><td>c<table><td>d</table></table>e",
            "td",
            ["a", "b", "cd", "d"],
        ),
    ],
)
def test_implicit_tag_closing_matches_browser_behaviour(page, tag, texts):
    assert _extract(page, [Extract(tag)]) == [texts]


@pytest.mark.parametrize("unit", ["<li>x", "<td>x", "<hr>x", "<div></b>x"])
def test_many_unclosed_elements_parse_in_linear_time(unit):
    start = time.thread_time()
    assert _extract(unit * 40_000 + "<p>end", [Extract("p")]) == [["end"]]
    assert time.thread_time() - start < 2


def test_large_batch_of_pages_is_processed_in_chunks():
    pages = pa.array([None, *[f"<p>{index}" for index in range(999)]])
    chunks = list(_extract_in_chunks(iter([pages]), [Extract("p")]))
    assert max(map(len, chunks)) < 100
    assert pa.concat_arrays(chunks).to_pylist() == [
        [[]],
        *[[[str(index)]] for index in range(999)],
    ]
