"""Extract element text and attributes from stored HTML pages."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES_PER_CHUNK = 64

# From the HTML standard: elements that implicitly close an open paragraph, and those whose content is not markup.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table td th
    tr ul""".split()
)
HIDDEN_TAGS = frozenset({"script", "style"})
TEXT_ONLY_TAGS = frozenset({"textarea", "title"})
# Also from the standard: void elements (no end tag), and scope boundaries, whose content cannot close outer elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SCOPE_TAGS = frozenset(
    "applet button caption html marquee object table td template th".split()
)
LIST_TAGS = frozenset({"dl", "menu", "ol", "ul"})
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
# Elements whose end tag also closes all open descendants, and the open siblings that a start tag implicitly closes.
CONTAINER_TAGS = BLOCK_TAGS | SCOPE_TAGS | TABLE_TAGS
SIBLING_TAGS = {
    tag: group.split()
    for group in ("a", "button", "dd dt", "li", "td th", "tr")
    for tag in group.split()
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*)|[^>=]+)*)(?P<complete>>?)
      | <(?:[!?]|/(?=.))[^>]*>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9a-zA-Z]+[;=]?)")
_WHITE_SPACE = re.compile("[ \t\n\f\r]+")


class Extract(NamedTuple):
    """An extraction rule for all elements with ``tag``: the value of ``attribute`` if set, otherwise the inner text."""

    tag: str
    attribute: str | None = None


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    """Return an attribute's first value. As in a browser, ``&copy=1`` in a query string is not decoded as an entity."""
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            value = "".join(value_groups)
            return _ENTITY.sub(
                lambda m: (
                    html.unescape(m[0]) if m[1] in html5 or m[1][0] == "#" else m[0]
                ),
                value,
            )
    return None


def _parse_events(page: str) -> Iterator[tuple[str, str, str]]:
    """Tokenise a page into ``(event, tag, payload)`` tuples: ``text``, ``open`` with the attributes, or ``close``."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        yield "text", "", page[pos : match.start()]
        pos = match.end()
        if not match["complete"]:
            continue
        tag = match["tag"].lower()
        yield "close" if match["closing"] else "open", tag, match["attributes"]
        if not match["closing"] and (tag in HIDDEN_TAGS or tag in TEXT_ONLY_TAGS):
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(page, pos)
                .start()
            )
            yield "text", "", page[pos:end] if tag in TEXT_ONLY_TAGS else ""
            pos = end
    yield "text", "", page[pos:]


@dataclass(slots=True)
class _Element:
    """An HTML element, with its ``depth`` in the open-element stack and the index range of its text fragments."""

    tag: str
    depth: int
    first: int
    stop: int | None = None


class _OpenElements:
    """The stack of open elements, indexed by tag and by scope boundary type so that lookups never scan the stack."""

    def __init__(self, pieces: list[str]) -> None:
        self.pieces, self.stack = pieces, []
        self.index = defaultdict(list)

    def open(self, tag: str) -> _Element:
        """Push a new element onto the stack and return it."""
        self.stack.append(element := _Element(tag, len(self.stack), len(self.pieces)))
        for key in (
            tag,
            *[tag_set for tag_set in (SCOPE_TAGS, LIST_TAGS) if tag in tag_set],
        ):
            self.index[key].append(element)
        return element

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, unless an open descendant puts it out of scope."""
        if (element := self._innermost(tag)) is None:
            return
        scope_keys = (
            ["table"]
            if tag in TABLE_TAGS
            else [SCOPE_TAGS, LIST_TAGS] if tag in ("li", "dd", "dt") else [SCOPE_TAGS]
        )
        inner_scopes = [
            scope
            for scope in map(self._innermost, scope_keys)
            if scope and scope.depth > element.depth
        ]
        if any(scope.tag != "button" or tag == "p" for scope in inner_scopes):
            return
        element.stop = len(self.pieces)
        while tag in CONTAINER_TAGS and len(self.stack) > element.depth:
            if (descendant := self.stack.pop()).stop is None:
                descendant.stop = element.stop

    def _innermost(self, key: str | frozenset[str]) -> _Element | None:
        elements = self.index[key]
        while elements and elements[-1].stop is not None:
            elements.pop()
        return elements[-1] if elements else None


def _extract(page: str, rules: Sequence[Extract]) -> list[list[str]]:
    """Return the values matched by each extraction rule, in document order."""
    matches, pieces = {rule: [] for rule in rules}, []
    text_tags = {rule.tag for rule in rules if not rule.attribute}
    open_elements = _OpenElements(pieces)
    for event, tag, payload in _parse_events(page):
        if event == "text" or tag == "br":
            pieces.append(" " if tag else html.unescape(payload))
        elif event == "close":
            open_elements.close(tag)
        else:
            for tag_to_close in (
                *SIBLING_TAGS.get(tag, ()),
                *["p"] * (tag in BLOCK_TAGS),
            ):
                open_elements.close(tag_to_close)
            for rule in matches:
                if (
                    rule.tag == tag
                    and (value := _get_attribute(payload, rule.attribute)) is not None
                ):
                    matches[rule].append(value)
            if tag not in VOID_TAGS and (tag in CONTAINER_TAGS or tag in text_tags):
                element = open_elements.open(tag)
                if tag in text_tags:
                    matches[Extract(tag)].append(element)

    def get_texts(elements: list[_Element]) -> list[str]:
        joined = ("".join(pieces[element.first : element.stop]) for element in elements)
        return list(
            filter(None, (_WHITE_SPACE.sub(" ", text).strip(" ") for text in joined))
        )

    return [
        matches[rule] if rule.attribute else get_texts(matches[rule]) for rule in rules
    ]


def _extract_in_chunks(
    batches: Iterator[pa.Array], rules: Sequence[Extract]
) -> Iterator[pa.Array]:
    """Process Arrow batches in chunks to limit how many pages and results are held as Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_PER_CHUNK):
            results = [
                _extract(page.as_py() or "", rules)
                for page in batch.slice(start, PAGES_PER_CHUNK)
            ]
            yield pa.array(results, pa.list_(pa.list_(pa.string())))


def html_extract(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rules_by_kind: Mapping[str, Extract],
) -> DataFrame:
    """Return one row per extracted ``content``, with its ``kind`` and 1-based ``position`` within that page and kind.

    Comments, scripts and styles are skipped, unclosed paragraphs are closed as in a browser, and truncated pages yield
    partial results. Elements with no text, or without the requested attribute, produce no row.
    """
    rules = [
        Extract(tag.lower(), attribute and attribute.lower())
        for tag, attribute in rules_by_kind.values()
    ]

    @F.arrow_udf("array<array<string>>")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _extract_in_chunks(batches, rules)

    by_kind = F.map_from_arrays(F.lit(list(rules_by_kind)), extract(column))
    # Use explode_outer: with a plain explode, Spark would add a filter on the map's size and parse every page twice.
    lists = df.select(*keys, by_kind.alias("_found")).select(
        *keys, F.explode_outer("_found").alias("kind", "_values")
    )
    values = lists.select(
        *keys, "kind", F.posexplode("_values").alias("position", "content")
    )
    return values.withColumn("position", F.col("position") + 1)
