"""Parse possibly malformed HTML into a tree of block-level elements."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that belong to the text flow, as opposed to layout containers.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "#text p pre blockquote address ul ol li dl dt dd figure figcaption details summary "
    "table caption thead tbody tfoot tr".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "div section article main header footer nav aside menu form fieldset dialog center hgroup "
    "td th".split()
)
# Elements whose content is not rendered as page text, and void elements, which have no content.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("html head body".split())
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _BLOCK_TAGS)),
}
_PARAGRAPH_SCOPE_TAGS = _BLOCK_TAGS | _NON_CONTENT_TAGS
# Each node tracks whether its subtree contains these tags or any non-link, non-heading text.
_CONTENT_HINT_TAGS = frozenset("main article h1 p".split())
PLAIN_TEXT = "#plain"
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "tag-ads" do not describe the element's own role.
_QUALIFIERS = frozenset("has with no tag category".split())
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """A block element with either ``children`` or ``text``. Counts include its descendants.

    ``names`` holds its classes, id and role, each split into words. Nodes with the same ``label``
    can be aligned. ``region`` is the nearest ancestor, or the node itself, not in ``FLOW_TAGS``.
    """

    def __init__(
        self, tag: str, parent: "Node | None", attributes: dict[str, str | None]
    ):
        self.tag = self.label = tag
        self.parent = parent
        self.region = parent.region if tag in FLOW_TAGS else self
        self.children = []
        self.text = ""
        self.names = ()
        self.holds = {tag} if tag in _CONTENT_HINT_TAGS else set()
        self.size = 1
        self.chars = self.link_chars = self.links = 0
        if attributes:
            raw_names = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            ).split()
            words = [
                [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
                for name in raw_names
            ]
            self.names = [name for name in words if _QUALIFIERS.isdisjoint(name)]
            self.label = ".".join([tag, *words[0]]) if words else tag
        is_landmark = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        self.landmark = self if is_landmark else parent and parent.landmark
        if parent:
            parent.children.append(self)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def close(self) -> None:
        for child in self.children:
            self.chars += child.chars
            self.link_chars += child.link_chars
            self.links += child.links
            self.holds |= child.holds
        if len(self.children) == 1 and self.children[0].tag == "#text":
            self.text = self.children.pop().text
        self.size = 1 + sum(child.size for child in self.children)


class _TreeBuilder(HTMLParser):
    """Build the block tree, flattening inline elements into text runs split at block boundaries."""

    def __init__(self):
        super().__init__()
        self.root = Node("body", None, {})
        # Stack of open elements as (tag, block that receives its text, or None if not visible).
        self._open = [("body", self.root)]
        self._depths = defaultdict(list)
        self._run = []
        self._link_chars = 0
        self._links = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            return self._handle_empty(tag)
        if tag in _BLOCK_TAGS:
            self._end_run()
            self._end_nearest({"p"}, _PARAGRAPH_SCOPE_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._end_nearest(*_IMPLIED_END_TAGS[tag])
        attributes, block = dict(attrs), self._open[-1][1]
        if block and (
            tag in _NON_CONTENT_TAGS or attributes and _is_hidden(attributes)
        ):
            block = None
        elif block and tag in _BLOCK_TAGS:
            block = Node(tag, block, attributes)
        elif block and tag == "a" and "href" in attributes:
            self._in_link = True
            self._links += 1
        self._depths[tag].append(len(self._open))
        self._open.append((tag, block))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self._end_run()
        if tag not in _IGNORED_TAGS:
            self._end_nearest(
                {tag},
                () if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS else _BLOCK_TAGS,
            )

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def close(self) -> None:
        super().close()
        self._end_from(0)

    def _handle_empty(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; two in a row or an ``<hr>`` end the text run."""
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_run()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _end_run(self) -> None:
        block = self._open[-1][1]
        if not (self._run and block):
            return
        if text := " ".join("".join(self._run).split()):
            text_node = Node("#text", block, {})
            text_node.text, text_node.chars = text, len(text)
            text_node.link_chars, text_node.links = (
                min(self._link_chars, len(text)),
                self._links,
            )
            if not text_node.links and block.tag not in HEADING_TAGS:
                text_node.holds.add(PLAIN_TEXT)
        self._run, self._link_chars, self._links = [], 0, 0

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        if self._open[-1][0] in tags:
            return len(self._open) - 1
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _end_nearest(self, tags: Collection[str], scope_tags: Collection[str]) -> None:
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or depth >= self._innermost(scope_tags)
        ):
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, block = self._open[-1]
            if block and block.tag == tag:
                self._end_run()
                block.close()
            self._in_link &= tag != "a"
            self._open.pop()
            del self._depths[tag][-1:]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))


def parse_page(html: str) -> Node:
    """Return the page's body node, with character references decoded and whitespace collapsed."""
    builder, html = _TreeBuilder(), _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
    # HTMLParser rejects unknown marked sections, whereas browsers skip them as comments.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
    builder.close()
    return builder.root
