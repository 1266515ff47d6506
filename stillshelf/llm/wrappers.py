"""Extract articles from pages that share a layout, using wrapper induction.

Each page's DOM tree is aligned with a representative page by simple tree matching. Nodes with the
same text on most pages form the template. The rest are slots, and the article is the region with
the most page-specific text. Ads, comments and menus also vary between pages, so slots that are
explicitly marked as boilerplate or consist of links are excluded. A weak hint, such as one token
of a longer class name, only lowers a slot's weight and never removes the selected slot.
"""

from collections import Counter
from collections.abc import Sequence, Set

from stillshelf.llm.dom import FLOW_TAGS, HEADING_TAGS, PLAIN_TEXT, Node
from stillshelf.llm.tree_matching import Alignment, align_trees

# Tags, and tokens in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Generic tokens that only describe a block's owner, position or container type.
_CONTAINER_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons container content global "
    "header icons inline inner item items left link links list main outer page panel post posts "
    "primary reader right secondary section site slot stories text thread top unit user wrap "
    "wrapper".split()
)
_BOILERPLATE_OR_CONTAINER_NAMES = _BOILERPLATE_NAMES | _CONTAINER_NAMES
_TITLE_NAMES = frozenset(["title", "headline"])

_LAYOUT_SIMILARITY_THRESHOLD = 0.5
_TEMPLATE_TEXT_THRESHOLD = 0.75
_LINK_DENSITY_THRESHOLD = 0.7
# Weight multiplier for text inside a landmark (article or main element) when locating the article.
_LANDMARK_WEIGHT = 20
# Weight multipliers for a weak boilerplate hint, and for a landmark marked as boilerplate.
_HINTED, _DISOWNED = 0.2, 0.01
_MIN_CONTENT_WEIGHT = 1e-9
_MAX_PROSE_LINK_DENSITY = 0.3


def _content_weight(node: Node, page: Node) -> float:
    """Return a block's content weight from its markup: 0 for clear boilerplate, such as a menu."""
    is_link_list = (
        node.links > 1 and node.link_chars > _LINK_DENSITY_THRESHOLD * node.chars
    )
    if (
        is_link_list
        and node is not page
        and not (node.landmark and node.tag in FLOW_TAGS)
    ):
        if PLAIN_TEXT not in node.holds:
            return 0
    names = () if node.tag in HEADING_TAGS else node.names
    hints = [name for name in names if not _BOILERPLATE_NAMES.isdisjoint(name)]
    is_header = not node.landmark and (
        node.tag == "header" or any("header" in n for n in names)
    )
    if (
        is_header
        or node.tag in _BOILERPLATE_TAGS
        or any(map(_BOILERPLATE_OR_CONTAINER_NAMES.issuperset, hints))
    ):
        weight = _DISOWNED if node.landmark is node else 0
    elif hints or node.tag == "form":
        weight = _HINTED
    else:
        return 1
    has_most_text = "p" in node.holds and 2 * node.chars > page.chars and not is_header
    wraps_page = (
        "main" in node.holds
        or "h1" in node.holds
        and ("article" in node.holds or has_most_text)
    )
    return 1 if wraps_page else weight


def _texts(page: Node) -> tuple[dict[Node, float], list[Node]]:
    """Return the candidate article text nodes in document order, with their content weights.

    Also returns the suspected boilerplate blocks, which are excluded from the article unless they
    contain it.
    """
    text_weights = {}
    suspect_blocks = []
    stack = [(page, 1.0)]
    while stack:
        node, parent_weight = stack.pop()
        if node.chars and (node_weight := _content_weight(node, page)):
            weight = max(parent_weight * node_weight, _MIN_CONTENT_WEIGHT)
            stack.extend((child, weight) for child in reversed(node.children))
            if node.text:
                text_weights[node] = weight
            if node_weight < _HINTED or node_weight < 1 and not _is_prose(node):
                suspect_blocks.append(node)
    return text_weights, suspect_blocks


def _is_prose(node: Node) -> bool:
    has_text = "p" in node.holds or node.tag in FLOW_TAGS or _is_headed_section(node)
    return (
        has_text
        and node.tag != "form"
        and node.link_chars <= _MAX_PROSE_LINK_DENSITY * node.chars
    )


def _is_headed_section(node: Node) -> bool:
    return (
        node.tag == "section"
        and bool(node.children)
        and node.children[0].tag in HEADING_TAGS
    )


def _boilerplate_nodes_outside(region: Node, suspect_blocks: list[Node]) -> set[Node]:
    """Return all nodes in the suspected boilerplate blocks that do not contain ``region``."""
    ancestors, nodes = set(), set()
    while region:
        ancestors.add(region)
        region = region.parent
    for block in suspect_blocks:
        if block not in ancestors and block not in nodes:
            nodes.update(block.walk())
    return nodes


def _trigrams(texts: Set[str]) -> set[tuple[str, ...]]:
    tokenized = [text.split() for text in texts]
    return {
        tuple(words[i : i + 3])
        for words in tokenized
        for i in range(max(len(words) - 2, 1))
    }


def _find_content_region(node: Node) -> Node:
    """Return the block that contains the body text ``node`` belongs to."""
    return (node.parent if node.label in ("div", "td", "th") else node).region


class Wrapper:
    """The template shared by pages with one layout. ``alignments`` maps ``model`` to each page."""

    def __init__(self, model: Node, alignments: Sequence[Alignment]):
        self._model = model
        self._texts, self._doubted = {}, {}
        for page in (alignment[model] for alignment in alignments):
            self._texts[page], self._doubted[page] = _texts(page)
        self._pages_with = Counter(
            text
            for nodes in self._texts.values()
            for text in {node.text for node in nodes}
        )
        self._template = self._constant_nodes(alignments)
        slot_weights = Counter()
        for alignment in alignments:
            weights = self._weights(self._content(alignment))
            slot_weights.update(
                {
                    slot: weights[node]
                    for slot, node in alignment.items()
                    if node in weights
                }
            )
        self._slot = max(slot_weights, key=slot_weights.get, default=model)

    def article(self, alignment: Alignment) -> list[str]:
        """Return the text blocks of an aligned page's article."""
        page = alignment[self._model]
        content = self._content(alignment)
        weights, region = self._weights(content), alignment.get(self._slot)
        if not (region and (region.landmark or region in weights)):
            region = max(weights, key=weights.get, default=page)
        boilerplate = _boilerplate_nodes_outside(
            region.landmark or region, self._doubted[page]
        )
        remaining = (
            node
            for node in content.keys() - boilerplate
            if node.landmark is region.landmark
        )
        if all(node.tag in HEADING_TAGS for node in remaining):
            boilerplate = _boilerplate_nodes_outside(region, self._doubted[page])
        varying = content.keys() - boilerplate
        region_nodes = set(
            (region.landmark or _expand_region(region, varying, weights)).walk()
        )
        # Keep headings that appear on every page, such as "Method", between the varying blocks.
        blocks = [
            node
            for node in self._texts[page]
            if node in varying
            or node.tag in HEADING_TAGS
            and node in region_nodes
            and node not in boilerplate
        ]
        content_indices = [
            i
            for i, node in enumerate(blocks)
            if node in region_nodes and node in varying
        ]
        if not content_indices:
            return []
        start, blocks = content_indices[0], blocks[: content_indices[-1] + 1]
        if region.landmark:
            start = next(i for i, node in enumerate(blocks) if node in region_nodes)
        elif title_indices := [
            i for i, node in enumerate(blocks) if node in varying and _is_title(node)
        ]:
            start = min(title_indices[-1], start)
        return [node.text for node in blocks[start:]]

    def _constant_nodes(self, alignments: Sequence[Alignment]) -> list[Node]:
        def find_shared_nodes(
            page_alignments: Sequence[Alignment], nodes: list[Node]
        ) -> list[Node]:
            # Two articles can share a line by chance, so require three pages inside a landmark.
            return [
                node
                for node in nodes
                if sum(
                    node in alignment and alignment[node].text == node.text
                    for alignment in page_alignments
                )
                >= max(
                    _TEMPLATE_TEXT_THRESHOLD * len(page_alignments),
                    3 if node.landmark else 2,
                )
            ]

        text_nodes = list(self._texts[self._model])
        shared = find_shared_nodes(alignments, text_nodes)
        if not shared:
            return []
        constant = set(
            find_shared_nodes(
                self._originals(alignments, {n.text for n in shared}), shared
            )
        )
        varying_landmarks = {
            node.landmark for node in text_nodes if node not in constant
        }
        return [
            node for node in constant if not node.landmark or any(varying_landmarks)
        ]

    def _originals(
        self, alignments: Sequence[Alignment], shared_texts: Set[str]
    ) -> list[Alignment]:
        """Drop near-duplicates of earlier pages, since they are no evidence of template text."""
        seen, originals = _trigrams(shared_texts), []
        for alignment in alignments:
            page_trigrams = _trigrams(
                {node.text for node in self._texts[alignment[self._model]]}
                - shared_texts
            )
            if 3 * len(page_trigrams - seen) > len(page_trigrams):
                originals.append(alignment)
            seen |= page_trigrams
        return originals

    def _content(self, alignment: Alignment) -> dict[Node, float]:
        template_nodes = {
            alignment[n]
            for n in self._template
            if n in alignment and alignment[n].text == n.text
        }
        return {
            n: weight
            for n, weight in self._texts[alignment[self._model]].items()
            if n not in template_nodes
        }

    def _weights(self, content: dict[Node, float]) -> Counter:
        """Score regions by weighted non-link text length, dividing each text by its page count."""
        weights = Counter()
        for node, weight in content.items():
            score = (
                weight * (node.chars - node.link_chars) / self._pages_with[node.text]
            )
            weights[_find_content_region(node)] += score * (
                _LANDMARK_WEIGHT if node.landmark else 1
            )
        return weights


def _is_title(node: Node) -> bool:
    return node.tag == "h1" or not all(map(_TITLE_NAMES.isdisjoint, node.names))


def _expand_region(region: Node, content: Set[Node], weights: Counter) -> Node:
    """Expand ``region`` to its parent for as long as a sibling continues the article text."""
    min_weight = weights[region] / 5

    def continues_article(sibling: Node) -> bool:
        if sibling.tag in FLOW_TAGS:
            return not _is_title(sibling) and not content.isdisjoint(sibling.walk())
        if sibling.label != region.label:
            return False
        return sum(weights[node] for node in sibling.walk()) > min_weight * (
            region.label == "div"
        )

    while region.parent and any(
        continues_article(n) for n in region.parent.children if n is not region
    ):
        region = region.parent
    return region


def extract_articles(pages: Sequence[Node]) -> list[list[str]]:
    """Return each page's article blocks. Pages that do not match a wrapper induce the next one."""
    remaining, articles = sorted(pages, key=lambda page: page.size), {}
    while remaining:
        model = remaining[len(remaining) // 2]
        matched = {
            page: alignment
            for page in remaining
            if len(alignment := align_trees(model, page))
            > _LAYOUT_SIMILARITY_THRESHOLD * min(model.size, page.size)
        }
        wrapper = Wrapper(model, list(matched.values()))
        articles |= {
            page: wrapper.article(alignment) for page, alignment in matched.items()
        }
        remaining = [page for page in remaining if page not in matched]
    return [articles[page] for page in pages]
