"""Infer page templates as nested token equivalence classes separated by slots (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence count on every page of a layout come from the same template fragment. The remaining
page content fills the slots. The article is the slot that contains most of the prose that varies between pages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable
from itertools import takewhile
from typing import NamedTuple

from matinee.llm.extraction.tokens import CONTAINERS, HEADINGS, Block, Element, Page

# Share of its parent's prose a container must exceed to be an article candidate: across a layout's pages, on a
# single page, and when it contains an article element or the headline, respectively.
_HOST_SHARE = 0.5
_PAGE_SHARE = 0.7
_DECLARED_SHARE = 0.2
# A container with this share of its prose in direct paragraphs is the article, regardless of nested containers.
_OWN_PROSE_FRACTION = 0.05
# Fixed text in the article counts as template only if the layout has this many times as much variable text there.
_VARIABLE_TO_FIXED_RATIO = 10
# A container in the article is an insert if its ratio of novel prose is below this fraction of the article's ratio.
_INSERT_NOVELTY_THRESHOLD = 0.25
# An article with this share of its prose in direct paragraphs is flat: its text does not rely on nested containers.
_FLAT_SHARE = 1 / 3
# Display elements that authors use to set content apart within an article.
_DISPLAY_TAGS = frozenset("blockquote dl figure ol pre table ul".split())


class FrequentToken(NamedTuple):
    """A frequent ``token`` in the element ``parent``, with a hash of its occurrence ``vector``.

    ``pages`` is its page count, ``occurrences`` its total count and ``position`` its mean first position. Start
    tokens have a ``label``. ``chars`` and ``prose`` are summed over all occurrences, and ``repeated`` is the amount
    of an element's direct prose already seen on another page.
    """

    token: int
    parent: int | None
    label: str | None
    vector: int
    pages: int
    occurrences: int
    position: float
    chars: int
    prose: int
    repeated: int


class Template(NamedTuple):
    """Equivalence ``classes`` (outermost first, each in page order), the ``article`` and its excluded ``inserts``."""

    classes: list[list[int]]
    article: int
    inserts: list[int]


def hash_layout(page: Page) -> int:
    """Hash the paths of the containers that define the page's layout.

    Boilerplate and containers embedded among paragraphs are ignored because they vary between pages of one layout.
    """
    children = defaultdict(list)
    for element in page.elements:
        children[element.parent].append(element)
    _, *ancestors = _find_article(page.elements, _PAGE_SHARE).lineage()
    containers = [page.elements[0]]
    for node in containers:
        if (
            node in ancestors
            or node.tag != "article"
            and _direct_prose_length(children[node]) <= _OWN_PROSE_FRACTION * node.prose
        ):
            containers += [
                child
                for child in children[node]
                if child.tag in CONTAINERS and not child.furniture
            ]
    return sum({node.path for node in containers}) % (1 << 63)


def build_template(token_stats: Iterable[FrequentToken]) -> Template:
    """Build a layout's template from its frequent tokens."""
    token_stats = sorted(
        token_stats, key=lambda stat: (-stat.pages, stat.position, stat.token)
    )
    elements = _build_element_tree(token_stats)
    repeating_tokens = {
        stat.token
        for stat in token_stats
        if stat.occurrences > stat.pages and stat.label != "tr"
    }
    article = _find_article(elements.values(), _HOST_SHARE, repeating_tokens)
    article_paths = {
        path for path, element in elements.items() if article in element.lineage()
    }

    # Recurring article text is template if it co-occurs with tags found on most pages. Otherwise it is copied content.
    recurring_text = {
        stat
        for stat in token_stats
        if stat.parent in article_paths and stat.chars and not stat.label
    }
    majority_threshold = (
        next(stat.pages for stat in token_stats if stat.token == article.path) / 2
    )
    tag_vectors = {
        stat.vector
        for stat in token_stats
        if stat.label and stat.pages > majority_threshold
    }
    fixed_text = {stat for stat in recurring_text if stat.vector in tag_vectors}
    if article.prose < _VARIABLE_TO_FIXED_RATIO * sum(
        stat.chars // stat.occurrences for stat in fixed_text
    ):
        fixed_text = set()
    classes = defaultdict(list)
    for stat in token_stats:
        if stat in fixed_text or stat not in recurring_text:
            classes[stat.vector].append(stat.token)

    min_novelty = _INSERT_NOVELTY_THRESHOLD * article.prose / max(article.chars, 1)
    article_elements = [elements[path] for path in article_paths]
    low_novelty_paths = {
        node.path
        for node in article_elements
        if _is_separate_from_article(node) and node.prose < min_novelty * node.chars
    }
    inserts = low_novelty_paths | _find_non_article_slots(
        article, article_elements, token_stats, fixed_text
    )
    return Template(
        [tokens for tokens in classes.values() if len(tokens) > 1],
        article.path,
        sorted(inserts),
    )


def main_text(
    page: Page, template: Template | None, host_template: Template | None = None
) -> str:
    """Return the page's headline and the text blocks in the article's slots, joined by blank lines.

    ``host_template``, the host's usual template, is the fallback for a missing ``template``. Its fixed text is always
    removed. If both are missing, or the page lacks the template's article, the page's own prose locates the article.
    """
    template = template or host_template
    if template and any(element.path == template.article for element in page.elements):
        article_path = template.article
        inserts = set(template.inserts)
    else:
        article_path = _find_article(page.elements, _PAGE_SHARE).path
        inserts = set()
    article_elements = set()
    for element in page.elements:
        if (
            element.path == article_path
            or element.parent in article_elements
            and element.path not in inserts
        ):
            article_elements.add(element)

    template_tokens = valid_tokens(page.tokens, template.classes if template else [])
    if host_template and host_template != template:
        template_tokens |= valid_tokens(page.tokens, host_template.classes)
    blocks = [
        block
        for block in page.blocks
        if not (block.token in template_tokens or _is_boilerplate(block))
    ]
    headline = _find_headline(blocks, article_elements)
    return "\n\n".join(
        block.text
        for block in blocks
        if block.element in article_elements or block is headline
    )


def valid_tokens(tokens: list[int], classes: list[list[int]]) -> set[int]:
    """Return the tokens of the equivalence classes that are valid on a page.

    A class is valid if every repetition has all its tokens in order and is nested between two consecutive tokens of
    the enclosing classes. If two classes cross, the one listed later is discarded as spurious.
    """
    class_by_token = {
        token: class_id for class_id, members in enumerate(classes) for token in members
    }
    known_tokens = [token for token in tokens if token in class_by_token]
    tokens_by_class = defaultdict(list)
    for token in known_tokens:
        tokens_by_class[class_by_token[token]].append(token)
    valid_ids = {
        class_id
        for class_id, observed in tokens_by_class.items()
        if observed == classes[class_id] * (len(observed) // len(classes[class_id]))
    }

    open_classes = []
    for token in known_tokens:
        class_id = class_by_token[token]
        if class_id in valid_ids and token == classes[class_id][0]:
            open_classes.append(class_id)
        while class_id in valid_ids and open_classes[-1] != class_id:
            crossing_id = max(class_id, open_classes[-1])
            valid_ids.remove(crossing_id)
            open_classes.remove(crossing_id)
        if class_id in valid_ids and token == classes[class_id][-1]:
            open_classes.pop()
    return {token for class_id in valid_ids for token in classes[class_id]}


def _build_element_tree(token_stats: list[FrequentToken]) -> dict[int, Element]:
    """Return the frequent elements by path, parents first, with repeated text excluded from their prose counts."""
    elements = {}
    for stat in token_stats:
        if stat.label:
            tag = stat.label.partition(".")[0]
            parent = elements.get(stat.parent)
            element = Element(
                stat.token, parent, tag, stat.label, chars=stat.chars, prose=stat.prose
            )
            elements[element.path] = element
            for ancestor in element.lineage():
                ancestor.prose -= stat.repeated
    return elements


def _find_article(
    elements: Iterable[Element],
    min_share: float,
    repeating_tokens: Collection[int] = (),
) -> Element:
    """Find the article element by descending from the root while one child container dominates."""
    children = defaultdict(list)
    semantic_elements = set()
    for element in elements:
        children[element.parent].append(element)
        if element.tag in ("article", "main", "h1") and element.prose:
            semantic_elements.update(element.lineage())

    article = children[None][0]
    while article.tag != "article":
        containers = [child for child in children[article] if child.tag in CONTAINERS]
        direct_prose = _direct_prose_length(children[article])
        candidates = [
            node
            for node in containers
            if node in semantic_elements
            and node.prose > _DECLARED_SHARE * article.prose
        ] or [
            node
            for node in containers
            if node.prose > min_share * article.prose
            if direct_prose
            <= (
                0
                if node.path in repeating_tokens
                else _OWN_PROSE_FRACTION * article.prose
            )
        ]
        if not candidates:
            break
        article = max(candidates, key=lambda node: node.prose)
    return article


def _find_non_article_slots(
    article: Element,
    article_elements: list[Element],
    token_stats: list[FrequentToken],
    fixed_text: set[FrequentToken],
) -> set[int]:
    """Return the paths of template containers beside the article's paragraphs, such as bylines, teasers or comments.

    A container qualifies if it has a fixed caption. It also qualifies if it has no run of paragraphs and either has
    nested containers or is named and occurs once on most pages. One with display elements always stays in the article.
    """
    children = [element for element in article_elements if element.parent is article]
    if _direct_prose_length(children) < _FLAT_SHARE * article.prose:
        return set()
    stats_by_token = {stat.token: stat for stat in token_stats}

    def is_slot(container: Element) -> bool:
        container_stat = stats_by_token[container.path]
        subtree = [node for node in article_elements if container in node.lineage()]
        if any(node.tag in _DISPLAY_TAGS and node.prose for node in subtree):
            return False
        if not {node.path for node in subtree}.isdisjoint(
            stat.parent for stat in fixed_text
        ):
            return True
        paragraph_count = sum(
            stats_by_token[node.path].occurrences
            for node in subtree
            if node.parent is container and node.label == "p"
        )
        is_regular = (
            container.label != container.tag
            and container_stat.occurrences
            == container_stat.pages
            > stats_by_token[article.path].pages / 2
        )
        return paragraph_count <= container_stat.occurrences and (
            is_regular or sum(node.tag in CONTAINERS for node in subtree) > 1
        )

    return {child.path for child in children if child.tag == "div" and is_slot(child)}


def _direct_prose_length(children: list[Element]) -> int:
    return sum(
        child.prose
        for child in children
        if child.label == child.tag and child.tag not in {"h1", *CONTAINERS}
    )


def _is_separate_from_article(element: Element) -> bool:
    """Check for a div or named element. Plain paragraphs, headings, lists and tables are kept even if they recur."""
    return element.label != element.tag or element.tag == "div"


def _is_boilerplate(block: Block) -> bool:
    """Check whether a block is marked as boilerplate, or is mostly links outside a paragraph, heading or article."""
    element = block.element
    if element.furniture or 3 * block.prose >= len(block.text):
        return element.furniture
    return element.tag not in {"p", *HEADINGS} and all(
        ancestor.tag != "article" for ancestor in element.lineage()
    )


def _find_headline(blocks: list[Block], article_elements: set[Element]) -> Block | None:
    """Return the last ``h1`` block before the article, unless the article has its own."""
    if any(
        block.element.tag == "h1" and block.element in article_elements
        for block in blocks
    ):
        return None
    preceding_blocks = list(
        takewhile(lambda block: block.element not in article_elements, blocks)
    )
    return next(
        (block for block in reversed(preceding_blocks) if block.element.tag == "h1"),
        None,
    )
