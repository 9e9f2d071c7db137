"""DOM node feature extraction for the content model. All features are independent of the text's language."""

import re
from collections import Counter
from typing import NamedTuple

from lanewise.llm.dom import TEXT_TAG, Node

# Tags and class/id keywords, grouped by the page region they conventionally indicate.
_ROLE_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsense adslot sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal overlay dialog disclaimer paywall hidden",
    "form": "form button fieldset search login signup subscribe newsletter",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar skip toc",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending teaser",
    "extras": "share sharing social tags byline meta author bio",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "header": "header head masthead topbar logo brand branding",
    "content": "article main content post entry story body text prose",
}
_KEYWORD_TO_ROLE = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}
# Classes with these prefixes describe an element's state or topic rather than its role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|tag)-\S*|(?<![a-z])(?:has|with|no)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Paragraph-level elements, treated as part of their container rather than as containers themselves.
_PASSAGE_TAGS = frozenset(
    (
        TEXT_TAG,
        *"p h1 h2 h3 h4 h5 h6 hgroup pre blockquote ul ol li dl dd dt figure figcaption".split(),
    )
)


class NodeFeatures(NamedTuple):
    """Categorical features of a node, kept coarse so that many nodes share the same values."""

    tag: str
    parent_tag: str
    first_name: str
    role: str
    # The nearest boilerplate (non-content) role on the node or its ancestors.
    furniture: str
    # Whether the node or an ancestor is marked as content; None if the page has no content marker.
    in_content: bool | None
    size: int
    link_share: int
    page_share: int
    # Whether the node's container has a sibling with the same tag and names, as in a list of comments.
    in_series: bool
    # Position relative to, respectively: the headline; the lowest common ancestor of the headline and the first body
    # text after it; the container with the most body text; and the lowest common ancestor of that and the headline.
    by_headline: str
    by_lead: str
    by_densest: str
    by_story: str

    def node_features(self) -> list[tuple]:
        """Return the features of the node's unary potential."""
        is_text = self.tag == TEXT_TAG
        not_boilerplate = not self.furniture
        return [
            (self.tag, self.parent_tag if is_text else ""),
            (self.first_name,),
            (self.role,),
            (is_text, not_boilerplate),
            (is_text, self.furniture, self.by_headline == "within"),
            (is_text, not_boilerplate, self.in_content),
            (is_text, self.size),
            (is_text, self.link_share),
            (is_text, not_boilerplate, self.page_share),
            (is_text, not_boilerplate, self.by_headline),
            (is_text, not_boilerplate, self.by_densest),
            (is_text, not_boilerplate, self.by_lead, self.by_densest == "own"),
            (is_text, not_boilerplate, self.by_lead, self.in_series, self.in_content),
            (is_text, not_boilerplate, self.by_story, self.in_content),
        ]

    def edge_features(self) -> list[tuple]:
        """Return the features of the pairwise potential between the node and its parent."""
        return [
            (),
            (self.tag == TEXT_TAG, self.parent_tag in _PASSAGE_TAGS),
            (self.tag in _PASSAGE_TAGS, bool(self.role)),
        ]


def extract_node_features(nodes: list[Node]) -> list[NodeFeatures]:
    """Compute the features of each node in a page."""
    total_chars, non_link_chars, last_descendant = _compute_subtree_totals(nodes)
    roles, boilerplate_roles, in_content = _resolve_roles(
        nodes, non_link_chars, last_descendant
    )
    has_content_marker = any(
        role == "content" and not boilerplate
        for role, boilerplate in zip(roles, boilerplate_roles)
    )

    containers, body_chars = [], [0] * len(nodes)
    for idx, node in enumerate(nodes):
        containers.append(containers[node.parent] if node.tag in _PASSAGE_TAGS else idx)
        if (
            node.text
            and not boilerplate_roles[idx]
            and (in_content[idx] or not has_content_marker)
        ):
            body_chars[containers[idx]] += non_link_chars[idx]
    densest = body_chars.index(max(body_chars))
    headlines = [
        i
        for i, node in enumerate(nodes)
        if node.tag == "h1"
        and total_chars[i]
        and boilerplate_roles[i] in ("", "header")
    ]
    # The page header often has its own h1, so prefer the last h1 before the end of the densest container.
    headline = max(
        (idx for idx in headlines if idx <= last_descendant[densest]), default=None
    )
    sibling_counts = Counter((node.parent, node.tag, node.names) for node in nodes)
    has_matching_sibling = [
        sibling_counts[node.parent, node.tag, node.names] > 1 for node in nodes
    ]

    def find_common_ancestor(idx: int) -> int:
        while idx > headline:
            idx = nodes[idx].parent
        return idx

    lead_root, article_root = None, densest
    if headline is not None:
        after_headline = range(last_descendant[headline] + 1, len(nodes))
        lead_root = find_common_ancestor(
            next(
                (
                    i
                    for i in after_headline
                    if nodes[i].text and non_link_chars[i] and not boilerplate_roles[i]
                ),
                densest,
            )
        )
        article_root = find_common_ancestor(densest)

    def get_relative_position(idx: int, reference_idx: int | None) -> str:
        if reference_idx is None:
            return ""
        if idx < reference_idx:
            return "before" if last_descendant[idx] < reference_idx else "around"
        return "within" if idx <= last_descendant[reference_idx] else "after"

    return [
        NodeFeatures(
            node.tag,
            nodes[node.parent].tag if idx else "",
            node.names and "".join(_NAME_WORD.findall(node.names)[:1]).lower(),
            roles[idx],
            boilerplate_roles[idx],
            in_content[idx] if has_content_marker else None,
            min(total_chars[idx].bit_length() // 2, 6),
            3 * (total_chars[idx] - non_link_chars[idx]) // max(total_chars[idx], 1),
            4 * non_link_chars[idx] // max(non_link_chars[0], 1),
            has_matching_sibling[containers[idx]],
            get_relative_position(idx, headline),
            get_relative_position(idx, lead_root),
            (
                "own"
                if containers[idx] == densest
                else get_relative_position(idx, densest)
            ),
            get_relative_position(idx, article_root),
        )
        for idx, node in enumerate(nodes)
    ]


def _compute_subtree_totals(
    nodes: list[Node],
) -> tuple[list[int], list[int], list[int]]:
    """Return each subtree's total character count, non-link character count and last node index."""
    total_chars = [len(node.text) for node in nodes]
    non_link_chars = [len(node.text) - node.link_chars for node in nodes]
    last_descendant = list(range(len(nodes)))
    for idx in range(len(nodes) - 1, 0, -1):
        parent = nodes[idx].parent
        total_chars[parent] += total_chars[idx]
        non_link_chars[parent] += non_link_chars[idx]
        if last_descendant[parent] == parent:
            last_descendant[parent] = last_descendant[idx]
    return total_chars, non_link_chars, last_descendant


def _resolve_roles(
    nodes: list[Node], non_link_chars: list[int], last_descendant: list[int]
) -> tuple[list[str], list[str], list[bool]]:
    """Return each node's own role, its nearest boilerplate role, and whether it or an ancestor is marked as content."""
    landmark_counts = [0]
    for node in nodes:
        landmark_counts.append(landmark_counts[-1] + (node.tag in ("h1", "main")))
    roles = [""]
    boilerplate_roles = [""]
    in_content = [False]
    for idx, node in enumerate(nodes[1:], 1):
        role = _infer_role(node) if node.names else _KEYWORD_TO_ROLE.get(node.tag, "")
        # An element containing the headline and most of the text is a layout wrapper, regardless of its class or id.
        is_page_wrapper = (
            2 * non_link_chars[idx] > non_link_chars[0]
            and landmark_counts[last_descendant[idx] + 1] > landmark_counts[idx + 1]
        )
        roles.append(
            "" if is_page_wrapper and role not in ("content", "header") else role
        )
        boilerplate_roles.append(
            boilerplate_roles[node.parent]
            if roles[-1] in ("", "content")
            else roles[-1]
        )
        in_content.append(in_content[node.parent] or roles[-1] == "content")
    return roles, boilerplate_roles, in_content


def _infer_role(node: Node) -> str:
    words = _NAME_WORD.findall(_MODIFIER.sub("", node.names))
    matched_roles = {_KEYWORD_TO_ROLE.get(word.lower()) for word in (node.tag, *words)}
    return next((role for role in _ROLE_KEYWORDS if role in matched_roles), "")
