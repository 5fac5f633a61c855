"""Infer a site's template from equivalence classes (after Arasu and Garcia-Molina).

A token is either an element role or a text within a role. Tokens that a template emits together
occur equally often on every page, so they have the same *occurrence vector*. The frequent,
properly nested classes of such tokens form the template, and the remaining text fills its
slots. The content that varies most from page to page is the article.

All tokens are considered, regardless of markup. Boilerplate hints in the markup are a fallback
for cases the template cannot detect, such as an advert that differs on every page. They are
overridden where the template finds the site's main content inside a marked element.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any

from tarn.llm.markup import HEADING_TAGS, PROSE_TAGS, ROOT_ROLE, Block, Element, Page

MIN_PAGES = 3

_NEARLY_ALL_RATIO = 0.9
_STOCK_FRESHNESS, _MENU_LINK_SHARE = 0.25, 0.8
_RECORD_WEIGHT = 0.1
_DOUBTFUL_WEIGHT = 0.25
_HEADLINE_WEIGHT = 4

Token = dict[str, Any]


@dataclass
class Template:
    """The structure shared by a layout's pages. The default is empty and filters nothing.

    ``fixed`` lists the text tokens of each class in order. The sets hold roles: ``stock`` slots
    rotate through a few texts, ``menus`` are mostly links, ``records`` are repeated structures
    such as comments, ``prose`` slots are paragraphs unique to each page, and ``misnamed`` roles
    have their boilerplate hints ignored. ``fresh`` maps each role to its mean number of distinct
    non-link text characters per page.
    """

    fixed: list[list[int]] = field(default_factory=list)
    stock: set[int] = field(default_factory=set)
    menus: set[int] = field(default_factory=set)
    records: set[int] = field(default_factory=set)
    prose: set[int] = field(default_factory=set)
    misnamed: set[int] = field(default_factory=set)
    fresh: dict[int, float] = field(default_factory=dict)

    def to_json(self) -> str:
        role_sets = self.stock, self.menus, self.records, self.prose, self.misnamed
        return json.dumps(
            [self.fixed, list(map(sorted, role_sets)), sorted(self.fresh.items())]
        )

    @classmethod
    def from_json(cls, text: str) -> "Template":
        fixed, role_sets, fresh = json.loads(text)
        return cls(fixed, *map(set, role_sets), dict(fresh))

    def main_text(self, page: Page) -> str:
        slots = self._slots(page)
        return " ".join(block.text for block in self._article(slots)) if slots else ""

    def _slots(self, page: Page) -> list[Block]:
        """Filter out boilerplate and template blocks. A class only matches in its learned order."""
        boilerplate = set()
        for element in page.elements:
            is_marked = element.is_marked and element.role not in self.misnamed
            if is_marked or element.parent in boilerplate:
                boilerplate.add(element)
        blocks = [block for block in page.blocks if block.element not in boilerplate]
        tokens = [block.token() for block in blocks]
        template_tokens = set()
        distinct = dict.fromkeys(tokens)
        for sequence in self.fixed:
            if (
                sequence[0] in distinct
                and [t for t in distinct if t in sequence] == sequence
            ):
                template_tokens.update(sequence)
        return [
            block
            for block, token in zip(blocks, tokens)
            if token not in template_tokens
            and block.element.role not in self.stock
            and not (block.element.role in self.menus and _is_link_heavy(block))
        ]

    def _article(self, slots: list[Block]) -> list[Block]:
        """Return the slots of the ``article`` enclosing the top-scoring containers.

        Without an ``article`` element, fall back to those containers and related content.
        """
        top_containers = self._heaviest(slots)
        ancestors = _find_common_ancestors(top_containers)
        record_roles = self.records - {
            node.role for node in next(iter(top_containers)).lineage()
        }
        slots = [block for block in slots if block.element.role not in record_roles]
        if article := next((node for node in ancestors if node.tag == "article"), None):
            cache = {None: False, article: True}
            return [block for block in slots if _is_inside(block.element, cache)]

        slots = [
            block
            for block in slots
            if block.element.tag == "h1" or not _is_link_heavy(block)
        ]
        if ancestors[0].parent:
            cache = {None: False, **dict.fromkeys(self._parts(slots, ancestors), True)}
            body = [block for block in slots if _is_inside(block.element, cache)]
        else:
            body = [
                block for block in slots if block.element.container in top_containers
            ]
        if not body or any(block.element.tag == "h1" for block in body):
            return body
        return [*_find_lead_blocks(slots[: slots.index(body[0])], ancestors[0]), *body]

    def _parts(self, slots: list[Block], ancestors: list[Element]) -> set[Element]:
        """Return the innermost of ``ancestors`` and the elements that continue its text.

        These are everything in ``main``, siblings of an enclosing section, and prose slots in
        sibling containers, unless their names suggest boilerplate.
        """
        main = next((node for node in ancestors if node.tag == "main"), None)
        section_parents = {node.parent for node in ancestors if node.tag == "section"}
        main_cache = {main: True, None: False}
        doubtful_cache = dict.fromkeys([None, *ancestors], False)
        section_cache = {None: False}
        parts = {ancestors[0]}

        def is_sibling_section(node: Element) -> bool:
            return node.tag == "section" and node.parent in section_parents

        for element in (block.element for block in slots):
            is_sibling = (
                element.container.parent is ancestors[1]
                and ancestors[1].parent is not None
            )
            is_continuation = (
                _is_inside(element, main_cache)
                or _is_inside(element, section_cache, is_sibling_section)
                or (is_sibling and element.role in self.prose)
            )
            if is_continuation and not _is_inside(
                element, doubtful_cache, lambda node: node.is_doubtful
            ):
                parts.add(element)
        return parts

    def _heaviest(self, slots: list[Block]) -> set[Element]:
        """Return the containers of the role with the most text, using host statistics if known."""
        container_sizes: dict[Element, float] = defaultdict(float)
        sizes_by_role: dict[int, dict[int, float]] = defaultdict(
            lambda: defaultdict(float)
        )
        for block in slots:
            container, size = (
                block.element.container,
                len(block.text) - block.link_chars + 1,
            )
            container_sizes[container] += size
            sizes_by_role[container.role][block.element.role] += size

        def score(container: Element) -> float:
            sizes = sizes_by_role[container.role]
            size = sum(self.fresh.get(role, size) for role, size in sizes.items())
            self_and_parent = (
                [container, container.parent] if container.parent else [container]
            )
            has_headline = any(
                "h1" in node.holds and node.parent for node in self_and_parent
            )
            size *= (
                _HEADLINE_WEIGHT if has_headline or container.tag == "article" else 1
            )
            size *= (
                _DOUBTFUL_WEIGHT
                if container.is_doubtful and container.tag != "article"
                else 1
            )
            return size * (_RECORD_WEIGHT if container.role in self.records else 1)

        best = max(
            container_sizes,
            key=lambda container: (score(container), container_sizes[container]),
        )
        if best.tag in ("article", "td"):
            return {best}
        return {
            container for container in container_sizes if container.role == best.role
        }


def infer_template(tokens: list[Token]) -> Template:
    """Infer a layout's template from its repeated tokens and the text statistics of their roles."""
    roles = {token["token"]: token for token in tokens if token["tag"]}
    num_pages = roles[ROOT_ROLE]["pages"]
    classes = _filter_nested_classes(find_equivalence_classes(tokens), roles)
    slots = {
        t["token"]: t for members in classes for t in members if t["tag"] and t["chars"]
    }
    if not slots:
        return Template()
    freshness = {
        role: slot["distinct_chars"] / slot["chars"] for role, slot in slots.items()
    }
    records = {
        t["token"]
        for members in filter(_is_record, classes)
        for t in members
        if t["tag"]
    }
    for role in sorted(roles, key=lambda role: len(_get_ancestor_roles(role, roles))):
        if roles[role]["parent"] in records:
            records.add(role)
    content_role = _select_content_slot(slots, records)
    # Compare against the content slot, so a host of duplicate pages is not treated as all template.
    baseline = freshness.get(content_role, 0)

    def is_prose(role: int) -> bool:
        tag = roles[role]["tag"]
        return tag == "h1" or (tag in PROSE_TAGS and not roles[role]["named"])

    def is_fixed(text: Token) -> bool:
        if text["parent"] not in slots:
            return False
        if freshness[text["parent"]] <= baseline / 2 and not is_prose(text["parent"]):
            return True
        return baseline >= 0.5 and text["pages"] >= _NEARLY_ALL_RATIO * num_pages

    def get_fixed_sequence(members: list[Token]) -> list[int]:
        texts = [token for token in members if not token["tag"] and is_fixed(token)]
        return [
            text["token"] for text in sorted(texts, key=lambda text: text["places"])
        ]

    return Template(
        fixed=[sequence for sequence in map(get_fixed_sequence, classes) if sequence],
        stock={
            r
            for r in slots
            if freshness[r] <= baseline * _STOCK_FRESHNESS and not is_prose(r)
        },
        menus={
            role
            for role, slot in slots.items()
            if slot["link_chars"] >= _MENU_LINK_SHARE * slot["chars"]
            and slot["tag"] != "h1"
        },
        records=records,
        prose={
            r
            for r in slots
            if slots[r]["tag"] == "p" and freshness[r] >= baseline * _NEARLY_ALL_RATIO
        },
        misnamed={
            role
            for role in _get_ancestor_roles(content_role, roles)
            if roles[role]["furniture"]
        },
        fresh={
            role: slot["distinct_chars"]
            * (1 - slot["link_chars"] / slot["chars"])
            / slot["pages"]
            for role, slot in slots.items()
        },
    )


def _select_content_slot(slots: dict[int, Token], records: set[int]) -> int | None:
    """Return the slot with the most distinct text.

    Paragraphs marked as boilerplate are candidates only if the layout has no other paragraphs.
    """
    paragraphs = {role for role, slot in slots.items() if slot["tag"] == "p"} - records
    unmarked = {role for role, slot in slots.items() if not slot["furniture"]}

    def weighted_size(role: int) -> float:
        return slots[role]["distinct_chars"] * (
            1 if role in unmarked else _DOUBTFUL_WEIGHT
        )

    candidates = unmarked if unmarked & paragraphs else unmarked | paragraphs
    return max(sorted(candidates), key=weighted_size, default=None)


def find_equivalence_classes(tokens: Iterable[Token]) -> list[list[Token]]:
    """Group tokens by occurrence vector.

    Text-only groups are dropped, because a passage shared by some pages is not part of the layout.
    """
    classes = defaultdict(list)
    for token in sorted(tokens, key=lambda token: token["token"]):
        classes[token["pages"], token["vector"]].append(token)
    return [
        members
        for members in classes.values()
        if any(token["tag"] for token in members)
    ]


def _filter_nested_classes(
    classes: list[list[Token]], roles: dict[int, Token]
) -> list[list[Token]]:
    """Keep the classes nested at a single position within valid classes, starting from the root."""
    class_by_token = {
        t["token"]: class_id
        for class_id, members in enumerate(classes)
        for t in members
    }
    ancestors: dict[int, set[int]] = {}
    depths = [
        min(len(_get_ancestor_roles(t["parent"], roles)) for t in members)
        for members in classes
    ]
    for class_id in sorted(range(len(classes)), key=depths.__getitem__):
        parents = {t["parent"] for t in classes[class_id] if t["token"] != ROOT_ROLE}
        parent_classes = {class_by_token.get(parent) for parent in parents} - {class_id}
        if class_id == class_by_token[ROOT_ROLE]:
            ancestors[class_id] = {class_id}
        elif parent_classes <= ancestors.keys() and any(
            parent_classes <= ancestors[c] for c in parent_classes
        ):
            ancestors[class_id] = {class_id}.union(
                *(ancestors[c] for c in parent_classes)
            )
    return [classes[class_id] for class_id in ancestors]


def _is_record(members: list[Token]) -> bool:
    """Check whether a class is a repeating group of elements, excluding article sections or lists."""
    elements = [token for token in members if token["tag"]]
    member_roles = {token["token"] for token in elements}
    return (
        elements[0]["most"] > 1
        and any(token["parent"] in member_roles for token in elements)
        and sum(token["named"] for token in elements) >= 1 + (len(elements) == 2)
        and not any(
            token["tag"] in HEADING_TAGS - {"h4", "h5", "h6"} for token in elements
        )
        and not any(
            token["tag"] in ("figure", "table", "tr", "blockquote")
            for token in elements
        )
    )


def _get_ancestor_roles(role: int | None, roles: dict[int, Token]) -> list[int]:
    ancestors = []
    while role in roles:
        ancestors.append(role)
        role = roles[role]["parent"]
    return ancestors


def _is_link_heavy(block: Block) -> bool:
    return block.link_chars >= _MENU_LINK_SHARE * len(block.text)


def _find_lead_blocks(preceding: list[Block], body: Element) -> list[Block]:
    """Return the last headline before the body and, if they are siblings, the blocks between."""
    for index in reversed(range(len(preceding))):
        if preceding[index].element.tag == "h1":
            parent = preceding[index].element.container
            return (
                preceding[index:]
                if parent is body.parent and parent.parent
                else [preceding[index]]
            )
    return []


def _find_common_ancestors(elements: set[Element]) -> list[Element]:
    """Return the common ancestors, innermost first.

    Elements with the same role have the same depth, so they can be walked up in lockstep.
    """
    while len(elements) > 1:
        elements = {element.parent for element in elements}
    return next(iter(elements)).lineage()


def _is_inside(
    element: Element | None,
    cache: dict[Element | None, bool],
    predicate: Callable[[Element], bool] = lambda _: False,
) -> bool:
    """Walk up from ``element`` and return the first cached result, memoizing it along the path.

    Returns true if an element matches ``predicate`` before a cached one is reached.
    """
    path = []
    while element not in cache and not predicate(element):
        path.append(element)
        element = element.parent
    cache.update(dict.fromkeys(path, cache.setdefault(element, True)))
    return cache[element]
