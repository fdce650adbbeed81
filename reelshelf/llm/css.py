"""Resolve the CSS cascade of a page's embedded style sheets, for properties that affect visibility and line breaks.

Tag, class, id and attribute selectors are supported, as are ``:not``, ``:root``, ``:first-child``, ``:last-child``
and all combinators. Any other selector, such as ``:hover``, matches nothing. Rules that target a
specific screen type or size are ignored.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from reelshelf.llm.html_tree import Element

Style = dict[str, str]
# Tests whether an element matches a simple selector, given all child elements of its parent.
_SelectorPredicate = Callable[[Element, list[Element]], bool]

SUPPORTED_PROPERTIES = ("display", "opacity", "visibility", "white-space")

_ID, _CLASS, _TAG = 1 << 40, 1 << 20, 1
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SCREEN_MEDIA_PATTERN = re.compile(
    r"(?:^|,)\s*(?:only\s+)?(?:all|screen)\s*(?:,|$)", re.IGNORECASE
)
_IDENTIFIER_PATTERN = r"(?:[\w-]|\\.)++"
_BRACKETS_PATTERN = r"\[[^\[\]]*+\]|\([^()]*+\)"
_SELECTOR_PATTERN = re.compile(rf"(?:{_BRACKETS_PATTERN}|[^,])+")
_COMPOUND_SELECTOR_PATTERN = re.compile(
    rf"\s*+([>+~]?)\s*+((?:{_BRACKETS_PATTERN}|\\.|[^\s>+~])*+)"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(
    rf"[.#]?{_IDENTIFIER_PATTERN}|:+{_IDENTIFIER_PATTERN}(?:\([^()]*+\))?|\[[^\[\]]*+\]|."
)
_ATTRIBUTE_SELECTOR_PATTERN = re.compile(
    rf"""\[\s*({_IDENTIFIER_PATTERN})\s*(?:([~^$*]?=)\s*+(["']?)(.*?)\3\s*)?\]"""
)
_ATTRIBUTE_OPERATORS = {
    None: lambda value, expected: True,
    "=": lambda value, expected: value == expected,
    "~=": lambda value, expected: expected in value.split(),
    "^=": lambda value, expected: expected != "" and value.startswith(expected),
    "$=": lambda value, expected: expected != "" and value.endswith(expected),
    "*=": lambda value, expected: expected != "" and expected in value,
}
_STRUCTURAL_PSEUDO_CLASSES: dict[str, _SelectorPredicate] = {
    ":root": lambda element, siblings: element.tag == "html",
    ":first-child": lambda element, siblings: element is siblings[0],
    ":last-child": lambda element, siblings: element is siblings[-1],
}


def _parse_declarations(css: str) -> tuple[Style, Style]:
    """Return the normal and the ``!important`` declarations of the ``SUPPORTED_PROPERTIES``."""
    styles: tuple[Style, Style] = {}, {}
    for declaration in css.lower().split(";"):
        name, _, value = declaration.partition(":")
        value, _, priority = value.partition("!")
        if name.strip() in SUPPORTED_PROPERTIES and value.strip():
            styles[priority.strip() == "important"][name.strip()] = value.strip()
    return styles


def _rules(sheet: Element) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each rule that applies to all screens."""
    if not _SCREEN_MEDIA_PATTERN.search(sheet.attributes.get("media") or "all"):
        return
    tokens = re.split(
        "([{}])", _COMMENT_PATTERN.sub("", "".join(map(str, sheet.children)))
    )
    # Stack of open blocks, each with its prelude and whether its nested rules apply.
    open_blocks = [("", True)]
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_screen_media = prelude.lower().startswith("@media") and bool(
                _SCREEN_MEDIA_PATTERN.search(prelude[6:])
            )
            open_blocks.append((prelude, open_blocks[-1][1] and is_screen_media))
        elif (
            len(open_blocks) > 1
            and (selectors := open_blocks.pop()[0])
            and open_blocks[-1][1]
        ):
            yield selectors, text


def _get_selector_keys(element: Element) -> set[str]:
    """Return the universal, tag, id and class selectors that match the element."""
    classes = (f".{name}" for name in (element.attributes.get("class") or "").split())
    return {"*", element.tag, f"#{element.attributes.get('id') or ''}", *classes}


def _to_selector_key(simple: str) -> str | None:
    if not re.fullmatch(rf"[.#]?{_IDENTIFIER_PATTERN}|\*", simple):
        return None
    return re.sub(r"\\(.)", r"\1", simple) if simple[0] in ".#" else simple.lower()


def _compile_simple_selector(simple: str) -> tuple[int, _SelectorPredicate] | None:
    """Return the specificity and predicate of a simple selector, or None if it is unsupported."""
    if key := _to_selector_key(simple):
        return {"#": _ID, ".": _CLASS, "*": 0}.get(
            key[0], _TAG
        ), lambda element, siblings: key in _get_selector_keys(element)
    if simple.lower() in _STRUCTURAL_PSEUDO_CLASSES:
        return _CLASS, _STRUCTURAL_PSEUDO_CLASSES[simple.lower()]
    if simple.lower().startswith(":not(") and (
        negated := _compile_simple_selector(simple[5:-1].strip())
    ):
        return negated[0], lambda element, siblings: not negated[1](element, siblings)
    if match := _ATTRIBUTE_SELECTOR_PATTERN.fullmatch(simple):
        attribute = match[1].lower()
        compare = _ATTRIBUTE_OPERATORS[match[2]]
        expected = match[4]
        return _CLASS, lambda element, _: attribute in element.attributes and compare(
            element.attributes[attribute] or "", expected
        )
    return None


@dataclass(slots=True, eq=False)
class _Step:
    """A selector prefix ending in a compound selector, linked by ``combinator`` to the previous step, ``before``."""

    before: "_Step | None"
    combinator: str
    tests: tuple[_SelectorPredicate, ...]
    specificity: int
    # Set only on a selector's final step: the rule's source order and its declarations.
    rule: tuple[int, Style, Style] | None = None


@dataclass(slots=True)
class _TraversalFrame:
    """Traversal state for one element's children, with the steps matched by the parent and the visited siblings."""

    siblings: list[Element]
    of_parent: set[_Step]
    of_previous: set[_Step] = field(default_factory=set)
    of_earlier: set[_Step] = field(default_factory=set)
    n_visited: int = 0


class Cascade:
    """Resolves the styles of a page's elements. All selectors are matched step by step in one depth-first traversal."""

    def __init__(self, root: Element, sheets: list[Element]):
        self._steps: dict[str, list[_Step]] = defaultdict(list)
        self._rules: dict[Element, list[tuple[int, Style, Style]]] = {}
        for source_order, (selectors, css) in enumerate(
            rule for sheet in sheets for rule in _rules(sheet)
        ):
            if any(declarations := _parse_declarations(css)):
                for selector in _SELECTOR_PATTERN.findall(selectors):
                    self._file(selector.strip(), (source_order, *declarations))
        if self._steps:
            self._match(root)

    def _file(self, selector: str, rule: tuple[int, Style, Style]) -> None:
        """Index each step of the selector by a key that an element must have to match it."""
        step = None
        for combinator, compound in _COMPOUND_SELECTOR_PATTERN.findall(selector)[:-1]:
            simple_selectors = _SIMPLE_SELECTOR_PATTERN.findall(compound)
            if not simple_selectors or None in (
                compiled := list(map(_compile_simple_selector, simple_selectors))
            ):
                return
            specificities, predicates = zip(*compiled)
            step = _Step(
                step,
                combinator,
                predicates,
                sum(specificities) + (step.specificity if step else 0),
            )
            self._steps[
                next(
                    filter(None, map(_to_selector_key, reversed(simple_selectors))), "*"
                )
            ].append(step)
        if step:
            step.rule = rule

    def _match(self, root: Element) -> None:
        stack = [_TraversalFrame([root], set())]
        ancestor_matches = Counter([None])
        while stack:
            frame = stack[-1]
            if frame.n_visited == len(frame.siblings):
                ancestor_matches.subtract(stack.pop().of_parent)
                continue
            element = frame.siblings[frame.n_visited]
            matches_by_combinator = {
                ">": frame.of_parent,
                "+": frame.of_previous,
                "~": frame.of_earlier,
            }
            matched = {
                step
                for key in _get_selector_keys(element)
                for step in self._steps.get(key, ())
                if (
                    step.before in matches_by_combinator[step.combinator]
                    if step.combinator
                    else ancestor_matches[step.before]
                )
                and all(predicate(element, frame.siblings) for predicate in step.tests)
            }
            full_matches = sorted(
                (step for step in matched if step.rule),
                key=lambda step: (step.specificity, step.rule[0]),
            )
            if full_matches:
                self._rules[element] = [step.rule for step in full_matches]
            frame.of_previous, frame.n_visited = matched, frame.n_visited + 1
            frame.of_earlier |= matched
            ancestor_matches.update(matched)
            stack.append(
                _TraversalFrame(
                    [child for child in element.children if isinstance(child, Element)],
                    matched,
                )
            )

    def style(self, element: Element) -> Style:
        """Return the cascaded style. Precedence is ``!important``, then inline style, specificity and source order."""
        rules = self._rules.get(element, [])
        normal = {}
        important = {}
        inline_style = element.attributes.get("style")
        for _, rule_normal, rule_important in (
            [*rules, (0, *_parse_declarations(inline_style))] if inline_style else rules
        ):
            normal |= rule_normal
            important |= rule_important
        return normal | important
