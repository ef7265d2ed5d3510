"""A subset of the CSS cascade that resolves the ``display`` and ``visibility`` properties.

Selectors are matched top-down. Each element passes the selector steps it matched to its children,
so matching never traverses ancestors and runs in linear time regardless of tree depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Viewport width in pixels used to evaluate media queries, assuming 16 pixels per em.
SCREEN_WIDTH = 1280

# Valid CSS keywords for the two supported properties.
_GLOBAL_KEYWORDS = "inherit initial revert unset"
_VALID_PROPERTY_VALUES = {
    "visibility": f"visible hidden collapse {_GLOBAL_KEYWORDS}".split(),
    "display": f"none block contents flex flow grid inline list ruby table {_GLOBAL_KEYWORDS}".split(),
}
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z]++)[a-z\s-]*+(!\s*+important\s*+)?(?=;|$)"
)
_STRING_PATTERN = r""" "[^"\n]*+" | '[^'\n]*+' """
_STYLESHEET_TOKEN_PATTERN = re.compile(
    rf"""/\*.*?(?:\*/|\Z) | {_STRING_PATTERN} | [^{{}}/"']++ | .""", re.S | re.X
)
_SELECTOR_PATTERN = re.compile(rf"(?: {_STRING_PATTERN} | \([^()]*+\) | [^,] )++", re.X)
_COMPOUND_SELECTOR_PATTERN = re.compile(
    r"\s*+([>+~]?)\s*+((?:\\.|\[[^\[\]]*+\]|\([^()]*+\)|[^\s>+~])++)"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(
    rf"""(?P<mark>[.\#]?) (?P<name>(?:\\.|[\w-])++ | \*)
       | \[ \s*(?P<attribute>[\w:-]+)\s*
            (?:(?P<test>[~|^$*]?)=\s*(?P<value>{_STRING_PATTERN}|[\w-]+)\s*)? \]
       | :(?P<pseudo>[\w-]+) (?:\((?P<argument>[^()]*)\))?
       | (?P<unknown>.)""",
    re.S | re.X,
)
_NTH_PATTERN = re.compile(r"(?:([+-]?)([0-9]{0,9})n)?([+-]?[0-9]{1,9})?")
_MEDIA_WIDTH_PATTERN = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]{1,9}(?:\.[0-9]*)?)(px|r?em)?\s*\)"
)
_ATTRIBUTE_TESTS: dict[str, Callable[[str, str], bool]] = {
    "": lambda actual, expected: actual == expected,
    "~": lambda actual, expected: expected in actual.split(),
    "|": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^": lambda actual, expected: bool(expected) and actual.startswith(expected),
    "$": lambda actual, expected: bool(expected) and actual.endswith(expected),
    "*": lambda actual, expected: bool(expected) and expected in actual,
}
# Specificity weights of id, class and tag selectors, and of an inline ``style`` attribute.
_ID = 1 << 64
_CLASS = 1 << 32
_TAG = 1
_INLINE = 1 << 96


class SelectorSubject(NamedTuple):
    """The element properties used for selector matching.

    ``place`` is the element's 1-based position among its parent's ``siblings`` child elements.
    """

    tag: str
    attributes: dict[str, str]
    place: int
    siblings: int


Test = Callable[[SelectorSubject], bool]


@dataclass(eq=False)
class SelectorStep:
    """A compound selector, joined to the previous step (``before``) by a combinator.

    Only the last step of a selector has declarations.
    """

    tests: list[Test]
    combinator: str
    before: SelectorStep | None
    declarations: tuple = ()


class Cascade:
    """A page's stylesheet rules in source order. Rules requiring user interaction never apply."""

    def __init__(self, stylesheets: Iterable[str]):
        self._steps: dict[str, list[SelectorStep]] = defaultdict(list)
        for order, (selectors, body) in enumerate(
            rule for sheet in stylesheets for rule in _iter_active_rules(sheet)
        ):
            if _parse_declarations(body):
                for selector in _SELECTOR_PATTERN.findall(selectors):
                    self._add(selector.strip(), body, order)

    def matches(
        self, subject: SelectorSubject, context: dict[str, frozenset[SelectorStep]]
    ) -> frozenset[SelectorStep]:
        """Return the selector steps that an element matches.

        ``context`` maps each combinator to the steps matched by the related ancestors or siblings.
        """
        if not self._steps:
            return frozenset()
        classes = (f".{name}" for name in subject.attributes.get("class", "").split())
        return frozenset(
            step
            for key in ("*", subject.tag, f"#{subject.attributes.get('id')}", *classes)
            for step in self._steps.get(key, ())
            if step.before is None or step.before in context[step.combinator]
            if all(test(subject) for test in step.tests)
        )

    def _add(self, selector: str, body: str, order: int) -> None:
        step, specificity, keyed_steps = None, 0, []
        for combinator, compound in _COMPOUND_SELECTOR_PATTERN.findall(selector):
            if (parsed := _parse_compound_selector(compound)) is None:
                return
            key, weight, tests = parsed
            step = SelectorStep(tests, combinator, step)
            specificity = specificity + weight
            keyed_steps.append((key, step))
        for key, keyed_step in keyed_steps:
            self._steps[key].append(keyed_step)
        if step:
            step.declarations = _parse_declarations(body, specificity, order)


def resolve_cascade(steps: Iterable[SelectorStep], inline_style: str) -> dict[str, str]:
    """Resolve each property's value by importance, then specificity, then source order."""
    declarations = [
        *_parse_declarations(inline_style, _INLINE),
        *(decl for step in steps for decl in step.declarations),
    ]
    return {name: value for _, name, value in sorted(declarations)}


def matches_media_query(media: str) -> bool:
    """Return whether a media query list matches. Width is the only supported media feature."""

    def matches_term(term: str) -> bool:
        if not (width := _MEDIA_WIDTH_PATTERN.fullmatch(term.strip())):
            return term.strip() in ("", "all", "screen")
        pixels = float(width[2]) * (16 if width[3] in ("em", "rem") else 1)
        return pixels <= SCREEN_WIDTH if width[1] == "min" else pixels >= SCREEN_WIDTH

    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(
        query.startswith("not ")
        != all(map(matches_term, query.removeprefix("not ").split(" and ")))
        for query in queries
    )


def _parse_declarations(body: str, specificity: int = 0, order: int = 0) -> tuple:
    """Parse a block's valid declarations into (precedence, property, first keyword) tuples."""
    return tuple(
        ((bool(important), specificity, order, index), name, value)
        for index, (name, value, important) in enumerate(
            _DECLARATION_PATTERN.findall(body.lower())
        )
        if value in _VALID_PROPERTY_VALUES[name]
    )


def _iter_active_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declaration block of each rule whose enclosing at-rules apply."""
    open_blocks: list[tuple[str, bool]] = []
    is_active, buffer = True, []
    for token in _STYLESHEET_TOKEN_PATTERN.findall(
        stylesheet.replace("<!--", "") + "}"
    ):
        if token == "{":
            prelude = "".join(buffer).rpartition(";")[2].strip()
            open_blocks.append((prelude, is_active))
            is_media = prelude[:6].lower() == "@media"
            is_active &= (
                matches_media_query(prelude[6:])
                if is_media
                else prelude.startswith("@layer")
            )
        elif token != "}":
            buffer += () if token.startswith("/*") else (token,)
            continue
        elif open_blocks:
            prelude, is_active = open_blocks.pop()
            if is_active and not prelude.startswith("@"):
                yield prelude, "".join(buffer)
        buffer = []


def _parse_compound_selector(text: str) -> tuple[str, int, list[Test]] | None:
    """Return the selector's index key, specificity and tests, or None if it is unsupported.

    The key is an id, class or tag that every matching element has, or ``*`` if there is none.
    """
    key, specificity, tests = "*", 0, []
    for match in _SIMPLE_SELECTOR_PATTERN.finditer(text):
        if match["unknown"]:
            return None
        if match["name"] == "*":
            continue
        if match["name"]:
            name = match["name"].replace("\\", "")
            key = match["mark"] + name if match["mark"] else name.lower()
            weight, test = {
                "#": (_ID, _make_attribute_test("id", "", name)),
                ".": (_CLASS, _make_attribute_test("class", "~", name)),
                "": (_TAG, lambda subject, tag=key: subject.tag == tag),
            }[match["mark"]]
        elif match["attribute"]:
            condition = match["test"], (match["value"] or "").strip("\"'")
            weight = _CLASS
            test = _make_attribute_test(match["attribute"].lower(), *condition)
        elif match["pseudo"].lower() == "not":
            negated = [
                _parse_compound_selector(selector.strip())
                for selector in (match["argument"] or "").split(",")
            ]
            if None in negated:
                return None
            weight = max(w for _, w, _ in negated)
            test = _make_negation_test([parsed[2] for parsed in negated])
        else:
            weight = _CLASS
            test = _make_pseudo_class_test(
                match["pseudo"].lower(), match["argument"] or ""
            )
        specificity += weight
        tests.append(test)
    return key, specificity, tests


def _make_attribute_test(name: str, operator: str | None, expected: str) -> Test:
    def test(subject: SelectorSubject) -> bool:
        actual = subject.attributes.get(name)
        return actual is not None and (
            operator is None or _ATTRIBUTE_TESTS[operator](actual, expected)
        )

    return test


def _make_negation_test(compounds: list[list[Test]]) -> Test:
    return lambda subject: not any(
        all(test(subject) for test in tests) for tests in compounds
    )


def _make_pseudo_class_test(name: str, argument: str) -> Test:
    formula = (
        "".join(argument.lower().split()).replace("odd", "2n+1").replace("even", "2n")
    )
    if name == "nth-child" and (nth := _NTH_PATTERN.fullmatch(formula)):
        stride = 0 if nth[2] is None else int(nth[1] + (nth[2] or "1"))
        offset = int(nth[3] or 0)
        positions = range(offset, stride << 62, stride) if stride else [offset]
        return lambda subject: subject.place in positions
    return {
        "root": lambda subject: subject.tag == "html",
        "first-child": lambda subject: subject.place == 1,
        "last-child": lambda subject: subject.place == subject.siblings,
        "only-child": lambda subject: subject.siblings == 1,
        "checked": _make_attribute_test("checked", None, ""),
    }.get(name, lambda subject: False)
