"""Resolve CSS ``display`` and ``visibility`` from a page's embedded style sheets and inline styles.

Supports tag, class and id selectors with descendant and child combinators. Rules with any other
selector, or inside a conditional at-rule such as ``@media``, are treated as client-dependent and
ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import NamedTuple

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'""", re.DOTALL
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_COMPOUND = r"(?:[\w-]++|\*|[.#][\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?:\s*+>|\s)\s*+{_COMPOUND})*+")
_INLINE_SPECIFICITY = (float("inf"),)


class SelectorMatches(NamedTuple):
    """Selector steps matched by an element (``own``) and by it or any ancestor (``inherited``).

    This is all the state needed to match its children, so matching never walks up the tree.
    """

    own: frozenset[int] = frozenset()
    inherited: frozenset[int] = frozenset()


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    important: bool
    specificity: tuple
    order: int
    name: str
    value: str


class _SelectorStep(NamedTuple):
    """One compound selector in a selector chain. Only the last step has ``declarations``."""

    number: int
    names: frozenset[str]
    previous: int | None
    is_child: bool
    declarations: list[_Declaration]

    def matches(self, names: set[str], parent: SelectorMatches) -> bool:
        matched_steps = parent.own if self.is_child else parent.inherited
        return self.names <= names and (
            self.previous is None or self.previous in matched_steps
        )


class StyleIndex:
    """Style sheet rules, indexed by a tag, class or id that a matching element must have."""

    def __init__(self, sheets: Iterable[str]):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._numbers = count()
        for sheet in sheets:
            for selectors, body in _parse_rules(sheet):
                for selector in filter(
                    _SELECTOR.fullmatch, map(str.strip, selectors.split(","))
                ):
                    self._add(selector, body)

    def of(
        self, tag: str, attributes: Mapping[str, str], parent: SelectorMatches
    ) -> tuple[dict[str, str], SelectorMatches]:
        """Return an element's cascaded property values and its selector matches."""
        declarations, matches = [], parent
        if self._steps:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {"*", tag, f"#{attributes.get('id', '')}", *classes}
            candidate_steps = (
                step for name in names for step in self._steps.get(name, ())
            )
            matched_steps = [
                step for step in candidate_steps if step.matches(names, parent)
            ]
            step_ids = frozenset(step.number for step in matched_steps)
            all_inherited = step_ids <= parent.inherited
            matches = SelectorMatches(
                step_ids,
                parent.inherited if all_inherited else parent.inherited | step_ids,
            )
            declarations = [
                declaration
                for step in matched_steps
                for declaration in step.declarations
            ]
        if "style" in attributes:
            declarations += self._declarations(attributes["style"], _INLINE_SPECIFICITY)
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }, matches

    def _add(self, selector: str, body: str) -> None:
        previous_id, n_tags = None, 0
        for combinator, compound in re.findall(rf"(>?)\s*+({_COMPOUND})", selector):
            tag, *qualifiers = re.split("(?=[.#])", compound)
            names = [tag.lower() or "*", *qualifiers]
            step = _SelectorStep(
                next(self._numbers), frozenset(names), previous_id, bool(combinator), []
            )
            self._steps[names[-1]].append(step)
            previous_id = step.number
            n_tags = n_tags + (names[0] != "*")
        specificity = selector.count("#"), selector.count("."), n_tags
        step.declarations.extend(self._declarations(body, specificity))

    def _declarations(self, body: str, specificity: tuple) -> list[_Declaration]:
        return [
            _Declaration(bool(important), specificity, next(self._numbers), name, value)
            for name, value, important in _DECLARATION.findall(body.lower())
        ]


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield ``(selectors, body)`` for each top-level rule that sets display or visibility."""
    parts = re.split("([{}])", _COMMENT_OR_STRING.sub("", sheet))
    depth = 0
    for before, brace, after in zip(parts[::2], parts[1::2], parts[2::2], strict=False):
        if brace == "{" and depth == 0 and _DECLARATION.search(after.lower()):
            # Strip parenthesized arguments, as in ":not(a, b, c)", so they aren't read as selectors.
            yield re.sub(r"\([^)]*+", "(", before.rpartition(";")[2]), after
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
