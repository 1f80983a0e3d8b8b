"""Wrapper induction: infers a union-free regular expression over tags and text from pages sharing a template.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). Each page starts as an expression that matches
only itself. Aligning it with the wrapper resolves each mismatch: differing text becomes a slot,
consecutive repeats become a repeated group, and any other span becomes optional. Wrappers align with
each other in the same way, so a host's pages can be merged in parallel.

An example expression is ``article(h1(#)p(#)+(h2(#)p(#)+)*)``, where ``#`` is a text slot.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from operator import attrgetter
from typing import Any

from covermart.llm.recursion import Call, run_trampoline

TEXT, GROUP = "#", ""
# Maximum number of adjacent siblings in a repeating unit. Longer patterns are not collapsed.
MAX_GROUP = 4

_QUANTIFIERS = ("", "?", "+", "*")
_TOKEN = re.compile(r"([^()#?+*]*)\(|([#)])([?+*]?)")


@dataclass(slots=True, eq=False)
class Term:
    """An element, sibling group or text slot. Slots accumulate observed values in ``seen`` using ``+=``."""

    label: str
    children: list[Term] = field(default_factory=list)
    seen: Any = None
    optional: bool = False
    repeated: bool = False

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def slots(self) -> list[Term]:
        return [term for term in self.walk() if term.label == TEXT]

    def outline(self) -> Hashable:
        """Return a signature of the labels two levels deep, used to match corresponding template nodes."""
        label_pairs = [
            (child.label, node.label)
            for child in self.children
            for node in child.children or [child]
        ]
        return self.label, frozenset(label_pairs)

    def __str__(self) -> str:
        parts, stack = [], [self]
        while stack:
            term = stack.pop()
            if isinstance(term, str):
                parts.append(term)
                continue
            quantifier = _QUANTIFIERS[term.optional + 2 * term.repeated]
            if term.label == TEXT:
                parts.append(TEXT + quantifier)
            else:
                parts.append(f"{term.label}(")
                stack += [f"){quantifier}", *reversed(term.children)]
        return "".join(parts)


def parse_expression(expression: str, slot_values: Iterable[Any]) -> Term:
    """Parse the output of ``str(term)``, filling each slot's ``seen`` from ``slot_values`` in order."""
    stack, values = [Term(GROUP)], iter(slot_values)
    for label, symbol, quantifier in _TOKEN.findall(expression):
        if not symbol:
            stack.append(Term(label))
            continue
        term = Term(TEXT, seen=next(values)) if symbol == TEXT else stack.pop()
        term.optional, term.repeated = quantifier in ("?", "*"), quantifier in (
            "+",
            "*",
        )
        stack[-1].children.append(term)
    return stack[0].children[0]


def fold_repeats(terms: Sequence[Term]) -> list[Term]:
    """Collapse consecutive repeats of a subsequence into a single repeated term."""
    return run_trampoline(_folded(terms))


def _folded(terms: Sequence[Term]) -> Call[list[Term]]:
    for size in range(1, MAX_GROUP + 1):
        if len(terms) < 2 * size:
            break
        signatures, folded, pos = [term.outline() for term in terms], [], 0
        while pos < len(terms):
            end = pos + size
            while signatures[end : end + size] == signatures[pos : pos + size]:
                end += size
            if end == pos + size:
                folded.append(terms[pos])
                pos += 1
                continue
            unit, *repeats = (
                _as_single_term(terms[start : start + size])
                for start in range(pos, end, size)
            )
            for repeat in repeats:
                yield _merge_term(unit, repeat)
            unit.repeated = True
            folded.append(unit)
            pos = end
        terms = folded
    return list(terms)


def infer_wrapper(expressions: Iterable[Term]) -> Term:
    """Infer a wrapper by merging ``expressions`` in order. The inputs are mutated and must not be reused."""
    remaining = iter(expressions)
    wrapper = next(remaining)
    for expression in remaining:
        run_trampoline(_merge_term(wrapper, expression))
    return wrapper


def bind(wrapper: Term, page: Term) -> None:
    """Set ``seen`` on each slot of ``page`` from the matching slot of ``wrapper``."""
    stack = [(wrapper, page)]
    while stack:
        wrapper_term, page_term = stack.pop()
        if page_term.label == TEXT:
            page_term.seen = wrapper_term.seen
        stack += filter(
            all,
            _align(
                _flatten_groups(wrapper_term.children),
                _flatten_groups(page_term.children),
            ),
        )


def _merge_term(term: Term, other: Term) -> Call[None]:
    """Generalize ``term`` in place to also match ``other``, which must have the same label."""
    term.optional |= other.optional
    term.repeated |= other.repeated
    if term.label == TEXT:
        term.seen += other.seen
        return
    children = _match_grouping(term.children, other.children)
    merged = []
    for existing, incoming in _align(
        children, _match_grouping(other.children, children)
    ):
        if existing and incoming:
            yield _merge_term(existing, incoming)
        else:
            (existing or incoming).optional = True
        merged.append(existing or incoming)
    term.children = (yield _folded(merged)) if len(merged) > len(children) else merged


def _align(
    left: Sequence[Term],
    right: Sequence[Term],
    key_funcs: Sequence[Callable[[Term], Hashable]] = (
        Term.outline,
        attrgetter("label"),
    ),
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences in order by ``Term.outline``, falling back to labels for unmatched spans."""
    if not (key_funcs and left and right):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    left_keys = list(map(key_funcs[0], left))
    right_keys = list(map(key_funcs[0], right))
    if left_keys == right_keys:
        yield from zip(left, right)
        return
    for op, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        spans = left[left_start:left_end], right[right_start:right_end]
        yield from zip(*spans) if op == "equal" else _align(*spans, key_funcs[1:])


def _as_single_term(terms: Sequence[Term]) -> Term:
    return terms[0] if len(terms) == 1 else Term(GROUP, list(terms))


def _match_grouping(
    terms: Sequence[Term], reference_terms: Sequence[Term]
) -> list[Term]:
    """Group each span of ``terms`` that matches a single occurrence of a group in ``reference_terms``."""
    terms = list(terms)
    for group in (other for other in reference_terms if other.label == GROUP):
        labels = [child.label for child in group.children]
        pos = 0
        while pos < len(terms):
            span = terms[pos : pos + len(labels)]
            if [term.label for term in span] == labels:
                terms[pos : pos + len(labels)] = [Term(GROUP, span)]
            pos += 1
    return terms


def _flatten_groups(terms: Sequence[Term]) -> list[Term]:
    return [
        node
        for term in terms
        for node in (_flatten_groups(term.children) if term.label == GROUP else [term])
    ]
