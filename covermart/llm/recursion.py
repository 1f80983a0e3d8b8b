"""Trampoline for unbounded recursion: a generator yields each recursive call and receives its result."""

from __future__ import annotations

from collections.abc import Generator
from typing import Any

type Call[Result] = Generator[Call[Any], Any, Result]


def run_trampoline[Result](call: Call[Result]) -> Result:
    """Run ``call`` to completion, using an explicit stack to avoid Python's recursion limit."""
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result
