"""Fallback parser for JSON that exceeds Spark's limits on nesting depth or token length."""

import json
import re
from collections.abc import Collection

STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]', re.DOTALL)
# Longer integers can safely be truncated to this length, as they remain out of range.
MAX_DIGITS = 40


def parse_top_level_fields(text: str, field_names: Collection[str]) -> dict | None:
    """Return the requested top-level fields, or None if ``text`` is not exactly one JSON object.

    Each nested array or object is validated at its closing bracket and replaced with ``[]``, so
    there is no recursion and no depth limit.
    """
    stack, offset = [[]], 0
    try:
        for token in STRING_OR_BRACKET.finditer(text):
            if token[0] in "[{":
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
            elif token[0] in "]}" and len(stack) > 2:
                _parse_flat_json("".join(stack.pop()) + text[offset : token.end()])
                stack[-1].append("[]")
                offset = token.end()
        if len(stack) != 2:
            return None
        document = _parse_flat_json("".join([*stack[0], *stack[1], text[offset:]]))
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    return {name: document[name] for name in field_names if name in document}


def _parse_flat_json(text: str) -> object:
    """Parse JSON, truncating long integers and replacing floats with a placeholder.

    Only a float's type matters. NaN and Infinity are invalid JSON, so ``int`` is used to reject them.
    """
    return json.loads(
        text,
        parse_int=lambda digits: int(digits[:MAX_DIGITS]),
        parse_float=lambda _: 0.5,
        parse_constant=int,
    )
