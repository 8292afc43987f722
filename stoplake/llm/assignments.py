"""A lexer for assignments in source code and configuration files, with constant propagation.

The lexer is language-agnostic and recognizes common forms: ``name = value``, ``name: value``, ``name := value``,
``"name" => value``, ``name += value``, ``#define name value`` and ``<name>value</name>``, where a value is a
concatenation of quoted strings, bare words and previously assigned names.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Concatenation can double a value's length on every line. Above this limit, its literals are evaluated individually.
_MAX_FOLDED_LENGTH = 1_024

_OPERATOR_PATTERN = re.compile(r"[:=>#]")
_TARGET_PATTERN = re.compile(
    r"""
      (?<![\w.-]) [.-]{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']? \]? [ \t]*+
      (?: :[ \t]*+ &?(?:[Ss]tr|[Ss]tring|bytes|Final|Optional) (?:\[\w+\])? [ \t]*+ (?==) )?
      (?P<operator> [+?:]= | => | =(?![=~]) | :(?!:|//) )
    | \#define [ \t]++ (?P<macro>\w++)
    | < (?P<element>[A-Za-z_][\w.-]*+) > (?=[^<>\s]++</)
    """,
    re.VERBOSE | re.ASCII,
)
_VALUE_START_PATTERN = re.compile(r"[ \t]*+(?:\(\s*+)?")
_STRING_PATTERN = re.compile(
    r"""(?P<prefix>[bBrRuUfF]{0,2}) (?: (?P<fence>"{3}|'{3}) (?P<block>.*?) (?P=fence)
                                      | (?P<quote>["'`]) (?P<line>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote) )""",
    re.VERBOSE | re.DOTALL,
)
_IDENTIFIER_PATTERN = re.compile(r"\$?([A-Za-z_][\w.]*+)(?![^\s+,;)\]}])", re.ASCII)
_UNQUOTED_VALUE_PATTERN = re.compile(
    r"""(?:\$\{[\w.]++\}|[^\s"'`,;&()\[\]{}<>])++(?P<call>[(\[{])?"""
)
_CONCAT_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)
_DOLLAR_FIELD_PATTERN = re.compile(r"\$\{([\w.]+)\}|\$(\w+)")
_BRACE_FIELD_PATTERN = re.compile(r"\{([\w.]+)\}")


class Literal(NamedTuple):
    """The span of a literal, from code point ``start`` to ``end``, excluding quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A target name and the parts of its value, each a literal or the index of an earlier assignment."""

    name: str
    parts: list[Literal | int]


def find_sensitive_literals(
    text: str, sensitivity: Callable[[str], float]
) -> Iterator[dict]:
    """Yield literals that flow into a name of positive sensitivity, with the most sensitive such name and its value.

    A forward pass folds constants and a backward pass propagates sensitivity. Each visits every assignment once, so
    the running time is linear regardless of the length of assignment chains.
    """
    assignments = parse_assignments(text)
    values: list[str | None] = []
    for _, parts in assignments:
        part_values = [
            values[part] if isinstance(part, int) else text[part.start : part.end]
            for part in parts
        ]
        foldable = (
            None not in part_values and sum(map(len, part_values)) <= _MAX_FOLDED_LENGTH
        )
        values.append("".join(part_values) if foldable else None)

    targets = [
        (sensitivity(name), index) for index, (name, _) in enumerate(assignments)
    ]
    for index in reversed(range(len(assignments))):
        score, target = targets[index]
        for part in assignments[index].parts if score else ():
            if isinstance(part, int):
                targets[part] = max(targets[part], targets[index])
            else:
                value = values[target] or text[part.start : part.end]
                yield {
                    **part._asdict(),
                    "name": assignments[target].name,
                    "sensitivity": score,
                    "value": value,
                }


def parse_assignments(text: str) -> list[Assignment]:
    """Return the constant assignments in source order. Assigning a non-constant, such as a call, unbinds the name."""
    assignments: list[Assignment] = []

    def lex(position: int, end: int, bindings: dict[str, int]) -> None:
        while target := _TARGET_PATTERN.search(text, position, end):
            name = target["name"] or target["macro"] or target["element"]
            parts, position = _parse_value(text, target.end(), end, bindings)
            previous_index = bindings.pop(name, None)
            if parts is None:
                continue
            is_append = target["operator"] == "+=" and previous_index is not None
            bindings[name] = len(assignments)
            assignments.append(
                Assignment(name, [previous_index, *parts] if is_append else parts)
            )
            for part in parts:
                # A quoted string, such as a connection string, can contain nested assignments.
                if not isinstance(part, int) and part.quoted:
                    lex(part.start, part.end, {})

    if _OPERATOR_PATTERN.search(text):
        lex(0, len(text), {})
    return assignments


def _parse_value(
    text: str, position: int, end: int, bindings: dict[str, int]
) -> tuple[list[Literal | int] | None, int]:
    """Return the parts of the value at ``position`` (None if not constant) and the position where lexing resumes."""
    parts: list[Literal | int] = []
    position = _VALUE_START_PATTERN.match(text, position, end).end()
    while True:
        if token := _STRING_PATTERN.match(text, position, end):
            field_pattern = (
                _BRACE_FIELD_PATTERN
                if "f" in token["prefix"].lower()
                else _DOLLAR_FIELD_PATTERN
            )
            parts += _split_interpolated_literal(
                text,
                Literal(*token.span(token.lastgroup), True),
                field_pattern,
                bindings,
            )
        elif (token := _IDENTIFIER_PATTERN.match(text, position, end)) and token[
            1
        ] in bindings:
            parts.append(bindings[token[1]])
        elif not parts and (
            token := _UNQUOTED_VALUE_PATTERN.match(text, position, end)
        ):
            literal = Literal(*token.span(), quoted=False)
            return (
                None
                if token["call"]
                else _split_interpolated_literal(
                    text, literal, _DOLLAR_FIELD_PATTERN, bindings
                )
            ), token.end()
        else:
            return None, position
        if not (concat_match := _CONCAT_PATTERN.match(text, token.end(), end)):
            return parts, token.end()
        position = concat_match.end()


def _split_interpolated_literal(
    text: str, literal: Literal, field_pattern: re.Pattern, bindings: dict[str, int]
) -> list[Literal | int]:
    """Split a literal at interpolation fields that reference known constants."""
    parts, start = [], literal.start
    for field in field_pattern.finditer(text, literal.start, literal.end):
        if (name := field[field.lastindex]) in bindings:
            parts += [literal._replace(start=start, end=field.start()), bindings[name]]
            start = field.end()
    parts.append(literal._replace(start=start))
    return [part for part in parts if isinstance(part, int) or part.start < part.end]
