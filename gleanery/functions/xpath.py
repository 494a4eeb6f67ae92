"""XPath 1.0 selection on the documents that `gleanery.functions.markup.well_formed` returns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split, xpath, xpath_string

# This character is illegal in XML, so it can safely delimit the values returned by one XPath call.
_SEPARATOR = chr(0xFFFF)
# Java rejects XPath expressions with more parenthesized groups or operators than this.
_MAX_GROUPS, _MAX_OPERATORS = 10, 100

_LITERAL = r""""[^"]*"|'[^']*'"""
_OPERATOR_PATTERN = re.compile(
    r"//?|::|\.\.|\w\(|[\[=|+<>!$@*]|\s(?:-|and|or|div|mod)\s"
)
_GROUP_PATTERN = re.compile(r"(?<!\w)\(")
_TEXT_PREDICATE = (
    rf"(?:@?[\w-]+|text\(\))=(?:{_LITERAL})|starts-with\(@?[\w-]+,(?:{_LITERAL})\)"
)
_NON_POSITIONAL_STEP = re.compile(
    rf"({_LITERAL})|//(?=(?:text\(\)|[\w-]+)(?:\[(?:{_TEXT_PREDICATE})\])?(?:/|$))"
)


def extract_nodes(document: Column, path: str) -> Column:
    """Return the text or attribute nodes matching a path in document order, or an empty array if none match."""
    return xpath(document, lit(_use_descendant_axis(path)))


def extract_nodes_by_position(
    document: Column, selectors: Iterable[tuple[str, int]]
) -> Column:
    """Return an array with the node text for each (path, 1-based position), using an empty string for missing nodes.

    Spark reparses the document on every XPath call, so selectors are batched into as few calls as Java allows.
    """
    batches: list[list[str]] = []
    for path, position in selectors:
        term = f"({_use_descendant_axis(path)})[{position}]"
        if batches and _is_within_limits(_concat_terms([*batches[-1], term])):
            batches[-1].append(term)
        else:
            batches.append([term])
    return concat(
        *(
            split(xpath_string(document, lit(_concat_terms(terms))), _SEPARATOR)
            for terms in batches
        )
    )


def _use_descendant_axis(path: str) -> str:
    """Replace ``//`` with the descendant axis in non-positional steps; Java evaluates it almost twice as fast."""
    return _NON_POSITIONAL_STEP.sub(lambda match: match[1] or "/descendant::", path)


def _concat_terms(terms: list[str]) -> str:
    return (
        terms[0]
        if len(terms) == 1
        else "concat(" + f',"{_SEPARATOR}",'.join(terms) + ")"
    )


def _is_within_limits(expression: str) -> bool:
    code = re.sub(_LITERAL, "", expression)
    return (
        len(_GROUP_PATTERN.findall(code)) <= _MAX_GROUPS
        and len(_OPERATOR_PATTERN.findall(code)) <= _MAX_OPERATORS
    )
