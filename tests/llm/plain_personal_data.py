"""Weak supervision written out span by span, to compare the built-in functions and the counted patterns with."""

from typing import NamedTuple

import numpy as np
import regex

from gleanery.llm.personal_kinds import PII_KINDS, PiiKind
from gleanery.llm.weak_labels import estimate_reliabilities, fit_logistic

DISTRACTORS = "article build chapter figure invoice isbn model order page product serial sku ticket version".split()


class Candidate(NamedTuple):
    text_no: int
    start: int
    rank: int
    end: int
    is_certain: bool
    features: list[int]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in regex.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + place % 2), 10))
            for place, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def reference_personal_data(texts: list[str]) -> list[list[tuple]]:
    """For each text its (kind, start, end, is_certain, probability), by a model of just these texts."""
    accepted = []
    for rank, kind in enumerate(PII_KINDS):
        proposals = [
            each
            for text_no, text in enumerate(texts)
            for each in _find_candidates(text_no, text, rank, kind)
        ]
        features = np.array([each.features for each in proposals])
        once = np.ones(len(proposals))
        truth, _ = estimate_reliabilities(
            features[:, :4], once, np.array([each.is_certain for each in proposals])
        )
        chances = 1 / (1 + np.exp(-features @ fit_logistic(features, truth, once)))
        accepted += [
            (each, chance)
            for each, chance in zip(proposals, chances)
            if each.is_certain or (chance > 0.5 and 1 in each.features[:4])
        ]
    spans = [[] for _ in texts]
    for each, chance in sorted(accepted):
        if each.is_certain or all(
            each.end > earlier[2] for earlier in spans[each.text_no]
        ):
            spans[each.text_no].append(
                (
                    PII_KINDS[each.rank].name,
                    each.start,
                    each.end,
                    each.is_certain,
                    chance,
                )
            )
    return spans


def _find_candidates(
    text_no: int, text: str, rank: int, kind: PiiKind
) -> list[Candidate]:
    places = [
        (0, 0),
        *(match.span() for match in regex.finditer(kind.pattern, text)),
        (len(text), len(text)),
    ]
    proposals = []
    for (_, low), (start, end), (high, _) in zip(places, places[1:], places[2:]):
        before, value, after = text[low:start][-32:], text[start:end], text[end:high]
        words, form = regex.findall(r"\p{L}+", before.lower()), _vote_on_format(
            kind.name, value
        )
        is_cued = any(
            regex.fullmatch(cue, word) for cue in kind.cues.split() for word in words
        )
        votes = [
            form,
            (
                -1
                if regex.search(kind.impersonal, value)
                else bool(regex.search(kind.listed, value))
            ),
            is_cued - any(word in DISTRACTORS for word in words),
            -any(
                neighbour.isalnum() or neighbour == "_"
                for neighbour in before[-1:] + after[:1]
            ),
        ]
        shape = [
            True,
            len(value) >= 10,
            len(value) >= 24,
            any(mark in value for mark in " .-"),
        ]
        setting = [before.rstrip().endswith((":", "=")), before[-1:] in ("", "\n")]
        features = list(map(int, votes + shape + setting))
        proposals.append(
            Candidate(text_no, start, rank, end, kind.certain and form == 1, features)
        )
    return proposals


def _vote_on_format(kind: str, value: str) -> int:
    needed = {
        "birth_date": "(19|20)[0-9][0-9]",
        "address": r"\b[1-9]",
        "person": r"\p{L}{3}",
    }
    if kind in needed:
        return 0 if regex.search(needed[kind], value) else -1
    compact = value.replace(" ", "")
    is_valid = {
        "ip": lambda: max(map(int, value.split("."))) <= 255,
        "card": lambda: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        "phone": lambda: 10 <= len(extract_digits(value)) <= 15,
        "local_phone": lambda: regex.fullmatch(
            r"\(?\d{3}\)?[ -]?\d{3}-\d{4}|0[1-9]([ -]?\d){8,9}", value
        ),
        "iban": lambda: int(
            "".join(str(int(sign, 36)) for sign in compact[4:] + compact[:4])
        )
        % 97
        == 1,
        "national_id": lambda: not (
            value.startswith(("000", "666", "9")) or "-00-" in value or "-0000" in value
        ),
    }
    return 1 if kind not in is_valid or is_valid[kind]() else -1
