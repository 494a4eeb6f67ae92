"""PII kind definitions: the regex that finds candidate spans of each kind, and the rules that the labelers apply.

Patterns use possessive quantifiers and match only from the start of a run, so long runs of letters or digits are
scanned in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

NEVER_MATCH = "(?!)"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidate spans in texts that match ``needs``, a cheap prefilter that kinds may share.

    ``is_valid`` validates a value's format and may return null to abstain. ``listed`` and ``impersonal`` are the
    positive and negative gazetteer patterns, and ``cues`` are context words that typically precede a value. If
    ``certain`` is set, every valid span is reported regardless of the votes.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    cues: str
    needs: str = "[0-9]"
    listed: str = NEVER_MATCH
    impersonal: str = NEVER_MATCH
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, "[.]"),
        lambda octet: octet.rlike(r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, idx: Column) -> Column:
        return (
            when(idx % 2 == 0, digit)
            .otherwise(translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_extract_digits(value)).between(14, 19) & passes_luhn


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    char_values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            char_values,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _reject_if_matches(pattern: str) -> Callable[[Column], Column]:
    """Build a reject-only validator: false if the value does not match ``pattern``, otherwise null (abstain)."""
    return lambda value: when(~value.rlike(pattern), False)


def any_word_pattern(words: str) -> str:
    """Build a case-insensitive regex that matches any of the whitespace-separated ``words`` as a whole word."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles
    Christian Christopher Claire Claudia Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Isabelle
    James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Julie Jürgen Karen Klaus Laura Linda Lisa Louis
    Lucía Luis Lukas Manuel Maria María Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas
    Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sandra Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang"""
# Words indicating that a capitalised phrase is not a person's name.
_NON_PERSON_WORDS = """
    Airport Avenue Bank Church City College Commons Company Foundation Hospital Hotel Institute License Museum New Park
    Public Reserved Road School Software States Street The University Version"""
_MAIL_PROVIDERS = any_word_pattern(
    "aol bluewin gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo"
)
_ROLE_MAILBOXES = "^" + any_word_pattern(
    "abuse admin contact help info no-?reply office postmaster sales support webmaster"
)
_MAIL_CUES = "contact correo courriel e-?mail kontakt mail mailto reach write"
_PHONE_CUES = "appelez call cell fax handy llame mobile móvil phone tel tél telefon teléfono telephone téléphone"
_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        _MAIL_CUES,
        needs="@",
        listed=_MAIL_PROVIDERS,
        impersonal=_ROLE_MAILBOXES,
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        "address adresse client host ip login server",
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        _is_card_number,
        "amex card carte karte kreditkarte mastercard tarjeta visa",
        # Prefixes of the major card networks, and lengths that are invalid for any card.
        listed="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        impersonal="^(?:.{0,12}|.{25,})$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _PHONE_CUES,
        # Country codes of North America and western Europe.
        listed=r"^\+(?:1|3[1-49]|4[13-9])",
        certain=True,
    ),
    PiiKind(
        "masked_email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        isnotnull,
        _MAIL_CUES,
        needs=r"[\[(][aA][tT]",
        listed=_MAIL_PROVIDERS,
        impersonal=_ROLE_MAILBOXES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])[0-9]{2,4}+(?:[ -][0-9]{2,4}+){1,3}+",
        lambda value: value.rlike(
            r"^(?:\(?[0-9]{3}\)?[ -]?[0-9]{3}-[0-9]{4}|0[1-9](?:[ -]?[0-9]){8,9})$"
        ),
        _PHONE_CUES,
        impersonal=r"^\(?0?8(?:00|77|88)",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        "account bank compte cuenta iban konto transfer",
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LI|LU|NL|NO|PL|PT|SE)",
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|756\.[0-9]{4}\.[0-9]{4}\.[0-9]{2})(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        "ahv avs insurance security social ssn",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        _reject_if_matches("(?:19|20)[0-9]{2}"),
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    ),
    PiiKind(
        "address",
        rf"\b(?:[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,3}}"
        rf"|(?:(?:Rue|Calle) (?:de |du |la ){{0,2}})?{_NAME_PATTERN} [0-9]{{1,4}}[a-z]?)\b",
        _reject_if_matches(r"\b[1-9][0-9]*"),
        "address adresse deliver dirección habite lives living resides ship vive wohnhaft wohnt",
        listed=r"\b(?:Avenue|Boulevard|Calle|Drive|Lane|Road|Rue|Street)\b|(?:gasse|platz|strasse|straße|weg) ",
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+(?: {_NAME_PATTERN}){{1,3}}+(?!\p{{L}})",
        _reject_if_matches(r"\p{L}{3}"),
        "author dear dr frau herr madame monsieur mr mrs ms name named prof regards señor señora signed sincerely",
        needs="",
        listed=any_word_pattern(_GIVEN_NAMES) + " ",
        impersonal=any_word_pattern(_NON_PERSON_WORDS),
    ),
)
