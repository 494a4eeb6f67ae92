"""Detect secrets using regex patterns and a compression-based novelty score for strings in sensitive contexts.

Placeholders and variable names repeat the surrounding code or common identifiers, so they add few bytes when
compressed with that context. A real secret adds about as many bytes as a random permutation of its characters.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count_distinct,
    desc,
    explode_outer,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.llm.text import null_to_empty

# Matches of these patterns are reported regardless of their novelty score.
HIGH_CONFIDENCE_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
}
_MIN_ASSIGNED_LENGTH = 12
_KEYWORD_PATTERN = r"(?i:auth|bearer|credential|key|passphrase|passw(?:or)?d|pwd|salt|secret|session|signature|token)"
_VALUE_CHARS = r"[A-Za-z0-9+/_.=~!#$%^&*@-]"
# Token prefixes used by well-known services and by JSON Web Tokens.
_VENDOR_PREFIXES = (
    r"gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abp]-|AIza|npm_|eyJ"
)
# Each context pattern captures the candidate secret in group 1. Names and values have no maximum length.
_NAME_PATTERN = rf"{_KEYWORD_PATTERN}[\w-]*"
_ASSIGNMENT_PATTERN = (
    rf"""["']?\x20*(?::=|=>|[:=])\x20*["'`]?(?:Basic )?({_VALUE_CHARS}{{10,}})"""
)
_SENSITIVE_CONTEXT_PATTERNS = {
    "named": _NAME_PATTERN + _ASSIGNMENT_PATTERN,
    "told": rf"""{_KEYWORD_PATTERN}\x20+(?:is\x20+)?["'`]?([A-Za-z_.-]*[0-9]{_VALUE_CHARS}*[A-Za-z0-9=])""",
    "url_password": r"://[^\s/:@]*:([^\s/@]{8,})@",
    "vendor": rf"\b(?:{_VENDOR_PREFIXES})([\w.-]{{15,}}\w)",
    "private_key": r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{30,}[A-Za-z0-9+/=])",
}
# Make the value optional so that Python's regex engine does not rescan a name from every keyword it contains.
_CONTEXT_SCAN_PATTERNS = {
    **_SENSITIVE_CONTEXT_PATTERNS,
    "named": f"{_NAME_PATTERN}(?:{_ASSIGNMENT_PATTERN})?",
}
# Words and phrases commonly found in placeholders and config keys.
_COMMON_IDENTIFIERS = """
    abcdefghijklmnopqrstuvwxyz 01234567890 access_key access_token account admin api_key application auth_token
    authorization change_me changeme client_id client_secret config connection credentials current_user database default
    development dummy encryption_key environment example example.com generate get_password header insert_here localhost
    my_password my_secret not_set options os.environ.get os.getenv params password123 placeholder private_key
    process.env production public_key qwerty redacted refresh_token replace_with request required response sample
    secret_key self. service session settings something string super_secret test_value this. undefined username
    your_api_key_here your_password_here your_secret_goes_here your_token_here""".split()
_COMPOUND_IDENTIFIER = r"\b[A-Za-z]{2}(?:[a-z]*+(?:[A-Z][a-z]{2,20}+){1,6}+|[A-Za-z]*+(?:_[A-Za-z]{2,20}+){1,6}+)\b"
_CONTEXT_CHARS = 400
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_certain": pa.bool_(),
        "novelty": pa.float64(),
    }
)


def find_frequent_identifiers(
    docs: DataFrame,
    n: int = 2000,
    min_doc_freq: int = 3,
    text: str = "text",
    max_length: int = 64,
) -> list[str]:
    """Return the top ``n`` snake_case or camelCase identifiers by document frequency, as a `scan_secrets` dictionary.

    Duplicate texts count once and identifiers cannot contain digits, which keeps leaked secrets out of the dictionary.
    ``n`` and ``max_length`` limit the data sent to each task. Identifiers excluded by these limits count as novel, so
    a smaller dictionary produces more findings.
    """
    identifiers = array_distinct(regexp_extract_all(text, lit(_COMPOUND_IDENTIFIER), 0))
    occurrences_df = docs.select(
        xxhash64(text).alias("text"), explode_outer(identifiers).alias("name")
    )
    filtered_df = occurrences_df.where(length("name") <= max_length)
    doc_freq_df = (
        filtered_df.groupBy("name")
        .agg(count_distinct("text").alias("n_texts"))
        .where(col("n_texts") >= min_doc_freq)
    )
    return [
        row.name
        for row in doc_freq_df.orderBy(desc("n_texts"), "name").limit(n).collect()
    ]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    min_novelty: float = 0.8,
    min_bytes: int = 9,
    measure_certain: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected secrets: an array of (kind, start, end, is_certain, novelty).

    Offsets are in code points, and spans are sorted by start and then by kind. The result can be passed to
    `spans.redact`.

    Matches of `HIGH_CONFIDENCE_PATTERNS` are always reported, except for assigned values shorter than 12 characters.
    A string in another sensitive context is reported if no existing span covers it, it adds at least ``min_bytes``
    when compressed, and its `NoveltyScorer` score is at least ``min_novelty``. ``identifiers`` extends the compression
    dictionary. The novelty of a high-confidence span is informational, and is null unless ``measure_certain`` is set.

    Null and empty texts have no spans, duplicate rows get identical spans, and empty input produces empty output.
    """
    prefilter_pattern = "|".join(
        [*HIGH_CONFIDENCE_PATTERNS.values(), *_SENSITIVE_CONTEXT_PATTERNS.values()]
    )

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def find_secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(identifiers)
        for texts in batches:
            spans = [[]] * len(texts)
            for row_index in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter_pattern)
            ).to_pylist():
                spans[row_index] = _scan_text(
                    texts[row_index].as_py(),
                    scorer,
                    min_novelty,
                    min_bytes,
                    measure_certain,
                )
            yield pa.array(spans, pa.list_(_SPAN_TYPE))

    return docs.withColumn(
        "spans", find_secret_spans(make_valid_utf8(null_to_empty(text)))
    )


class NoveltyScorer:
    """Scores novelty using a Zstandard compressor with a dictionary of identifiers in common case styles."""

    def __init__(self, identifiers: Sequence[str] = ()):
        common = " ".join(_COMMON_IDENTIFIERS)
        variants = [
            *reversed(identifiers),
            common.upper(),
            common.title().replace("_", ""),
            common.replace("_", "-"),
        ]
        content = " ".join([*variants, common]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=15)
        self._compressor = zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        )

    def measure(self, text: str, start: int, end: int) -> tuple[int, float]:
        """Return the bytes a span adds to its compressed context, and the ratio to the bytes it adds when shuffled.

        Other occurrences of the value are removed from the context so that repetition does not lower a secret's score.
        """
        value = text[start:end]
        context = f"{text[end : end + _CONTEXT_CHARS]}\n{text[max(start - _CONTEXT_CHARS, 0) : start]}".replace(
            value, ""
        )
        shuffled = "".join(Random(0).sample(value, len(value)))
        base_size, actual_size, shuffled_size = (
            len(self._compressor.compress((context + x).encode()))
            for x in ("", value, shuffled)
        )
        return actual_size - base_size, (actual_size - base_size) / max(
            shuffled_size - base_size, 1
        )


def _scan_text(
    text: str,
    scorer: NoveltyScorer,
    min_novelty: float,
    min_bytes: int,
    measure_certain: bool,
) -> list[tuple]:
    spans = [
        (
            kind,
            *match.span(),
            True,
            scorer.measure(text, *match.span(1))[1] if measure_certain else None,
        )
        for kind, pattern in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    for kind, pattern in _CONTEXT_SCAN_PATTERNS.items():
        spans.sort(key=lambda span: span[1])
        starts = [span[1] for span in spans]
        max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if match[1] and end > max_ends[bisect_right(starts, start)]:
                n_bytes, novelty = scorer.measure(text, start, end)
                if n_bytes >= min_bytes and novelty >= min_novelty:
                    spans.append((kind, start, end, False, novelty))
    return sorted(spans, key=lambda span: span[1])
