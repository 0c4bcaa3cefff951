"""PII detection: regexes find candidate spans, validators check them, and context words adjust their scores."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from citydesk.llm.batches import make_text_udf

MIN_SCORE = 0.5

_CONTEXT_BEFORE = 48
_CONTEXT_AFTER = 24
_CONTEXT_WEIGHT = 0.35
_WORD = regex.compile(r"\p{L}+")

# Context words raise the score for a PII kind. Negative context words suggest a non-PII number and lower it.
_EMAIL_CONTEXT_WORDS = frozenset("address contact email mail mailto write".split())
_IP_CONTEXT_WORDS = frozenset("address client host ip ipv login remote server".split())
_CARD_CONTEXT_WORDS = frozenset(
    "amex card carte cartão credit cvv debit expires kreditkarte mastercard tarjeta visa".split()
)
_PHONE_CONTEXT_WORDS = frozenset(
    "call cell fax mobile phone tel telefon telefone telephone teléfono téléphone".split()
)
_BANK_CONTEXT_WORDS = frozenset(
    "account bank banque compte cuenta iban konto transfer".split()
)
_SSN_CONTEXT_WORDS = frozenset("security social ssn taxpayer".split())
_CPF_CONTEXT_WORDS = frozenset("contribuinte cpf documento".split())
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release section serial sku tracking version".split()
)


class Span(NamedTuple):
    """A PII match with code point offsets (end exclusive). ``base`` spans are reported regardless of score."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    """Validate the Luhn check digit of a payment card number (ISO/IEC 7812)."""
    digits = _digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Validate the length and check digits of an IBAN (ISO 13616)."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def passes_mod_11(value: str) -> bool:
    """Validate the two check digits of a Brazilian taxpayer number (CPF)."""
    digits = _digits(value)
    expected = [
        sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n])) * 10 % 11 % 10
        for n in (9, 10)
    ]
    return len(set(digits)) > 1 and expected == digits[9:]


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    return 16 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 8 <= len(_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one PII kind. Matches that fail ``confirm`` are discarded without retrying substrings."""

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    base: bool = False

    @cached_property
    def _compiled(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    def find(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in self._compiled.finditer(text):
            if self.confirm(match[0]):
                start, end = match.span()
                context_text = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
                words = set(_WORD.findall(context_text.lower()))
                context_sign = bool(words & self.context) - bool(
                    words & _NEGATIVE_CONTEXT_WORDS
                )
                score = round(
                    min(max(self.score + context_sign * _CONTEXT_WEIGHT, 0), 1), 2
                )
                yield Span(self.kind, start, end, score, self.base)


def _with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it does not match inside a longer word or number."""
    return rf"(?<![\w+]|[0-9][.:-])(?:{pattern})(?!\w|[.:-][0-9])"


# Country codes by IBAN length (ISO 13616 registry).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Match each country's exact IBAN length so that a trailing currency or bank code is not included in the match.
_IBAN_FORMS = [
    *(
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
]
_IBAN = f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_FORMS)})"
_PHONE_WITH_AREA = r"(?:\([0-9]{2,3}\) ?|[0-9]{3}[.-])[0-9]{3,5}[ .-][0-9]{4}"
_NATIONAL_PHONE = r"0[0-9]{1,4}(?:[ /-]?[0-9]){6,11}|[0-9]{3} ?[0-9]{3} ?[0-9]{4}"

# (*SKIP) does not change what matches. It avoids retrying a failed run of letters or digits at every offset.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        _EMAIL_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "ip", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ipv4, 0.6, _IP_CONTEXT_WORDS, True
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_CONTEXT_WORDS, True
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_CONTEXT_WORDS, True
    ),
    Recognizer(
        "iban", _with_word_boundaries(_IBAN), passes_mod_97, 0.9, _BANK_CONTEXT_WORDS
    ),
    Recognizer(
        "cpf",
        _with_word_boundaries(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
        passes_mod_11,
        0.8,
        _CPF_CONTEXT_WORDS,
    ),
    Recognizer(
        "cpf",
        _with_word_boundaries(r"[0-9]{11}"),
        passes_mod_11,
        0.3,
        _CPF_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_ssn,
        0.5,
        _SSN_CONTEXT_WORDS,
    ),
    Recognizer(
        "ip",
        _with_word_boundaries(r"(?<!:)[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}"),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _with_word_boundaries(r"[2-6][0-9]{3}(?:[ .-]?[0-9]{4}){3}"),
        passes_luhn,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _with_word_boundaries(r"3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}"),
        passes_luhn,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _with_word_boundaries(r"[0-9]{13,15}"),
        passes_luhn,
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _with_word_boundaries(_PHONE_WITH_AREA),
        _is_phone,
        0.5,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _with_word_boundaries(_NATIONAL_PHONE),
        _is_phone,
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in recognizer order) and then by start offset.

    A non-base span must reach ``min_score`` and must not be fully covered by spans from earlier recognizers.
    """
    spans, covered = [], np.zeros(len(text), bool)
    for recognizer in recognizers:
        for span in recognizer.find(text):
            if (
                span.base
                or span.score >= min_score
                and not covered[span.start : span.end].all()
            ):
                spans.append(span)
                covered[span.start : span.end] = True
    kinds = [recognizer.kind for recognizer in recognizers]
    return sorted(
        spans, key=lambda span: (kinds.index(span.kind), span.start, span.end)
    )


def _find_batch_spans(texts: pa.Array, min_score: float) -> list[list[Span]]:
    # Prefilter: every pattern needs a digit, an at sign or a colon inside a word, and most prose has none.
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]|:[A-Fa-f:]").to_pylist()
    return [
        find_spans(text.as_py(), RECOGNIZERS, min_score) if hit else []
        for text, hit in zip(texts, candidate_mask)
    ]


def with_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``pii`` array column with the spans from :func:`find_spans` (empty if none). Requires no shuffle."""

    def detect_pii(texts: pa.Array) -> list[list[Span]]:
        return _find_batch_spans(texts, min_score)

    return_type = "array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
    return docs.withColumn("pii", make_text_udf(detect_pii, return_type)("text"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def redact(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with a placeholder for its kind, such as ``<EMAIL>``. Overlapping spans are merged."""

    def redact_batch(texts: pa.Array) -> list[str]:
        return list(
            map(_mask_spans, texts.to_pylist(), _find_batch_spans(texts, min_score))
        )

    return docs.withColumn("text", make_text_udf(redact_batch, "string")("text"))
