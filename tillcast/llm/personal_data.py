"""Anchor-based detection and redaction of personal data (PII).

A single Aho-Corasick pass finds every anchor in a text: at signs, plus signs, digits, URI schemes
and keywords such as "IBAN". A small parser for each PII kind then expands the anchor to the full
match and validates it. Text without an anchor is never parsed.

A card or phone number may be adjacent to other digits, such as an expiry date, which makes the
whole match fail validation. Stricter parsers search within such matches and report separate kinds.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillcast.llm.batches import iter_text_slices
from tillcast.llm.frames import sanitize_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Parsers receive ASCII-lowercased text and apply these patterns only around anchors.
_LOCAL_PART_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FORMATTED_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])(?:(?:[0-9]{4}\1){2}[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))"
    r"(?![0-9])"
)
# The shortest match of 10 to 15 digits that ends at the end of a word.
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}?(?=[.)]? )")
_OBFUSCATED_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_OBFUSCATED_DOMAIN = re.compile(rf" ?(?:[a-z0-9-]++{_OBFUSCATED_DOT})+[a-z]{{2,}}+")
_HEX_GROUPS = re.compile(r"(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}+(?!\w|:\w)")
_URL_BODY = re.compile(r"""[^\s<>"']*""")
_PERSONAL_URL = re.compile(
    r"^[^/?#@]+@|/[~@]\w|/(?:users?|profiles?|people)/\w|[?&](?:e?mail|user(?:name)?|token)=[^&#]"
)
_IBAN = re.compile(r"[ :#=]{1,4}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_ACCOUNT_NUMBER = re.compile(
    r"(?: (?:number|no|id))?[ :#=.]{1,4}([a-z]{0,3}[0-9](?:-?[0-9])++)\b"
)
_ASSIGNMENT = re.compile(r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]++)""")


class Span(NamedTuple):
    """A PII match with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed. Scanning for its kind resumes at ``end``, even if invalid."""

    start: int
    end: int
    is_valid: bool


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(code: str) -> bool:
    digits = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return len(code) >= 15 and int(digits) % 97 == 1


def _find_local_part_start(text: str, end: int, floor: int) -> int:
    start = end
    while start > floor and text[start - 1] in _LOCAL_PART_CHARACTERS:
        start -= 1
    return start


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    local_start = _find_local_part_start(text, start, floor)
    domain = _DOMAIN.match(text, end)
    return (
        _ParseResult(local_start, domain.end(), True)
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _find_local_part_start(text, local_end, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        _ParseResult(local_start, domain.end(), True)
        if domain and local_start < local_end
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    in_range = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return _ParseResult(start, match.end(), len(octets) == 4 and in_range)


def _parse_card(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return _ParseResult(
        start, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    match = _PHONE.match(text, start)
    return match and _ParseResult(
        start, match.end(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_embedded_card(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _FORMATTED_CARD.match(text, start)
    return (
        _ParseResult(start, match.end(), True)
        if match and _passes_luhn(_extract_digits(match[0]))
        else None
    )


def _parse_embedded_phone(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _LEADING_PHONE.match(text, start)
    return match and _ParseResult(start, match.end(), True)


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    # The anchor is the first colon, which follows one to four hex digits.
    for address_start in range(max(floor, start - 4), start):
        if match := _HEX_GROUPS.match(text, address_start):
            try:
                address = ipaddress.IPv6Address(match[0])
            except ValueError:
                return None
            return _ParseResult(address_start, match.end(), not address.is_reserved)
    return None


def _parse_url(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    if text[start - 1 : start].isalnum():
        return None
    body = _URL_BODY.match(text, end)[0].rstrip(".,;:!?)]}")
    if text[start:end].endswith("//"):
        is_personal = bool(_PERSONAL_URL.search(body))
    else:
        is_personal = "@" in body[1:] or len(_extract_digits(body)) >= 6
    return _ParseResult(start, end + len(body), is_personal)


def _parse_account(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    if text[start - 1 : start].isalnum():
        return None
    if match := _IBAN.match(text, end):
        # IBANs may contain spaces, so the match can include trailing words. Drop them one by one.
        groups = match[1].split(" ")
        while groups and not _is_iban("".join(groups)):
            groups.pop()
        if groups:
            return _ParseResult(
                match.start(1), match.start(1) + len(" ".join(groups)), True
            )
    match = text[start:end] != "iban" and _ACCOUNT_NUMBER.match(text, end)
    return (
        _ParseResult(*match.span(1), 6 <= len(_extract_digits(match[1])) <= 20)
        if match
        else None
    )


def _parse_secret(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    match = _ASSIGNMENT.match(text, end)
    if not match:
        return None
    value = match[1].rstrip(".")
    is_likely_secret = len(value) >= 8 and not value.isalpha()
    return _ParseResult(match.start(1), match.start(1) + len(value), is_likely_secret)


class _Detector(NamedTuple):
    anchors: Sequence[str]
    # Takes the text, the anchor's start and end, and the end of this kind's previous match.
    parse: Callable[[str, int, int, int], _ParseResult | None]
    # Suppress matches contained in an already reported span of the named kind.
    unless_within: str | None = None


# Spans with the same start offset are sorted in this order.
_DETECTORS = {
    "email": _Detector(["@"], _parse_email),
    "ip": _Detector(string.digits, _parse_ipv4),
    "card": _Detector(string.digits, _parse_card),
    "phone": _Detector(["+"], _parse_phone),
    "address": _Detector(
        [
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "mailto:",
            "sip:",
            "tel:",
            "xmpp:",
        ],
        _parse_url,
    ),
    "account": _Detector(
        ["account", "acct", "iban", "passport", "social security", "ssn"],
        _parse_account,
    ),
    "secret": _Detector(
        ["api_key", "apikey", "passwd", "password", "secret", "token"], _parse_secret
    ),
    "spelled_email": _Detector(["[at]", "(at)", "{at}"], _parse_obfuscated_email),
    "ipv6": _Detector([":"], _parse_ipv6),
    # The leading digits of travel and bank cards.
    "joined_card": _Detector("3456", _parse_embedded_card, unless_within="card"),
    "joined_phone": _Detector(["+"], _parse_embedded_phone, unless_within="phone"),
}
PII_KINDS = tuple(_DETECTORS)


def _build_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, detector in _DETECTORS.items():
        for anchor in detector.anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def _expand_anchors(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    spans = []
    consumed_ends = dict.fromkeys(PII_KINDS, 0)
    reported_ends = {}
    for last_index, (length, kinds) in automaton.iter(text):
        start = last_index + 1 - length
        for kind in kinds:
            if start < consumed_ends[kind]:
                continue
            if parsed := _DETECTORS[kind].parse(
                text, start, last_index + 1, consumed_ends[kind]
            ):
                consumed_ends[kind] = parsed.end
                if parsed.is_valid and parsed.end > reported_ends.get(
                    _DETECTORS[kind].unless_within, 0
                ):
                    reported_ends[kind] = parsed.end
                    spans.append(Span(kind, parsed.start, parsed.end))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def detect_spans(texts: pa.Array) -> Iterator[list[Span]]:
    """Yield the PII spans in each text, sorted by start offset and then by kind."""
    automaton = _build_automaton()
    for row_slice in iter_text_slices(texts):
        for text in pc.ascii_lower(texts[row_slice]).to_pylist():
            yield _expand_anchors(text, automaton)


def _detect_batch(texts: pa.Array) -> pa.Array:
    return pa.array(list(detect_spans(texts)), _ARROW_SPANS)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_batch(texts: pa.Array) -> pa.Array:
    texts_with_spans = zip(texts, detect_spans(texts), strict=True)
    return pa.array(
        [_mask_spans(text.as_py(), spans) for text, spans in texts_with_spans],
        texts.type,
    )


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``spans`` column with each PII match's kind, start and exclusive end, in code points.

    The kinds are ``email``; ``ip`` (IPv4); ``card`` (14 to 19 digits that pass the Luhn check);
    ``phone`` (a plus sign and 10 to 15 digits); ``address`` (a URI that identifies a person or
    contains credentials); ``account`` (a valid IBAN or a number after a keyword); and ``secret``
    (a value assigned to a password or token). Within a kind, matches are leftmost and never
    overlap, and a match that fails validation is discarded entirely. Spans of different kinds may
    overlap.

    Four additional kinds cover cases that these miss: ``spelled_email`` (obfuscated with "[at]");
    ``ipv6``; and ``joined_card`` and ``joined_phone`` (valid numbers inside a discarded match).

    Null or empty text has no spans. Rows are processed independently, so duplicate rows get
    identical spans.
    """
    return docs.withColumn(
        "spans", arrow_udf(_detect_batch, SPANS_TYPE)(sanitize_text(text_col))
    )


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder, named after the first. Null text becomes empty.
    """
    return docs.withColumn(
        text_col, arrow_udf(_redact_batch, "string")(sanitize_text(text_col))
    )
