"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URI schemes, and keywords
for accounts, identity numbers and streets. A small parser then scans outwards from each anchor to
find the match boundaries and validates the match.
"""

from collections import defaultdict
from collections.abc import Callable, Container
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringfence.llm.corpus import apply_text_udf, sanitize_text
from ringfence.llm.spans import SPANS_TYPE

# Schemes of URLs that may contain credentials, and schemes that precede a phone number.
LOGIN_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
PHONE_SCHEMES = ("tel:", "sms:", "fax:", "phone:")
# Keywords that precede a bank account number or a personal identity number.
ACCOUNT_KEYWORDS = ("account", "acct", "konto", "compte", "cuenta", "conta")
IDENTITY_KEYWORDS = ("ssn", "social security", "passport", "tax id", "cpf")
# Words allowed between a keyword and its number.
FILLER_WORDS = frozenset({"number", "no", "nr", "id", "is", "nummer", "numero"})
# Street types. Suffixes follow the house number and street name; prefixes precede both.
STREET_SUFFIXES = ("street", "avenue", "road", "lane", "drive", "boulevard")
STREET_PREFIXES = ("rua", "avenida", "calle", "travessa", "alameda")
NAME_PARTICLES = frozenset({"de", "da", "do", "das", "dos", "del", "la", "los", "las"})

_DIGITS = frozenset(digits)
_LETTERS = frozenset(ascii_letters)
_ALPHANUMERIC = _DIGITS | _LETTERS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_LOGIN_CHARS = _ALPHANUMERIC | set("._~%!$&*+=:-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_KEYWORD_SEPARATORS = frozenset(" \t:#.=-")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# A parser takes the text, the anchor's start and end, and `floor`, the end of its previous match.
# It returns (start, end, is_valid), or None if nothing matches at the anchor.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `personal_data`, the detected (kind, start, end) spans, ordered by kind and then start.

    Offsets are in code points, and the end is exclusive. Spans of the same kind never overlap, but
    spans of different kinds may. A match that fails validation is skipped entirely and is not
    searched for nested matches. Null or empty texts have no spans. Use `spans.redact` to remove
    the spans from a text.
    """
    automaton = _build_automaton()

    def find_spans(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
        return pa.array(
            [_scan(automaton, text, lower_text) for text, lower_text in pairs],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn(
        "personal_data", apply_text_udf(find_spans, SPANS_TYPE, sanitize_text())
    )


def _build_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (anchors, _) in PII_DETECTORS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (anchor, kinds))
    automaton.make_automaton()
    return automaton


def _scan(
    automaton: ahocorasick.Automaton, text: str, lower_text: str
) -> list[tuple[str, int, int]]:
    last_ends = dict.fromkeys(PII_DETECTORS, 0)
    spans_by_kind = defaultdict(list)
    for end_index, (anchor, kinds) in automaton.iter(lower_text):
        start = end_index + 1 - len(anchor)
        end = end_index + 1
        if _splits_a_word(text, start) or _splits_a_word(text, end):
            continue
        for kind in kinds:
            if start >= last_ends[kind] and (
                result := PII_DETECTORS[kind][1](text, start, end, last_ends[kind])
            ):
                span_start, last_ends[kind], is_valid = result
                if is_valid:
                    spans_by_kind[kind].append((kind, span_start, last_ends[kind]))
    return [span for kind in PII_DETECTORS for span in spans_by_kind.get(kind, ())]


def _splits_a_word(text: str, position: int) -> bool:
    return 0 < position < len(text) and text[position - 1 : position + 1].isalpha()


def _scan_right(text: str, position: int, allowed: Container[str]) -> int:
    while text[position : position + 1] in allowed:
        position += 1
    return position


def _scan_left(text: str, position: int, allowed: Container[str], floor: int) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _parse_groups(
    text: str,
    position: int,
    allowed: Container[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return groups of `allowed` characters delimited by single separators, and the end offset."""
    groups, end = [], position
    while (
        len(groups) != most
        and (group_end := _scan_right(text, position, allowed)) > position
    ):
        groups.append(text[position:group_end])
        end, position = group_end, group_end + 1
        if text[group_end:position] not in separators:
            break
    return groups, end


def _count_digits(text: str) -> int:
    return sum(character in _DIGITS for character in text)


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    labels, span_end = _parse_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        (span_start, span_end, True) if span_start < start and len(labels) > 1 else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, _DIGITS, floor)
    parts, span_end = _parse_groups(text, span_start, _DIGITS, ".", most=4)
    if len(parts) < 4:
        return None
    octets = [part.lstrip("0").zfill(3) for part in parts]
    return (
        span_start,
        span_end,
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    groups, span_end = _parse_groups(text, start, _DIGITS, " -")
    number = "".join(groups)
    return start, span_end, 16 <= len(number) <= 19 and _passes_luhn(number)


def _passes_luhn(number: str) -> bool:
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(number)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end = _scan_left(
        text, _scan_right(text, end, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, end
    )
    return (
        (start, span_end, 8 <= _count_digits(text[start:span_end]) <= 15)
        if span_end >= end + 2
        else None
    )


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_right(text, end, {" "})
    return _parse_phone(text, span_start, span_start, floor)


def _parse_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end = _scan_right(text, end, _LOGIN_CHARS)
    return end, span_end, span_end > end and text.startswith("@", span_end)


def _find_number_start(text: str, position: int) -> int:
    """Return the number's offset in text like "account no.: 123" or "passport number is X123"."""
    while True:
        position = _scan_right(text, position, _KEYWORD_SEPARATORS)
        word_end = _scan_right(text, position, _ALPHANUMERIC)
        if text[position:word_end].lower() not in FILLER_WORDS:
            return position
        position = word_end


def _parse_number_after_keyword(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    span_start = _find_number_start(text, end)
    prefix_end = _scan_right(text, span_start, _LETTERS)
    groups, span_end = _parse_groups(text, prefix_end, _DIGITS, " .-/")
    if not groups:
        return None
    sizes = [len(group) for group in groups]
    is_date = sizes in ([4, 2, 2], [2, 2, 4])
    at_word_boundary = text[span_end : span_end + 1] not in _LETTERS
    return (
        span_start,
        span_end,
        prefix_end - span_start <= 3
        and 6 <= sum(sizes) <= 20
        and at_word_boundary
        and not is_date,
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match the longest run of groups that passes the ISO 13616 check, excluding trailing words."""
    span_start = _find_number_start(text, end)
    groups, span_end = _parse_groups(text, span_start, _ALPHANUMERIC, " ", most=9)
    while groups:
        iban = "".join(groups)
        if (
            15 <= len(iban) <= 34
            and iban.isupper()
            and iban[:2].isalpha()
            and iban[2:4].isdigit()
        ):
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return span_start, span_end, True
        span_end -= len(groups.pop()) + 1
    return None


def _parse_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match a capitalised name of up to five words between a street type and a house number."""
    max_chars = 120
    is_prefix = text[start:end].lower() in STREET_PREFIXES
    context = (
        text[end : end + max_chars]
        if is_prefix
        else text[max(floor, start - max_chars) : start]
    )
    adjacent_text, *words = context.replace("\n", " ").split(" ")[
        :: 1 if is_prefix else -1
    ]
    if adjacent_text or not text[start].isupper():
        return None
    length, has_name = 0, False
    for word in words[:6]:
        number = word.rstrip(".,;:!?)") if is_prefix else word.lstrip("(")
        if has_name and _is_house_number(number):
            length += len(number) + 1
            return (
                (start, end + length, True)
                if is_prefix
                else (start - length, end, True)
            )
        if word[:1].isupper() or word[:1] in _DIGITS:
            has_name = has_name or not word.isdigit()
        elif word not in NAME_PARTICLES:
            return None
        length += len(word) + 1
    return None


def _is_house_number(word: str) -> bool:
    num_digits = _scan_right(word, 0, _DIGITS)
    return 1 <= num_digits <= 5 and (
        len(word) == num_digits or word[num_digits:] in _LETTERS
    )


# Maps each PII kind to its lowercase anchors and its parser.
PII_DETECTORS: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(f"{digit}." for digit in digits), _parse_ip),
    "card": (tuple(digits), _parse_card),
    "phone": (tuple(f"+{digit}" for digit in digits), _parse_phone),
    "masked_email": (("[at]", "(at)", " [at] ", " (at) "), _parse_email),
    "local_phone": (PHONE_SCHEMES, _parse_local_phone),
    "login": (LOGIN_SCHEMES, _parse_login),
    "iban": (("iban",), _parse_iban),
    "account": (ACCOUNT_KEYWORDS, _parse_number_after_keyword),
    "identity": (IDENTITY_KEYWORDS, _parse_number_after_keyword),
    "address": (STREET_SUFFIXES + STREET_PREFIXES, _parse_address),
}
