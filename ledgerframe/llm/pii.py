"""Detect and redact personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, digits, URL schemes and keywords such
as "IBAN". At each anchor a small deterministic parser expands to the match boundaries and validates
the match. A parser never rescans consumed input, so runtime is linear in the text length.

======== ==========================================================================================
email    ASCII local part, ``@``, and a domain of at least two labels
ip       four dot-separated octets, each at most 255
card     14 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check
phone    ``+`` and 10 to 15 digits, optionally separated by spaces, parentheses, dots or hyphens
mailbox  an email address with non-ASCII letters, or one obfuscated with ``[at]`` and ``[dot]``
url      a URL containing credentials, a user profile path or a PII query parameter
tel      7 to 15 digits after a keyword, or a phone number directly followed by another number
iban     an IBAN after its keyword, with a valid mod-97 checksum
ssn      a well-formed US social security number after its keyword
account  an identifier with at least five digits after a keyword such as "account no", or a card
         number adjacent to another number
======== ==========================================================================================
"""

from __future__ import annotations

import string
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerframe.llm.batches import apply_batched, strings
from ledgerframe.llm.text import whole_text

# PII kinds that are detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_DIGITS = frozenset(string.digits)
_CAPITALS_AND_DIGITS = _DIGITS | frozenset(string.ascii_uppercase)
_DOMAIN_LABEL_CHARS = _DIGITS | frozenset(string.ascii_letters + "-")
_LOCAL_PART_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._%+")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_URL_CHARS = _LOCAL_PART_CHARS | frozenset("~:/?#@!$&*,;=")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.")
_OBFUSCATED_AT = (" [at] ", "[at]", " (at) ", "(at)")
_DOT_VARIANTS = (".", " [dot] ", "[dot]", " (dot) ", "(dot)")
_PII_URL_PATHS = ("/~", "/user/", "/users/", "/profile/")
_PII_QUERY_PARAMS = ("email", "phone", "user", "username", "password")
_MAX_IBAN_LENGTH = 34


class ParseResult(NamedTuple):
    """The span a parser consumed around an anchor, and whether it is a valid PII match."""

    start: int
    end: int
    valid: bool


class Anchor(NamedTuple):
    """An anchor's offsets in the text. ``floor`` is the end of the parser's last valid match."""

    start: int
    end: int
    floor: int


def pii_spans(text: Column | str) -> Column:
    """Return the text's PII spans as an array of (``kind``, ``start``, ``end``).

    Offsets are in code points and the end is exclusive. Spans are ordered by start, then by kind as
    listed above. Matches of each base kind are leftmost and non-overlapping, and a candidate that
    fails validation is discarded entirely. Null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> list[list[tuple]]:
        automaton = _build_automaton()
        return [_find_spans(automaton, text) for text in strings(texts)]

    return apply_batched(
        detect_batch, whole_text(text), "array<struct<kind:string,start:int,end:int>>"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column containing the :func:`pii_spans` of each row's ``text``.

    Rows are processed independently, so duplicates, null ids and empty input need no special
    handling. An existing ``spans`` column is replaced.
    """
    return docs.withColumn("spans", pii_spans("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans become one placeholder. Null text stays null, and nothing else changes.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        automaton = _build_automaton()
        return [
            text and "".join(_iter_redacted_parts(automaton, text))
            for text in strings(texts)
        ]

    return docs.withColumn("text", apply_batched(redact_batch, col("text"), "string"))


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor's common case variants to (length, parser indices)."""
    parsers_by_anchor: dict[str, list[int]] = {}
    for parser_idx, (_kind, anchors, _parse) in enumerate(_PARSERS):
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.upper(),
                anchor.capitalize(),
                anchor.title(),
            }:
                parsers_by_anchor.setdefault(variant, []).append(parser_idx)
    automaton = ahocorasick.Automaton()
    for variant, parser_indices in parsers_by_anchor.items():
        automaton.add_word(variant, (len(variant), parser_indices))
    automaton.make_automaton()
    return automaton


def _find_spans(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    cursors = [0] * len(_PARSERS)
    match_ends = [0] * len(_PARSERS)
    matches = []
    for last_pos, (length, parser_indices) in automaton.iter(text):
        first_pos = last_pos + 1 - length
        for parser_idx in parser_indices:
            if first_pos >= cursors[parser_idx]:
                result = _PARSERS[parser_idx][2](
                    text, Anchor(first_pos, last_pos + 1, match_ends[parser_idx])
                )
                cursors[parser_idx] = result.end
                if result.valid:
                    match_ends[parser_idx] = result.end
                    matches.append((result.start, parser_idx, result.end))
    return [
        (_PARSERS[parser_idx][0], start, end)
        for start, parser_idx, end in sorted(matches)
    ]


def _iter_redacted_parts(automaton: ahocorasick.Automaton, text: str) -> Iterator[str]:
    pos = 0
    for kind, start, end in _find_spans(automaton, text):
        if start >= pos:
            yield f"{text[pos:start]}[{kind.upper()}]"
        pos = max(pos, end)
    yield text[pos:]


class _UnicodeAlnumSet:
    """A character set extended with all Unicode alphanumeric characters."""

    def __init__(self, characters: frozenset[str]):
        self.characters = characters

    def __contains__(self, character: str) -> bool:
        return character in self.characters or character.isalnum()


def _skip_forward(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _skip_back(text: str, pos: int, min_pos: int, allowed: Container[str]) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _parts(
    text: str,
    pos: int,
    allowed: Container[str],
    separators: tuple[str, ...],
    most: int = -1,
) -> tuple[list[str], int]:
    """Return the tokens of allowed characters joined by single separators, and their end offset."""
    tokens, end = [], pos
    while len(tokens) != most and (stop := _skip_forward(text, pos, allowed)) > pos:
        tokens.append(text[pos:stop])
        end = stop
        pos = stop + next(
            (len(sep) for sep in separators if text.startswith(sep, stop)), 0
        )
    return tokens, end


def _count_digits(text: str) -> int:
    return sum(character in _DIGITS for character in text)


def _parse_email(text: str, anchor: Anchor) -> ParseResult:
    start = _skip_back(text, anchor.start, anchor.floor, _LOCAL_PART_CHARS)
    labels, end = _parts(text, anchor.end, _DOMAIN_LABEL_CHARS, (".",))
    return ParseResult(start, end, start < anchor.start and len(labels) > 1)


def _parse_extended_email(text: str, anchor: Anchor) -> ParseResult:
    start = _skip_back(
        text, anchor.start, anchor.floor, _UnicodeAlnumSet(_LOCAL_PART_CHARS)
    )
    if start == anchor.start:
        # Don't consume a bare "[at]": the " [at] " anchor starts earlier and is tried next.
        return ParseResult(anchor.floor, anchor.floor, False)
    labels, end = _parts(
        text, anchor.end, _UnicodeAlnumSet(_DOMAIN_LABEL_CHARS), _DOT_VARIANTS
    )
    is_plain_email = all(
        char in _LOCAL_PART_CHARS or char == "@" for char in text[start:end]
    )
    return ParseResult(start, end, len(labels) > 1 and not is_plain_email)


def _parse_ip(text: str, anchor: Anchor) -> ParseResult:
    octets, end = _parts(text, anchor.start, _DIGITS, (".",), most=4)
    in_range = all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
    return ParseResult(anchor.start, end, len(octets) == 4 and in_range)


def _parse_card(text: str, anchor: Anchor) -> ParseResult:
    groups, end = _parts(text, anchor.start, _DIGITS, (" ", "-"))
    digits = "".join(groups)
    return ParseResult(
        anchor.start, end, 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _scan_phone_chars(text: str, start: int) -> str:
    """Return the run of phone number characters at ``start``, trimmed after its last digit."""
    return text[start : _skip_forward(text, start, _PHONE_CHARS)].rstrip(" ().-")


def _parse_phone(text: str, anchor: Anchor) -> ParseResult:
    number = _scan_phone_chars(text, anchor.end)
    is_valid = number[:1] in _DIGITS and 10 <= _count_digits(number) <= 15
    return ParseResult(anchor.start, anchor.end + len(number), is_valid)


def _parse_phone_before_number(text: str, anchor: Anchor) -> ParseResult:
    """Parse a phone number from the leading groups of a sequence with more than 15 digits."""
    number = _scan_phone_chars(text, anchor.end)
    end = anchor.start
    num_digits = 0
    if number[:1] in _DIGITS and _count_digits(number) > 15:
        for group in number.split(" "):
            end = end + 1 + len(group)
            num_digits = num_digits + _count_digits(group)
            if num_digits >= 10:
                break
    return ParseResult(anchor.start, end, 10 <= num_digits <= 15)


def _parse_card_beside_number(text: str, anchor: Anchor) -> ParseResult:
    start = anchor.start
    end = _skip_forward(text, anchor.start, _DIGITS)
    if not (14 <= end - start <= 19 and _passes_luhn(text[start:end])):
        return ParseResult(start, end, False)
    sides = text[max(start - 2, 0) : start][::-1], text[end : end + 2]
    return ParseResult(
        start, end, any(side[:1] in " -" and side[1:] in _DIGITS for side in sides)
    )


def _parse_url(text: str, anchor: Anchor) -> ParseResult:
    address = text[anchor.end : _skip_forward(text, anchor.end, _URL_CHARS)].rstrip(
        ".,;:!?"
    )
    location, _, query = address.partition("#")[0].partition("?")
    authority, slash, path = location.partition("/")
    query_params = (pair.partition("=") for pair in query.lower().split("&"))
    has_pii = (
        "@" in authority
        or (slash + path.rstrip("/")).startswith(_PII_URL_PATHS)
        or any(name in _PII_QUERY_PARAMS and value for name, _, value in query_params)
    )
    return ParseResult(
        anchor.start, anchor.end + len(address), bool(authority) and has_pii
    )


def _make_keyword_parser(
    parse: Callable[[str, int], ParseResult],
) -> Callable[[str, Anchor], ParseResult]:
    """Create a parser for the value after a keyword. The keyword must start at a word boundary."""

    def parse_value(text: str, anchor: Anchor) -> ParseResult:
        if anchor.start and text[anchor.start - 1].isalnum():
            return ParseResult(anchor.start, anchor.start, False)
        return parse(text, _skip_forward(text, anchor.end, _KEYWORD_SEPARATORS))

    return parse_value


def _parse_tel(text: str, start: int) -> ParseResult:
    number = _scan_phone_chars(text, start)
    return ParseResult(start, start + len(number), 7 <= _count_digits(number) <= 15)


def _parse_iban(text: str, start: int) -> ParseResult:
    """Parse the longest sequence of space-separated groups with a valid IBAN checksum."""
    groups, _end = _parts(
        text[start : start + 2 * _MAX_IBAN_LENGTH], 0, _CAPITALS_AND_DIGITS, (" ",)
    )
    for num_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:num_groups])
        if (
            15 <= len(iban) <= _MAX_IBAN_LENGTH
            and iban[:2].isalpha()
            and iban[2:4].isdigit()
        ):
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return ParseResult(start, start + len(iban) + num_groups - 1, True)
    return ParseResult(start, start, False)


def _parse_ssn(text: str, start: int) -> ParseResult:
    groups, end = _parts(text, start, _DIGITS, ("-", " "), most=3)
    is_valid = (
        list(map(len, groups)) == [3, 2, 4]
        and all(map(int, groups))
        and groups[0] != "666"
        and groups[0] < "900"
    )
    return ParseResult(start, end, is_valid)


def _parse_account(text: str, start: int) -> ParseResult:
    groups, end = _parts(text, start, _CAPITALS_AND_DIGITS, ("-", "/"))
    return ParseResult(start, end, _count_digits("".join(groups)) >= 5)


_ACCOUNT_KEYWORDS = tuple(
    f"{prefix} {suffix}"
    for prefix in (
        "account",
        "acct",
        "customer",
        "member",
        "passport",
        "patient",
        "policy",
    )
    for suffix in ("no", "number", "id", "#")
)

# Parser registry of (PII kind, anchors, parser).
_PARSERS = (
    ("email", ("@",), _parse_email),
    ("ip", string.digits, _parse_ip),
    ("card", string.digits, _parse_card),
    ("phone", ("+",), _parse_phone),
    ("mailbox", ("@", *_OBFUSCATED_AT), _parse_extended_email),
    ("url", ("http://", "https://", "ftp://", "ssh://"), _parse_url),
    (
        "tel",
        ("tel:", "tel.", "phone:", "telephone:", "mobile:", "fax:"),
        _make_keyword_parser(_parse_tel),
    ),
    ("tel", ("+",), _parse_phone_before_number),
    ("iban", ("iban",), _make_keyword_parser(_parse_iban)),
    ("ssn", ("ssn", "social security number"), _make_keyword_parser(_parse_ssn)),
    ("account", _ACCOUNT_KEYWORDS, _make_keyword_parser(_parse_account)),
    ("account", string.digits, _parse_card_beside_number),
)
