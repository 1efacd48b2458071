"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerframe.llm import pii
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_multiset


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = (
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(text)))
    )
    return (
        14 <= len(digits(text)) <= 19
        and sum(digits("".join(map(str, weighted)))) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_types_match_reference_regexes(spark):
    rng = random.Random(11)
    fragments = [
        *"@@..+- ()a7é😀\n٣",
        "0",
        "255",
        "256",
        "1.2.",
        "x.org",
        "b@c.de",
        "+34 600",
    ]
    fragments += ["4111 1111-1111 1111", "12345", "0000000", "[at]", "tel:"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts += [*EDGE_CASE_TEXTS, "word " * 200_000 + "a@b.c"]

    rows = pii.find_personal_data(documents(spark, enumerate(texts), "spans")).collect()

    base_spans = {
        row.doc_id: [span for span in row.spans if span.kind in PATTERNS]
        for row in rows
    }
    assert base_spans == dict(enumerate(map(plain_spans, texts)))
    assert (
        min(
            Counter(span[0] for spans in base_spans.values() for span in spans).values()
        )
        > 50
    )


def test_redacts_pii_by_context_and_format_and_preserves_clean_text(spark):
    redactions = {
        "Mail josé.núñez@example.org.": "Mail [MAILBOX].",
        "ann [at] example [dot] org, bo(at)example.org": "[MAILBOX], [MAILBOX]",
        "See https://ann:pw@example.org/x.": "See [URL].",
        "http://example.org/~ann or HTTP://example.org/?a=1&email=x": "[URL] or [URL]",
        "IBAN: GB82 WEST 1234 5698 7654 32 THANKS": "IBAN: [IBAN] THANKS",
        "SSN 123-45-6789, Tel: (020) 7946 0000.": "SSN [SSN], Tel: [TEL].",
        "Account no. AB-123456 from 10.0.0.1": "Account no. [ACCOUNT] from [IP]",
        "a@b.cd +1 (555) 010-0000 and 4111111111111111": "[EMAIL] [PHONE] and [CARD]",
        "+1 (555) 010-0000 4111111111111111 10.0.0.1": "[TEL] [ACCOUNT] [IP]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "IBAN GB83 WEST 1234 5698 7654 32, ssn 000-45-6789, hotel: 1234567",
        "https://example.org/licenses/2.0 @ 1.2.3.256 account number one",
        "9" * 100_000 + "@" * 100_000,
    ]
    redactions |= {text: text for text in clean_texts}
    docs = documents(spark, [(None, text) for text in redactions] * 2, "spans")

    redacted = pii.redact_personal_data(docs)

    assert redacted.columns == docs.columns
    assert collect_multiset(redacted, "text") == Counter(
        [(text,) for text in redactions.values()] * 2
    )


def test_empty_table_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
