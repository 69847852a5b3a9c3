"""All keys, tokens and account numbers in these tests are synthetic or published examples."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfit.llm import checksums
from tabfit.llm.secret_scan import (
    RULES,
    SHAPE_RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "passwd",
    "api_key",
    "APIKEY",
    "secret",
    "toKen",
    "ſecret",
    "AKIA",
    "akia",
]
TEXT_FRAGMENTS += [
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "é",
    "\U0001f600",
    "abc",
    "0123456789ab",
    "ABCDEFGH",
    "x" * 24,
    "?",
]


def searched(text):
    """Return the expected spans by running each regex over the full text, without a prefilter."""
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** i % len(alphabet)]
        for i in reversed(range(length))
    )


def service_token():
    body = "MadeUp" * 5
    return "ghp_" + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(range(74))
    data_with_checksum = (
        data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    )
    return encode_base_n(int.from_bytes(data_with_checksum), checksums.BASE58, 111)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_prefiltered_scan_matches_full_regex_scan(text):
    assert Scanner(SHAPE_RULES).scan(text) == searched(text)


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("service_token", service_token()),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card", "Card no. 4111 1111 1111 1111"),
        ("iban", "IBAN: GB82WEST12345698765432"),
    ],
)
def test_checksum_accepts_valid_secret_and_rejects_corrupted_secret(kind, secret):
    assert Scanner(RULES).scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert Scanner(RULES).scan(f"é {secret[:-2]}7{secret[-1]}.") == []


def test_fully_scans_edge_case_duplicate_and_long_texts(spark):
    leak = f'\U0001f600 token = "{"ab12" * 10}" and AKIA{"Z" * 16}; token=token=abc'
    texts = [
        *ODD_TEXTS,
        leak,
        leak,
        f"{generate_text(0, 200_000)} {leak}",
        "f" * 100_000,
    ]
    rows = collect_sorted_by_id(
        find_secrets(with_conflicting_columns(make_documents(spark, texts), "spans"))
    )
    assert [list(map(tuple, row.spans)) for row in rows] == list(map(searched, texts))
    assert [span.kind for span in rows[-2].spans] == [
        "assign",
        "hex",
        "access",
        "assign",
    ]
    assert find_secrets(make_documents(spark, [])).count() == 0


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    texts = [None, "", "fine", f"é secret: {'0f' * 20} end {service_token()}"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None, 1, 2, 3]), "spans"
    )
    redacted = collect_sorted_by_id(redact_secrets(docs, mask="*"))
    assert [row.text for row in redacted] == [None, "", "fine", "é * end *"]
    assert [row[2:] for row in redacted] == [
        row[2:] for row in collect_sorted_by_id(docs)
    ]
