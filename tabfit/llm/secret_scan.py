"""Secret scanning with an Aho-Corasick keyword prefilter, regexes anchored at each hit, and checksum validation."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.llm.checksums import (
    ends_in_crc32,
    is_base58check,
    is_bech32,
    passes_luhn,
    passes_mod97,
)
from tabfit.llm.columns import set_aside
from tabfit.llm.texts import map_texts, replace_spans


@dataclass(frozen=True)
class Rule:
    """A detection rule for one type of secret.

    Every match of `pattern` must start with one of the lower-case `keywords`, compared case-insensitively.
    A rule without keywords sets `run` instead: a character set and a minimum length. The automaton then
    searches a mask of the text that marks the characters in that set. `valid` validates the pattern's
    last capture group, or the whole match if it has no groups.
    """

    kind: str
    pattern: str
    valid: Callable[[str], bool]
    keywords: tuple[str, ...] = ()
    run: tuple[str, int] | None = None


# Secrets that can only be detected by pattern matching.
SHAPE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda key: len(key) >= 20, ("akia",)),
    Rule(
        "hex",
        r"[0-9a-f]+",
        lambda digits: len(digits) >= 24,
        run=("0123456789abcdef", 24),
    ),
)

# Published formats with a built-in checksum, which filters out false positives.
CHECKSUM_RULES = (
    Rule(
        "service_token",
        r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})\b",
        ends_in_crc32,
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    ),
    Rule(
        "wallet_key",
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        is_base58check,
        ("xprv", "yprv", "zprv"),
    ),
    Rule(
        "age_key",
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        is_bech32,
        ("age-secret-key-1",),
    ),
    Rule(
        "card",
        r"(?i)card\D{1,16}(\d{4}(?:[ -]\d{4}){3}|\d{13,19})\b",
        passes_luhn,
        ("card",),
    ),
    Rule(
        "iban",
        r"(?i:iban)\W{1,4}([A-Z]{2}\d{2}[A-Z0-9]{11,30})\b",
        passes_mod97,
        ("iban",),
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES


class Scanner:
    """Scans text for secrets using the rules' compiled regexes and one automaton per byte translation table."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automata: dict[bytes, ahocorasick.Automaton] = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._add(bytes(range(256)).lower(), keyword, rule_idx, len(keyword))
            if rule.run:
                characters, length = rule.run
                translation = bytes(
                    ord("x" if chr(byte) in characters else " ") for byte in range(256)
                )
                self._add(translation, " " + "x" * length, rule_idx, length)
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for every valid match, sorted by start offset and then rule order."""
        # One byte per code point preserves offsets; the leading space makes a hit's last index its exclusive end.
        ascii_bytes = b" " + text.encode("ascii", "replace")
        hits = sorted(
            (end - length, rule_idx)
            for translation, automaton in self._automata.items()
            for end, triggered_rules in automaton.iter(
                ascii_bytes.translate(translation).decode("ascii")
            )
            for rule_idx, length in triggered_rules
        )
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_idx in hits:
            rule, pattern = self._rules[rule_idx]
            if start >= last_match_ends[rule_idx] and (
                match := pattern.match(text, start)
            ):
                last_match_ends[rule_idx] = match.end()
                if rule.valid(match[pattern.groups]):
                    spans.append((rule.kind, start, match.end()))
        return spans

    def _add(
        self, translation: bytes, keyword: str, rule_idx: int, length: int
    ) -> None:
        automaton = self._automata.setdefault(translation, ahocorasick.Automaton())
        automaton.add_word(keyword, (*automaton.get(keyword, ()), (rule_idx, length)))


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (all by default) plus the detected `spans`, overwriting any column of that name.

    Each span holds the `kind`, `start` and exclusive `end` of a full match, in code points. Matches of the
    same kind are leftmost and non-overlapping; an invalid match is dropped and suppresses those nested in it.
    Every row, including duplicates, is scanned in full without a shuffle. Null or empty texts have no spans,
    and empty input returns an empty DataFrame.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [list(map(Scanner(rules).scan, texts.to_pylist()))]

    return map_texts(
        docs,
        scan_batch,
        "spans array<struct<kind: string, start: bigint, end: bigint>>",
        keep,
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret in `text` with `mask`, preserving all rows, other columns and nulls."""
    rows, restore = set_aside(docs, "text")
    return restore(replace_spans(find_secrets(rows, rules), mask))
