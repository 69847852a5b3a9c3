"""Validate the checksums embedded in credentials and account numbers."""

from __future__ import annotations

import hashlib
import string
import zlib
from functools import reduce

# Alphabets of three public encodings, and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_in_crc32(token: str) -> bool:
    """Check whether the last six characters are the Base62-encoded CRC-32 of the rest of the token."""
    return _decode(token[-6:], BASE62) == zlib.crc32(token[:-6].encode())


def is_base58check(key: str) -> bool:
    """Check whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode(key, BASE58)
    data = bytes(len(key) - len(key.lstrip("1"))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(key: str) -> bool:
    """Check the Bech32 checksum over the human-readable prefix and the data, which are split at the last '1'."""
    prefix, _, data = key.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def passes_luhn(number: str) -> bool:
    """Check a card number's Luhn (mod 10) checksum, ignoring non-digit characters."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Check whether an IBAN, with its first four characters moved to the end, equals 1 modulo 97."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def _decode(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
