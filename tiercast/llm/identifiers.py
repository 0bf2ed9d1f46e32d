"""Parsers that expand an anchor match in a text into a PII span and validate it.

Each parser takes the text, the start and end offsets of the anchor, and ``floor``, the lower bound for backward scans.
It returns a ``Candidate`` or ``None``. Parsers only scan around the anchor and never backtrack, so processing a whole
text takes linear time.
"""

import ipaddress
import string
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_UPPERCASE = frozenset(string.ascii_uppercase)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("._~%!$&*+=:-")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("._~!@#$%^*+/=-")
_FILLER_CHARS = frozenset(" .:#=-")
_FILLER_WORDS = ("number", "num", "no", "nr", "id", "is")
_SPELLED_DOTS = (" [dot] ", " (dot) ", "[dot]", "(dot)", ".")


class Candidate(NamedTuple):
    """A span that matches an identifier format. If it is not ``valid``, the whole span is skipped and not retried."""

    start: int
    end: int
    valid: bool = True


def _scan_right(text: str, pos: int, allowed: frozenset | str) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: frozenset | str, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _is_allowed_at(text: str, pos: int, allowed: frozenset | str) -> bool:
    return 0 <= pos < len(text) and text[pos] in allowed


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _find_domain_end(text: str, start: int, separators: tuple[str, ...]) -> int | None:
    """Return the end offset of a domain with two or more labels joined by ``separators``, or ``None``."""
    first_label_end = end = _scan_right(text, start, _DOMAIN_LABEL_CHARS)
    while sep := next(
        (
            sep
            for sep in separators
            if text.startswith(sep, end)
            and _is_allowed_at(text, end + len(sep), _DOMAIN_LABEL_CHARS)
        ),
        None,
    ):
        end = _scan_right(text, end + len(sep), _DOMAIN_LABEL_CHARS)
    return end if start < first_label_end < end else None


def _find_phone_end(text: str, start: int) -> int:
    return _scan_left(text, _scan_right(text, start, _PHONE_CHARS), " ().-", start)


def _find_value_after_keyword(text: str, start: int, end: int) -> int | None:
    """Return the offset of the value after a whole-word keyword, skipping fillers as in ``account no.: ``."""
    if _is_allowed_at(text, start - 1, _ALPHANUMERIC) or _is_allowed_at(
        text, end, string.ascii_letters
    ):
        return None
    for _ in range(3):
        token_start = _scan_right(text, end, _FILLER_CHARS)
        end = _scan_right(text, token_start, string.ascii_letters)
        if text[token_start:end].lower() not in _FILLER_WORDS:
            return token_start
    return None


def email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    local_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    domain_end = _find_domain_end(text, end, (".",))
    return (
        Candidate(local_start, domain_end)
        if local_start < start and domain_end
        else None
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """``name [at] example [dot] org``."""
    local_end = _scan_left(text, start, " ", floor)
    local_start = _scan_left(text, local_end, _EMAIL_LOCAL_CHARS, floor)
    domain_end = _find_domain_end(text, _scan_right(text, end, " "), _SPELLED_DOTS)
    return (
        Candidate(local_start, domain_end)
        if local_start < local_end and domain_end
        else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if _is_allowed_at(text, start - 1, _DIGITS):
        return None
    end = _scan_right(text, end, _DIGITS)
    for _ in range(3):
        if not (
            _is_allowed_at(text, end, ".") and _is_allowed_at(text, end + 1, _DIGITS)
        ):
            return None
        end = _scan_right(text, end + 1, _DIGITS)
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return Candidate(
        start, end, all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IPv6 address. At least three groups are required, to avoid matching scope operators in source code."""
    start = _scan_left(text, start, _IPV6_CHARS, floor)
    end = _scan_right(text, end, _IPV6_CHARS)
    groups = [group for group in text[start:end].split(":") if group]
    if (
        len(groups) < 3
        or _is_allowed_at(text, start - 1, _ALPHANUMERIC)
        or _is_allowed_at(text, end, _ALPHANUMERIC)
    ):
        return Candidate(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ipaddress.AddressValueError:
        return Candidate(start, end, False)
    return Candidate(start, end)


def card(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a Luhn-valid card number of 13 to 19 digits, optionally separated by single spaces or hyphens."""
    end = _scan_right(text, end, _DIGITS)
    while _is_allowed_at(text, end, " -") and _is_allowed_at(text, end + 1, _DIGITS):
        end = _scan_right(text, end + 1, _DIGITS)
    digits = _extract_digits(text[start:end])
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return Candidate(start, end, 13 <= len(digits) <= 19 and checksum % 10 == 0)


def phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an international phone number: a plus sign followed by 9 to 15 digits."""
    if not _is_allowed_at(text, end, _DIGITS):
        return None
    end = _find_phone_end(text, end)
    return Candidate(start, end, 9 <= len(_extract_digits(text[start:end])) <= 15)


def local_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a phone number of 7 to 15 digits with no country code, following a keyword such as ``tel:``."""
    if (start := _find_value_after_keyword(text, start, end)) is None:
        return None
    end = _find_phone_end(text, start)
    return Candidate(start, end, 7 <= len(_extract_digits(text[start:end])) <= 15)


def iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IBAN, compact or in groups of four, and validate its mod-97 checksum.

    The anchor is the first digit after the two-letter uppercase country code.
    """
    start -= 2
    if not (
        _is_allowed_at(text, start, _UPPERCASE)
        and _is_allowed_at(text, start + 1, _UPPERCASE)
    ) or _is_allowed_at(text, start - 1, _ALPHANUMERIC):
        return None
    compact = ""
    group_start = start
    while len(compact) < 34:
        end = _scan_right(text, group_start, _UPPERCASE | _DIGITS)
        compact += text[group_start:end]
        if (
            15 <= len(compact) <= 34
            and end > group_start
            and compact[3] in _DIGITS
            and not _is_allowed_at(text, end, _ALPHANUMERIC)
        ):
            if (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            ):
                return Candidate(start, end)
        if end - group_start != 4 or not _is_allowed_at(text, end, " "):
            break
        group_start = end + 1
    return None


def social_security_number(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    if (start := _find_value_after_keyword(text, start, end)) is None:
        return None
    end = _scan_right(text, start, _DOMAIN_LABEL_CHARS)
    digits = text[start:end].replace("-", "")
    in_valid_range = (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return Candidate(
        start, end, len(digits) == 9 and digits.isdigit() and in_valid_range
    )


def account(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an ID containing 6 to 20 digits, following a keyword such as ``account`` or ``passport``."""
    if (start := _find_value_after_keyword(text, start, end)) is None:
        return None
    end = _scan_right(text, start, _DOMAIN_LABEL_CHARS)
    return Candidate(start, end, 6 <= len(_extract_digits(text[start:end])) <= 20)


def url_credentials(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the ``user:password`` credentials between a URL's scheme and host."""
    user_info_end = _scan_right(text, end, _USER_INFO_CHARS)
    return Candidate(
        end,
        user_info_end,
        _is_allowed_at(text, user_info_end, "@")
        and ":" in text[end + 1 : user_info_end - 1],
    )


def secret(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a secret assigned to a name that ends in a keyword such as ``token``.

    The value must have at least eight characters, including a digit and a letter.
    """
    operator_pos = _scan_right(text, end, " \"'")
    if not _is_allowed_at(text, operator_pos, ":="):
        return None
    start = _scan_right(text, operator_pos + 1, " \"'")
    end = _scan_left(text, _scan_right(text, start, _SECRET_CHARS), ".", start)
    value = text[start:end]
    return Candidate(
        start,
        end,
        len(value) >= 8
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value)),
    )


def street_address(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a house number and up to three capitalized words before a capitalized keyword such as ``Street``."""
    if not _is_allowed_at(text, start, _UPPERCASE) or _is_allowed_at(
        text, end, _ALPHANUMERIC
    ):
        return None
    for num_name_words in range(4):
        if not _is_allowed_at(text, start - 1, " "):
            break
        word_end = start - 1
        start = _scan_left(text, word_end, _ALPHANUMERIC, floor)
        word = text[start:word_end]
        if (
            num_name_words
            and len(word) <= 6
            and (word.isdigit() or word[:-1].isdigit())
        ):
            return Candidate(start, end)
        if not (word[:1].isupper() or word[:-2].isdigit()):
            break
    return None
