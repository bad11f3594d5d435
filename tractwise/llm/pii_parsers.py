"""Parsers that expand an anchor match into a full PII value and validate it.

Each parser takes the lower-cased ``text``, the anchor's ``start`` and ``end`` offsets, and
``floor``, the lower bound for backward scanning. It returns the offset it has consumed up to and
the valid spans.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "url", "account", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    strict: bool = False


ParseResult = tuple[int, list[Span]]

_MAILBOX_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_FORMATTED_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE = re.compile(r"\(?[0-9][ ().0-9-]+[0-9]")
_URL_BODY = re.compile(r"[^\s<>\"']*")
_PERSONAL_URL = re.compile(
    r"^[^/?#]*@|/(?:~|(?:users?|profiles?|accounts?)/)\w"
    r"|[?&](?:e?mail|user(?:name|_?id)?|session(?:_?id)?|(?:access_)?token|password)=\w"
)
_KEYWORD_SUFFIX = re.compile(
    r"\b\.?(?: (?:number|no|nr|id)\b\.?)?(?: is\b)?[ \t]{0,3}[:#=]?[ \t]{0,3}"
)
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_SOCIAL_SECURITY = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b"
)
_ACCOUNT_NUMBER = re.compile(r"[a-z]{0,3}[0-9](?:-?[0-9]){5,19}\b")
_ASSIGNMENT = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?([^\s\"',;<>]+)")


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address around an at sign. The domain must have at least two labels."""
    local_start = start
    while local_start > floor and text[local_start - 1] in _MAILBOX_CHARACTERS:
        local_start -= 1
    domain = _DOMAIN.match(text, end)
    if local_start == start or not domain:
        return end, []
    return domain.end(), [Span("email", local_start, domain.end(), strict=True)]


def ip_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets in the range 0-255."""
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return match.end(), [Span("ip", *match.span(), strict=True)] if valid else []


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a digit sequence as a card number, falling back to card numbers embedded in it."""
    sequence = _GROUPED_DIGITS.match(text, start)
    if _is_card(sequence[0]):
        return sequence.end(), [Span("card", *sequence.span(), strict=True)]
    candidates = _FORMATTED_CARD.finditer(text, *sequence.span())
    return sequence.end(), [
        Span("card", *match.span()) for match in candidates if _is_card(match[0])
    ]


def international_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number: a plus sign followed by 10 to 15 digits.

    If trailing numbers make the match too long, use the shortest valid prefix of digit groups.
    """
    match = _INTERNATIONAL_PHONE.match(text, start)
    if not match:
        return end, []
    valid_ends = [
        offset
        for count, offset in _digit_groups(text, *match.span())
        if 10 <= count <= 15
    ]
    if match.end() in valid_ends:
        return match.end(), [Span("phone", *match.span(), strict=True)]
    return match.end(), [Span("phone", start, offset) for offset in valid_ends[:1]]


def national_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits following a keyword."""
    match = _match_after_keyword(_NATIONAL_PHONE, text, start, end)
    return _to_parse_result(
        "phone", match, end, match and 7 <= len(_digits(match[0])) <= 15
    )


def web_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a URL containing credentials, a user profile or session data. Ignore other URLs."""
    url_body = _URL_BODY.match(text, end)[0].rstrip(".,;:!?)]}")
    url_end = end + len(url_body)
    return url_end, (
        [Span("url", start, url_end)] if _PERSONAL_URL.search(url_body) else []
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN following a keyword, using the longest prefix of groups that passes mod-97."""
    match = _match_after_keyword(_IBAN, text, start, end)
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return end, [Span("account", match.start(), match.start() + len(candidate))]
        candidate = candidate.rpartition(" ")[0]
    return end, []


def social_security(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an SSN following a keyword, requiring valid area, group and serial numbers."""
    return _to_parse_result(
        "account", _match_after_keyword(_SOCIAL_SECURITY, text, start, end), end
    )


def account_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account number following a keyword: up to 3 letters, then 6 to 20 digits."""
    return _to_parse_result(
        "account", _match_after_keyword(_ACCOUNT_NUMBER, text, start, end), end
    )


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a secret assigned to a key such as ``token``.

    The value must be at least 8 characters long and contain both letters and digits.
    """
    match = _ASSIGNMENT.match(text, end)
    if not match:
        return end, []
    value = match[1]
    valid = (
        len(value) >= 8
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
    )
    return match.end(), [Span("secret", *match.span(1))] if valid else []


# Maps each lower-case anchor to the parsers it triggers.
ANCHORS = {
    "@": (email,),
    "+": (international_phone,),
    **dict.fromkeys(string.digits, (ip_address, card)),
    **dict.fromkeys(("http://", "https://", "ftp://", "ssh://"), (web_address,)),
    **dict.fromkeys(("tel", "telephone", "phone", "mobile", "fax"), (national_phone,)),
    "iban": (iban,),
    **dict.fromkeys(("ssn", "social security"), (social_security,)),
    **dict.fromkeys(("account", "acct"), (account_number, iban)),
    **dict.fromkeys(("customer", "passport"), (account_number,)),
    **dict.fromkeys(
        ("password", "passwd", "secret", "token", "api_key", "apikey"), (secret,)
    ),
}


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, end: int
) -> re.Match | None:
    """Match ``pattern`` after a keyword, provided the keyword is a whole word."""
    suffix = _KEYWORD_SUFFIX.match(text, end)
    if not suffix or (start and text[start - 1].isalnum()):
        return None
    return pattern.match(text, suffix.end())


def _to_parse_result(
    kind: str, match: re.Match | None, end: int, valid: bool | None = True
) -> ParseResult:
    return (match.end(), [Span(kind, *match.span())]) if match and valid else (end, [])


def _digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _digit_groups(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield the cumulative digit count and end offset of each digit group."""
    count = 0
    for group in _DIGITS.finditer(text, start, end):
        count += len(group[0])
        yield count, group.end()


def _is_card(value: str) -> bool:
    """Return whether ``value`` has 14 to 19 digits and passes the Luhn check."""
    digits = _digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
