"""Synthetic sentences with labelled PII, for training when no labelled data is available.

Format placeholders: # is a digit, N a digit from 2 to 9, h a hexadecimal digit, U an uppercase
letter or digit, ? any letter or digit, * a lowercase word, ^ an uppercase word, & a title-case
word, % a month, $ a street type, and = a check digit.
"""

import random
import string
from typing import NamedTuple

from gridwear.llm.pii_candidates import MONTHS, STREET_TYPES, TITLES

_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase + "234567",
    "?": string.ascii_letters + string.digits,
    "%": MONTHS,
    "$": STREET_TYPES,
}
_CASE_CONVERTERS = {"*": str.lower, "^": str.upper, "&": str.title}
_FILLER_WORDS = "the of and to in is was for with on we they then here after team note said new".split()
_NO_CONTEXT = ("{}",)


class _ExampleSpec(NamedTuple):
    """Value formats and context templates (`settings`) for a PII kind; None marks non-PII."""

    kind: str | None
    formats: tuple[str, ...]
    settings: tuple[str, ...]


_PHONE_CONTEXTS = (
    "call {}",
    "Phone: {}",
    "tel. {}",
    "mobile {}",
    "fax {}",
    "reach us on {}",
)
_CODE_CONTEXTS = (
    "order {}",
    "Invoice no. {}",
    "serial number {}",
    "ticket: {}",
    "tracking {}",
)
_SECRET_CONTEXTS = (
    "password={}",
    "pwd: {}",
    'token = "{}"',
    "api_key='{}'",
    '"secret": "{}"',
)
_NAME_CONTEXTS = ("Name: {}", "Patient: {}", "signed: {}", "Dear {},", "my name is {}")
_DATE_FORMATS = (
    "19##-0#-1#",
    "20##-0#-1#",
    "1#.0#.19##",
    "#/1#/19##",
    "#.#.##",
    "1# % 19##",
    "% N, 20##",
)
_EXAMPLE_SPECS = (
    _ExampleSpec(
        "phone_local",
        (
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
        _PHONE_CONTEXTS + _NO_CONTEXT * 4,
    ),
    _ExampleSpec(
        "phone_local",
        (
            "N#########",
            "N##-####",
            "N## ### ###",
            "0###/######",
            "0### #######",
            "N## N## ####",
        ),
        _PHONE_CONTEXTS,
    ),
    _ExampleSpec(
        "ssn", ("###-##-####",), ("SSN {}", "social security number: {}") + _NO_CONTEXT
    ),
    _ExampleSpec(
        "ssn", ("#########", "### ## ####"), ("SSN {}", "social security number {}")
    ),
    _ExampleSpec(
        "card_embedded",
        (
            "4### #### #### ###=",
            "5###-####-####-###=",
            "4###.####.####.###=",
            "37## ###### ####=",
        ),
        ("card {} 12/29", "visa {} 731", "{} 04 31") + _NO_CONTEXT,
    ),
    _ExampleSpec(
        "iban",
        ("DE== #### #### #### #### ##", "FR==" + "#" * 23, "ES==" + "#" * 20),
        ("IBAN {}", "transfer it to {}") + _NO_CONTEXT,
    ),
    _ExampleSpec(
        "ipv6",
        (
            "2001:db8:hhhh:hh:hhhh:hhh:hhhh:hhhh",
            "2001:db8::hhh:hhhh",
            "fe80::hhhh:hh",
            "2hhh:hhh::h",
        ),
        ("client {}", "address {}") + _NO_CONTEXT,
    ),
    _ExampleSpec(
        "email_spelled",
        (
            "* [at] * [dot] org",
            "*(at)*.com",
            "*.* at * dot net",
            "*## @ *.org",
            "* AT * DOT com",
        ),
        ("write to {}", "mail {}") + _NO_CONTEXT,
    ),
    _ExampleSpec(
        "secret",
        ("AKIA" + "U" * 16, "AKIA" + "U" * 16, "sk-" + "?" * 32, "AIza" + "?" * 35),
        _SECRET_CONTEXTS + _NO_CONTEXT * 8,
    ),
    _ExampleSpec(
        "secret",
        ("h" * 40, "h" * 32, "h" * 16, "?" * 24, "?" * 10, "**##!"),
        _SECRET_CONTEXTS,
    ),
    _ExampleSpec(
        "secret", ("h" * 32, "?" * 40), ("Bearer {}", "the access token is {}")
    ),
    _ExampleSpec(
        "birth_date",
        _DATE_FORMATS,
        ("born {}", "born on {}", "Date of birth: {}", "DOB {}"),
    ),
    _ExampleSpec(
        "street_address",
        (
            "N# & $",
            "1##b & & $",
            "N### & $",
            "N, rue de la &",
            "&strasse N#",
            "Calle & 1#",
        ),
        ("lives at {}", "Address: {}") + _NO_CONTEXT * 2,
    ),
    _ExampleSpec(
        "street_address", ("19## & $", "20## & & $"), ("lives at {}", "Address: {}")
    ),
    _ExampleSpec(
        "person_name", ("&", "& &", "& &-&", "& J. &", "& von &"), _NAME_CONTEXTS
    ),
    _ExampleSpec(
        "person_name", ("&", "& &", "K. &"), tuple(f"{title}. {{}}" for title in TITLES)
    ),
    _ExampleSpec(None, _DATE_FORMATS, ("published {}", "Date: {}", "due on {}", "{}")),
    _ExampleSpec(None, ("19## & $", "20## & & $"), ("in {}", "since {}", "the {}")),
    _ExampleSpec(
        None, ("&", "& &", "& & &"), ("City: {}", "Subject: {}", "product name: {}")
    ),
    _ExampleSpec(
        None,
        ("Sir", "Customer", "Colleagues", "Readers", "Team &", "All"),
        _NAME_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        ("20##-0#-1#", "1#.0#.19##", "#/1#/20##", "19##-20##", "(19##) 20##"),
        _NO_CONTEXT,
    ),
    _ExampleSpec(
        None,
        ("N ### ###", "N##.###.###", "N####.##", "#.########", "N######"),
        _NO_CONTEXT,
    ),
    _ExampleSpec(
        None,
        ("N########", "N#########", "N# # ## ### #", "N##-###", "#.#.##.####"),
        _NO_CONTEXT,
    ),
    _ExampleSpec(
        None,
        ("1# N# N# N# N#", "N# ## ## ##", "N# 1# N#"),
        ("scores: {}", "sizes {}", "{}"),
    ),
    _ExampleSpec(
        None,
        ("N## ### ###", "N########", "N##-####"),
        ("{} people", "{} km", "total {}"),
    ),
    _ExampleSpec(
        None,
        ("N##-N##-####", "###-##-####", "N#########", "UU##UUUU####UUUU"),
        _CODE_CONTEXTS,
    ),
    _ExampleSpec(
        None, ("978-#-###-#####-#", "#### #### #### ####", "#" * 16), ("ISBN {}", "{}")
    ),
    _ExampleSpec(
        None, ("1#:##:##", "#:##:##", "0#:##:##:##", "ace::add"), ("at {}", "{}")
    ),
    _ExampleSpec(None, ("* at *.com", "* at www.*.org"), ("it is {}", "{}")),
    _ExampleSpec(
        None,
        ("h" * 40, "h" * 32, "h" * 64),
        ("commit {}", "sha256: {}", "checksum={}", "{}"),
    ),
    _ExampleSpec(
        None,
        ("*****", "^^^^^", "*-*-*-*-##", "/*/*/*/v#/*", "^_^_^_^", "*^**^#"),
        _NO_CONTEXT,
    ),
    _ExampleSpec(
        None,
        ("**", "**.", "*_*", "######", "//*.org/*", "**##", "h" * 12),
        ("Note: {}", "name={}", 'title = "{}"', "https:{}", "id={}", "colour: {}"),
    ),
)


def _with_check_digits(value: str) -> str:
    """Replace "==" with IBAN mod-97 check digits, or a trailing "=" with a Luhn check digit."""
    if value[2:4] == "==":
        rearranged = value[4:].replace(" ", "") + value[:2] + "00"
        check_digits = 98 - int("".join(str(int(char, 36)) for char in rearranged)) % 97
        return f"{value[:2]}{check_digits:02}{value[4:]}"
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
    )
    return value.replace("=", str(-luhn_sum % 10))


def generate_synthetic_examples(count: int, seed: int) -> list[dict]:
    """Generate records with a `text` and its PII `spans`, each with `kind`, `start` and `end`.

    A text has up to three sentences, so a value's context may include cues for adjacent values.
    """
    rng = random.Random(seed)

    def expand_symbol(symbol: str) -> str:
        if symbol in _CASE_CONVERTERS:
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
            return _CASE_CONVERTERS[symbol](word)
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    def sample_filler_words() -> list[str]:
        return rng.choices(_FILLER_WORDS, k=rng.randint(0, 6))

    def generate_example() -> dict:
        text, spans = "", []
        for kind, formats, contexts in rng.choices(_EXAMPLE_SPECS, k=rng.randint(1, 3)):
            value = _with_check_digits("".join(map(expand_symbol, rng.choice(formats))))
            prefix, suffix = rng.choice(contexts).split("{}")
            text += " also " * bool(text) + " ".join([*sample_filler_words(), prefix])
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += value + " ".join([suffix, *sample_filler_words()])
        return {"text": text, "spans": spans}

    return [generate_example() for _ in range(count)]
