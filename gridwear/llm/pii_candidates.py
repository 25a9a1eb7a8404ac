"""Column expressions that generate candidate PII spans and extract their features.

Every pattern runs in linear time and uses possessive or bounded quantifiers on its groups, so a
megabyte of digits can neither cause catastrophic backtracking nor overflow the regex engine's stack.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    greatest,
    left,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from gridwear.llm.columns import exclusive_scan, let

CONTEXT_CHARS = 32

# Month names, street suffixes, and titles that precede a person's name.
MONTHS = """January February March April May June July August September October November
    December""".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Terrace Square".split()
TITLES = "Mr Mrs Ms Mx Dr Prof Herr Frau Mme Sr Sra".split()


class CandidateGenerator(NamedTuple):
    """A PII kind, its regex, and a cheap prefilter (`needs`) that any text with a match must pass."""

    kind: str
    pattern: str
    needs: str


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
# Two capitals or digits close together, which distinguishes keys from long words.
_KEY_LIKE = "[A-Z0-9][A-Z0-9a-z]{0,3}[A-Z0-9]"
_MONTH = f"(?:{'|'.join(f'{name}|{name[:3]}[.]?' for name in MONTHS)})"
_DAY = r"\d\d?(?:st|nd|rd|th|\.)?"
_PROPER_NOUN = r"\p{Lu}[\p{L}'’-]{1,30}+"
_HOUSE_NUMBER = r"\d{1,5}[A-Za-z]?"
_STREET_NAME = rf"(?:(?:de|del|des|du|la) ){{0,2}}{_PROPER_NOUN}(?: {_PROPER_NOUN})?"
_NAME_PREFIX = rf"(?::|\b(?:{'|'.join(TITLES)})\.?|\bDear|name is) "
_LIST_SEPARATOR = r"(?i)\A\s*+[,;/|]?\s*+(?:(?:and|or)\s++)?\z"

# Matches of these generators are always treated as PII if they pass `is_valid`.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", r"\.[0-9]"),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]"),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+"),
)
# These favour recall over precision and may overlap; the classifier filters their matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "card_embedded", r"\d(?<!\d\d)\d{3}(?:[ .-]?\d{4}){3}(?!\d)", "[0-9]"
    ),
    CandidateGenerator(
        "card_embedded", r"\d(?<!\d\d)\d{3}[ .-]?\d{6}[ .-]?\d{5}(?!\d)", "[0-9]"
    ),
    CandidateGenerator(
        "phone_local", r"[\d(](?<![\w+].)[\d ()./-]{5,20}\d(?!\w)", "[0-9]"
    ),
    CandidateGenerator(
        "ssn", r"\d(?<![\w-].)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])", "[0-9]"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        "[A-Z][0-9]",
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "email_spelled",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[a-z\d-]++(?:{_DOT}[a-z\d-]++){{1,4}}",
        r"(?i)[\[({ ](?:at|@)[\])} ] ?[a-z\d-]++(?:\.[a-z\d-]| ?[\[({ ]dot)",
    ),
    CandidateGenerator(
        "secret",
        rf"(?<![\w+/-])(?=[\w+/-]{{20}})(?=[\w+/-]*?{_KEY_LIKE})[\w+/-]++={{0,2}}",
        _KEY_LIKE,
    ),
    CandidateGenerator(
        "secret", r"""[^\s"',;=:](?<=[=:] ?["']?.)[^\s"',;]{5,}+""", "[=:]"
    ),
    CandidateGenerator(
        "birth_date",
        r"\d(?<![\w./-].)\d{0,3}[./-]\d\d?[./-]\d{2,4}(?!\w|\.\d)",
        "[0-9]",
    ),
    CandidateGenerator(
        "birth_date",
        rf"(?<!\w)(?:{_DAY} (?:of )?{_MONTH}|{_MONTH} {_DAY}),? (?:19|20)\d\d(?!\w)",
        r" (?:19|20)\d\d",
    ),
    CandidateGenerator(
        "street_address",
        rf"(?=\d)(?<![\w.,/-]){_HOUSE_NUMBER},? (?:(?:rue|avenue|boulevard|chemin) {_STREET_NAME}"
        rf"|(?:(?:{_PROPER_NOUN}|\d{{1,3}}[a-z]{{2}}) ){{1,3}}(?:{'|'.join(STREET_TYPES)})(?!\w))",
        "[0-9]",
    ),
    CandidateGenerator(
        "street_address",
        rf"(?=\p{{Lu}})(?<![\p{{L}}-])(?:(?:Calle|Avenida|Paseo) {_STREET_NAME},?"
        rf"|[\p{{L}}-]{{2,40}}(?:(?: ?S|s)tr(?:aße|asse|\.)|weg|gasse|allee)) {_HOUSE_NUMBER}(?!\w)",
        " [0-9]",
    ),
    CandidateGenerator(
        "person_name",
        rf"(?=\p{{Lu}})(?<={_NAME_PREFIX})(?!(?:{'|'.join(TITLES)})\b)(?:\p{{Lu}}\. ){{0,2}}"
        rf"{_PROPER_NOUN}(?: (?:\p{{Lu}}\. |(?:van|von|de) )?{_PROPER_NOUN}){{0,2}}",
        rf" \p{{Lu}}(?<={_NAME_PREFIX}.)",
    ),
)
PII_KINDS = tuple(
    dict.fromkeys(generator.kind for generator in BASE_GENERATORS + LOOSE_GENERATORS)
)

# Context keywords that precede each loose kind, keywords that precede non-PII codes, and unit suffixes.
CONTEXT_CUES = {
    "card_embedded": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone_local": r"phone|\bt[eé]l|call|mobil|cell|fax|dial|contact|reach|whatsapp",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "ipv6": r"\bip|address|host|client",
    "email_spelled": "mail|write|contact|reach",
    "secret": r"(?:passw\w+|pwd|secret|token|key|bearer|credentials?)(?: is)?\W*$",
    "birth_date": r"\bborn\b|birth|\bd\.?o\.?b\b|\bgeb(?:oren|\.)|\bnée? le|naissance|\bnaci",
    "street_address": r"(?:\bat|\bto|add?resse?|direcci[oó]n)\W*$",
    "person_name": rf"\b(?:(?:{'|'.join(TITLES).lower()})\.?|dear|my name is|(?:patient|customer"
    r"|signed|attn|surname|(?<!file |host |brand |domain |product |company )name):) $",
}
NON_PII_CUES = (
    r"(?:order|invoice|isbn|sku|serial|version|build|commit|checksum|sha\d*|md5|hash|ticket|ref"
    r"|tracking|total|price|pages|date|uuid|\bid)(?: no| number)?\W*$"
)
UNIT_PATTERN = r"^ ?(?:%|€|\$|(?:km|kg|ms|bytes|euros?|dollars|people|units)\b)"
_DATE = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)?\d\d(?![./-]?\d))"
_YEARS = r"^\(?(?:1[5-9]|20)\d\d\D+(?:1[5-9]|20)\d\d"
_AMOUNT = r"^(?:[1-9]\d{0,2}(?:[ .]\d{3})++|\d++\.\d++)$"
_KEY_PREFIX = "^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|[sr]k[_-]|xox[abprs]-|eyJ)"
_TRUNK_PREFIX = r"^\(?0"
_ADDRESS_MARKS = r"(?i)\bdot\b|@|::"
_YEAR_FIRST = r"^(?:1[5-9]|20)\d\d "
_GENERIC_ADDRESSEE = r"^(?:Sir|Madam|Customer|Colleague|Friend|Member|Reader|User|Team|All|The|Unknown)s?\b"
SHAPE_PATTERNS = (
    _DATE,
    _YEARS,
    _AMOUNT,
    _KEY_PREFIX,
    _TRUNK_PREFIX,
    _ADDRESS_MARKS,
    _YEAR_FIRST,
    _GENERIC_ADDRESSEE,
)


def _keep_chars(value: Column, char_class: str) -> Column:
    return regexp_replace(value, f"[^{char_class}]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _passes_mod_97(code: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(code, lit(5)), left(code, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return when(F.length(code).between(15, 34), remainder == 1).otherwise(False)


def is_base(candidate: Column) -> Column:
    """Return whether a candidate comes from one of the base generators."""
    return candidate.kind < len(BASE_GENERATORS)


def is_valid(candidate: Column) -> Column:
    """Return whether a base candidate passes the validation for its kind."""
    value = candidate.value
    digits = _keep_chars(candidate.value, "0-9")
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(candidate.kind == PII_KINDS.index("ip"), octets_in_range)
        .when(candidate.kind == PII_KINDS.index("card"), let(digits, _passes_luhn))
        .when(
            candidate.kind == PII_KINDS.index("phone"), F.length(digits).between(9, 15)
        )
        .otherwise(True)
    )


def _locate_matches(found: Column) -> Column:
    """Compute the offsets of one generator's matches from a prefix sum of match and gap lengths.

    All items of a list, however long, share the left context of its first item.
    """
    values, gaps = found["values"], found.gaps
    segment_lengths = transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    list_starts = transform(
        gaps, lambda gap, i: when(gap.rlike(_LIST_SEPARATOR), 0).otherwise(i)
    )

    def build_candidate(offset: Column, i: Column, context_index: Column) -> Column:
        start = offset + F.length(gaps[i])
        return struct(
            start.alias("start"),
            found.kind.alias("kind"),
            (start + F.length(values[i])).alias("end"),
            values[i].alias("value"),
            lower(right(gaps[context_index], lit(CONTEXT_CHARS))).alias("before"),
            lower(left(gaps[i + 1], lit(CONTEXT_CHARS))).alias("after"),
        )

    offsets = let(
        segment_lengths, lambda lengths: exclusive_scan(lengths, lambda acc, x: acc + x)
    )
    context_indices = let(list_starts, lambda starts: exclusive_scan(starts, greatest))
    return let(
        context_indices,
        lambda indices: transform(
            offsets, lambda offset, i: build_candidate(offset, i, indices[i + 1])
        ),
    )


def candidates(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each generator, with offsets and context.

    `kind` is an index into `PII_KINDS`. `start` and `end` are zero-based code point offsets, with
    `end` exclusive.
    """

    def find_matches(generator: CandidateGenerator) -> Column:
        def with_gaps(values: Column) -> Column:
            kind = lit(PII_KINDS.index(generator.kind)).alias("kind")
            gaps = split(text, generator.pattern).alias("gaps")
            return when(size(values) > 0, struct(kind, values.alias("values"), gaps))

        values = regexp_extract_all(text, lit(generator.pattern), 0)
        return when(text.rlike(generator.needs), let(values, with_gaps))

    matches = array_compact(
        array(*map(find_matches, BASE_GENERATORS + LOOSE_GENERATORS))
    )
    return flatten(transform(matches, _locate_matches))


def features(candidate: Column) -> Column:
    """Return the format and context features of a loose candidate as an array of doubles."""
    value = candidate.value
    before = candidate.before
    length = F.length(candidate.value)
    digit_group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda g: F.length(g)
    )
    has_context_cue = coalesce(
        *(
            when(candidate.kind == PII_KINDS.index(kind), before.rlike(cue))
            for kind, cue in CONTEXT_CUES.items()
        )
    )
    feature_cols = [
        candidate.kind,
        length,
        F.length(_keep_chars(value, "0-9")),
        *(
            F.length(_keep_chars(value, char_class)) / length
            for char_class in ("0-9", "a-z", "A-Z", "0-9a-fA-F")
        ),
        *(
            F.length(_keep_chars(value, separator))
            for separator in (" ", ".", r"\-", "/", ":", r"(\[{")
        ),
        regexp_count(value, lit("[0-9]+|[a-z]+|[A-Z]+")) / length,
        size(digit_group_lengths),
        array_max(digit_group_lengths),
        *(try_element_at(digit_group_lengths, lit(index)) for index in (1, -1)),
        let(_keep_chars(value, "0-9"), _passes_luhn),
        let(_keep_chars(value, "0-9A-Z"), _passes_mod_97),
        *(value.rlike(pattern) for pattern in SHAPE_PATTERNS),
        has_context_cue,
        before.rlike(NON_PII_CUES),
        before.rlike("""[=:] ?["']?$"""),
        candidate.after.rlike(UNIT_PATTERN),
    ]
    return array(*(nvl(feature.cast("double"), lit(0.0)) for feature in feature_cols))
