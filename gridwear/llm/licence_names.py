"""Column expressions for finding licence names in a paragraph.

Many names are substrings of others, such as "Attribution" in "Attribution-NonCommercial". The
longest matching name is used, so a restrictive licence is never mistaken for a permissive variant.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
)

from gridwear.llm.columns import nested_lit
from gridwear.llm.licence_templates import FAMILIES

# Words that may appear between a negation and a licence name without ending the negation's scope.
_LINKING_WORDS = (
    """a an any be been by covered the this under terms of licensed released distributed
    available published provided offered subject to gnu""".split()
)
_NEGATION_PATTERN = f"(?:not|n t|never|no longer|neither|nor)(?: (?:{'|'.join(_LINKING_WORDS)})){{0,8}}?"
# An NC, ND or SA modifier rules out plain CC BY, even if its full spelling is not recognised.
_CC_MODIFIER_PATTERN = r"(?:(?:nc|nd|sa)\b|non? ?(?:com|deriv)|share ?a)"
_CC_VERSION_PATTERN = rf"(?<=attribution )\d \d (?:international |unported |generic )?(?={_CC_MODIFIER_PATTERN})"


def _normalize_name(name: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", name.lower()))


_FAMILY_BY_NAME = {
    _normalize_name(name): family
    for family, spec in FAMILIES.items()
    for name in spec.names
}
_LICENCE_NAME_PATTERN = "|".join(
    f"{name}(?! {_CC_MODIFIER_PATTERN})" if _FAMILY_BY_NAME[name] == "cc-by" else name
    for name in sorted(_FAMILY_BY_NAME, key=len, reverse=True)
)


def tokenize_paragraph(paragraph: Column) -> Column:
    """Split a paragraph into lowercase words, normalizing "licence" to "license"."""
    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def find_licence_mentions(paragraph: Column) -> Column:
    """Return the non-negated families (`named`) and whether a name starts the text (`opens`)."""
    text = regexp_replace(
        array_join(tokenize_paragraph(paragraph), " "), _CC_VERSION_PATTERN, ""
    )
    mentions = regexp_extract_all(
        text, lit(rf"\b(?:{_NEGATION_PATTERN} )?(?:{_LICENCE_NAME_PATTERN})\b"), 0
    )
    families = transform(
        mentions,
        lambda mention: nested_lit(_FAMILY_BY_NAME, "map<string, string>")[mention],
    )
    return struct(
        array_compact(families).alias("named"),
        text.rlike(rf"^(?:the )?(?:{_LICENCE_NAME_PATTERN})\b").alias("opens"),
    )
