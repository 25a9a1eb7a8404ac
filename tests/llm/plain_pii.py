"""Plain Python reference implementation of the PII scan for a single ASCII text."""

from collections.abc import Iterator

import regex

from gridwear.llm import pii_candidates as patterns
from tests.llm import brute_force


def _passes_luhn(digits: str) -> bool:
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in terms) % 10 == 0
    )


def _passes_mod_97(code: str) -> bool:
    number = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return 15 <= len(code) <= 34 and int(number) % 97 == 1


def _extract_features(
    kind: str, value: str, left_context: str, right_context: str
) -> list[float]:
    def match_ratio(pattern: str) -> float:
        return len(regex.findall(pattern, value)) / len(value)

    digit_runs = regex.findall("[0-9]+", value)
    run_lengths = list(map(len, digit_runs)) or [0]
    cue_patterns = (
        patterns.CONTEXT_CUES[kind],
        patterns.NON_PII_CUES,
        """[=:] ?["']?$""",
    )
    return [
        patterns.PII_KINDS.index(kind),
        len(value),
        sum(run_lengths),
        *map(match_ratio, ("[0-9]", "[a-z]", "[A-Z]", "[0-9a-fA-F]")),
        *(sum(map(value.count, chars)) for chars in (*" .-/:", "([{")),
        match_ratio("[0-9]+|[a-z]+|[A-Z]+"),
        *(len(digit_runs), max(run_lengths), run_lengths[0], run_lengths[-1]),
        _passes_luhn("".join(digit_runs)),
        _passes_mod_97(regex.sub("[^0-9A-Z]", "", value)),
        *(bool(regex.search(shape, value)) for shape in patterns.SHAPE_PATTERNS),
        *(bool(regex.search(cue, left_context)) for cue in cue_patterns),
        bool(regex.search(patterns.UNIT_PATTERN, right_context)),
    ]


def _generate_candidates(text: str) -> Iterator[tuple[str, int, int, list[float]]]:
    """Yield every match of every loose generator, skipping the generators' prefilter patterns."""
    for kind, pattern, _ in patterns.LOOSE_GENERATORS:
        gaps = regex.split(pattern, text)
        left_context = None
        for match, gap, next_gap in zip(regex.finditer(pattern, text), gaps, gaps[1:]):
            if left_context is None or not regex.fullmatch(
                r"(?i)\s*[,;/|]?\s*((and|or)\s+)?", gap
            ):
                left_context = gap[-patterns.CONTEXT_CHARS :].lower()
            right_context = next_gap[: patterns.CONTEXT_CHARS].lower()
            yield kind, *match.span(), _extract_features(
                kind, match[0], left_context, right_context
            )


def predict_spans(model, text: str) -> dict[tuple[str, int, int], float]:
    """Return the probability of each span a fitted model reports, keyed by (kind, start, end)."""
    base_spans = dict.fromkeys(brute_force.base_spans(text), 1.0)
    accepted = dict(base_spans)
    for kind, start, end, features in _generate_candidates(text):
        probability = brute_force.boosted_probability(model.trees.trees, features)
        if probability >= model.thresholds[patterns.PII_KINDS.index(kind)]:
            accepted[kind, start, end] = min(
                probability, accepted.get((kind, start, end), 1)
            )
    predictions, max_end = {}, 0
    for span in sorted(
        accepted, key=lambda s: (s[1], -s[2], patterns.PII_KINDS.index(s[0]))
    ):
        if span in base_spans or span[2] > max_end:
            predictions[span] = accepted[span]
        max_end = max(max_end, span[2])
    return predictions
