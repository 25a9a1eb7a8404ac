"""Licence notice detection in documents, using only built-in Spark functions.

A sparse logistic regression over word unigrams and bigrams classifies each paragraph as a licence
family, an unknown licence or no licence. A predicted family is reported only if the paragraph also
matches one of that family's templates: most of a sentence from its text, or a name that is neither
negated nor part of a longer name. The model is embedded in the query plan as a literal, so a scan
is a single projection with no shuffle.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    col,
    concat,
    exp,
    explode,
    flatten,
    greatest,
    length,
    lit,
    nvl,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridwear.functions.numbers import double_lit
from gridwear.llm.columns import (
    nested_lit,
    create_literal_df,
    let,
    sanitize_text,
    with_struct_fields,
)
from gridwear.llm.licence_names import find_licence_mentions, tokenize_paragraph
from gridwear.llm.licence_templates import (
    FAMILIES,
    NO_LICENCE,
    UNKNOWN,
    generate_training_paragraphs,
)
from gridwear.llm.softmax import fit_temperature, fit_softmax, softmax
from gridwear.llm.tables import bounded_sample

CLASSES = (NO_LICENCE, UNKNOWN, *FAMILIES)
# Kept low because two licences in one paragraph split the probability mass, often unevenly.
MIN_FAMILY_PROBABILITY = 0.01
MIN_TEMPLATE_OVERLAP = 0.8
FALSE_POSITIVE_RATE = 0.002

# Split paragraphs after a line that ends a sentence, or before a line without letters or digits.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?\n]\r?\n)|(?=[^\n\p{L}\p{N}]*+\n))"
# Clauses in a full licence text are identified by "this License" or by a term definition.
_CLAUSE_PATTERN = (
    r"""[Tt]his\W+(?:Public\W+)?License|THIS\W+LICENSE|["”]\s+(?:shall\s+)?mean"""
)
_CLAUSE_WINDOW = 12
_DECLARATION_PATTERN = (
    r"(?i)(?:licen[cs]ed|released|distributed|available)\W+under|licen[cs]e[\w-]*+:"
)
_LEGAL_TERMS_PATTERN = r"(?i)licen[cs]|copyright|rights|permi[st]|warrant|redistribut|commons|public domain"


def _split_paragraphs(text: Column) -> Column:
    return split(text, _PARAGRAPH_BREAK_PATTERN)


def _word_hashes(paragraph: Column) -> Column:
    return transform(tokenize_paragraph(paragraph), lambda word: xxhash64(word))


def _bigrams(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)), lambda word, i: xxhash64(words[i], word)
    )


def _ngrams(paragraph: Column) -> Column:
    return let(_word_hashes(paragraph), lambda words: concat(words, _bigrams(words)))


def _template_ngrams(template: Column) -> Column:
    return let(_word_hashes(template), _bigrams)


def _drop_incidental_notices(notices: Column, paragraphs: Column) -> Column:
    """Drop non-explicit notices near licence clauses if the document has an explicit notice."""

    def filter_notices(is_clause: Column) -> Column:
        def should_keep(notice: Column) -> Column:
            start = greatest(notice.paragraph - _CLAUSE_WINDOW, lit(0))
            window = F.slice(
                is_clause, start + 1, notice.paragraph - start + _CLAUSE_WINDOW + 1
            )
            return notice.is_explicit | ~array_contains(window, True)

        return F.filter(notices, should_keep)

    is_mixed = size(array_distinct(notices.is_explicit)) > 1
    clause_flags = transform(paragraphs, lambda text: text.rlike(_CLAUSE_PATTERN))
    filtered = when(is_mixed, let(clause_flags, filter_notices)).otherwise(notices)
    return transform(filtered, lambda notice: notice.dropFields("is_explicit"))


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
        )

    exp_logits = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda z: exp(z - max_logit)),
    )
    return let(exp_logits, normalize)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier: calibrated weights by n-gram hash and class, plus sentence templates.

    Each class's templates are stored as bigram hashes. A paragraph is a notice if its total
    probability across all licence classes exceeds `notice_probability`.
    """

    weights: dict[int, list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    notice_probability: float
    held_out_accuracy: float

    def scan(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the columns `licences` (sorted families in each text) and `notices`.

        Each notice contains its 0-based `paragraph` index, its `family`, that family's
        `probability` and `template_share`, the fraction of the best-matching template found in the
        paragraph. A paragraph may have multiple notices. A notice that matches no template has the
        family "unknown". A full licence text reports its own family, not those it references.

        Every paragraph is scanned, regardless of text length. Null and empty texts produce empty
        arrays, and no rows are dropped.
        """

        def summarize(notices: Column) -> Column:
            families = array_sort(array_distinct(notices.family))
            return struct(families.alias("licences"), notices.alias("notices"))

        paragraphs = _split_paragraphs(sanitize_text(text_col))
        paragraph_notices = transform(
            paragraphs,
            lambda text, i: let(
                _ngrams(text), lambda ngrams: self._notices(text, ngrams, i)
            ),
        )
        notices = flatten(array_compact(paragraph_notices))
        filtered = let(
            notices, lambda candidates: _drop_incidental_notices(candidates, paragraphs)
        )
        return with_struct_fields(documents, let(filtered, summarize))

    def _logits(self, ngrams: Column) -> Column:
        # Spark map lookups are linear scans, so hash-partition the weights into many small maps.
        buckets = [{} for _ in range(2 * len(self.weights) + 1)]
        for ngram, weights in self.weights.items():
            buckets[ngram % len(buckets)][ngram] = weights
        weight_table = nested_lit(buckets, "array<map<string, array<double>>>").cast(
            "array<map<long, array<double>>>"
        )

        def lookup_weights(ngram: Column) -> Column:
            return weight_table[pmod(ngram, lit(len(buckets)))][ngram]

        return aggregate(
            array_distinct(
                F.filter(ngrams, lambda ngram: lookup_weights(ngram).isNotNull())
            ),
            nested_lit(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(acc, lookup_weights(ngram), lambda a, b: a + b),
        )

    def _notices(self, text: Column, ngrams: Column, paragraph: Column) -> Column:
        """Return the notices in one paragraph, or null if it is not classified as a notice."""
        templates = nested_lit(self.templates, "array<array<array<long>>>")

        def build_notice(
            family: Column, probability: Column, overlap: Column, is_explicit: Column
        ) -> Column:
            return struct(
                paragraph.alias("paragraph"),
                family.alias("family"),
                probability.alias("probability"),
                overlap.alias("template_share"),
                is_explicit.alias("is_explicit"),
            )

        def compute_overlap(sentence: Column) -> Column:
            return size(array_intersect(ngrams, sentence)) / size(sentence)

        def confirm_predictions(probs: Column, mentions: Column) -> Column:
            is_declaration = (
                mentions.opens | text.rlike(_DECLARATION_PATTERN)
            ) & ~text.rlike(_CLAUSE_PATTERN)

            def score_family(probability: Column, class_index: Column) -> Column:
                family = lit(list(CLASSES))[class_index]
                text_overlap = nvl(
                    array_max(transform(templates[class_index], compute_overlap)),
                    lit(0.0),
                )
                overlap = greatest(
                    text_overlap, array_contains(mentions.named, family).cast("double")
                )
                notice = build_notice(
                    family,
                    probability,
                    overlap,
                    (text_overlap >= MIN_TEMPLATE_OVERLAP) | is_declaration,
                )
                return when(probability >= MIN_FAMILY_PROBABILITY, notice)

            predicted = transform(probs, score_family)
            confirmed = F.filter(
                predicted, lambda notice: notice.template_share >= MIN_TEMPLATE_OVERLAP
            )
            unknown = build_notice(
                lit(UNKNOWN), 1 - probs[0], double_lit(None), is_declaration
            )
            return let(
                confirmed, lambda c: when(size(c) > 0, c).otherwise(array(unknown))
            )

        def classify(probs: Column) -> Column:
            notices = let(
                find_licence_mentions(text),
                lambda mentions: confirm_predictions(probs, mentions),
            )
            return when(1 - probs[0] > self.notice_probability, notices)

        return let(let(self._logits(ngrams), _softmax), classify)


def _sample_background_paragraphs(
    documents: DataFrame, text_col: str, count: int, max_chars: int
) -> list[str]:
    """Sample up to `count` paragraphs of at most `max_chars` characters with no legal terms."""
    texts = bounded_sample(
        documents.select(sanitize_text(text_col).alias("text")), count, "text"
    )
    text = col("text")
    paragraphs = texts.select(explode(_split_paragraphs(text)).alias("text")).distinct()
    candidates = paragraphs.filter(
        (length(text) <= max_chars) & ~text.rlike(_LEGAL_TERMS_PATTERN)
    )
    return [
        row.text for row in candidates.orderBy(xxhash64(text)).limit(count).collect()
    ]


def fit_licence_model(
    documents: DataFrame,
    text_col: str = "text",
    *,
    examples: int = 4000,
    background: int = 500,
    background_chars: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Fit a model on `examples` paragraphs generated from the templates and from corpus text.

    Up to `background` paragraphs of at most `background_chars` characters are sampled from
    `documents` as examples of non-licence text; this sample may be empty. A quarter of the examples
    is held out to calibrate the temperature and the notice threshold, which is set so that at most
    `FALSE_POSITIVE_RATE` of the negative examples exceed it.
    """
    spark = documents.sparkSession
    background_texts = _sample_background_paragraphs(
        documents, text_col, background, background_chars
    )

    def featurize(records: list[dict], ngram_fn) -> list:
        df = create_literal_df(spark, records, "text string, labels array<string>")
        return df.select("labels", array_distinct(ngram_fn(col("text")))).collect()

    vocab_examples = featurize(
        generate_training_paragraphs(examples, [], seed), _ngrams
    )
    counts = Counter(ngram for _, ngrams in vocab_examples for ngram in ngrams)
    feature_index = {
        ngram: i for i, ngram in enumerate((g for g in counts if counts[g] >= 3), 1)
    }
    labelled = featurize(
        generate_training_paragraphs(examples, background_texts, seed), _ngrams
    )
    rows = [
        [0, *(feature_index[ngram] for ngram in ngrams if ngram in feature_index)]
        for _, ngrams in labelled
    ]
    targets = np.array(
        [[(name in labels) / len(labels) for name in CLASSES] for labels, _ in labelled]
    )

    num_val = len(rows) // 4
    weights = fit_softmax(rows[num_val:], targets[num_val:], len(feature_index) + 1)
    logits = np.array([weights[row].sum(axis=0) for row in rows[:num_val]])
    val_targets = targets[:num_val]
    temperature = fit_temperature(logits, val_targets)
    negative_scores = 1 - softmax(logits / temperature)[val_targets[:, 0] == 1, 0]
    weights = (weights / temperature).round(4)

    template_records = [
        {"text": t, "labels": [name]}
        for name, f in FAMILIES.items()
        for t in f.sentences
    ]
    templates = featurize(template_records, _template_ngrams)
    return LicenceModel(
        weights={
            ngram: weights[i].tolist()
            for ngram, i in feature_index.items()
            if weights[i].any()
        },
        intercepts=weights[0].tolist(),
        templates=[
            [ngrams for labels, ngrams in templates if name in labels]
            for name in CLASSES
        ],
        notice_probability=max(
            0.5, float(np.quantile(negative_scores, 1 - FALSE_POSITIVE_RATE))
        ),
        held_out_accuracy=float(
            (val_targets[np.arange(num_val), logits.argmax(axis=1)] > 0).mean()
        ),
    )
