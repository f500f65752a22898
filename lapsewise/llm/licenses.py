"""Detect licences in documents using the Dice coefficient over word bigrams, in pure Spark SQL.

A licence can appear anywhere in a text, so templates are compared with two kinds of candidate span:
consecutive sentences or lines (up to the whole text), and sliding windows of the template's word
count. A match must share most of a template's bigrams, so nearly all candidates are pruned using
only the positions of those bigrams. Each row is processed independently, without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.frames import null_to_empty, unwrap_columns, wrap_columns
from lapsewise.llm.license_texts import TEMPLATES, LicenseTemplate

# Templates are embedded in the query plan as literals, so limit their total size.
MAX_TEMPLATE_CHARS = 2_000_000

# A match nested in one at least this many times as long counts as a separate licence declaration.
_INSERT_RATIO = 4
_ROUNDING_TOLERANCE = 1e-9

# (pattern, replacement) pairs that normalise variants of the same licence: sentence endings,
# other punctuation, spelling, and the phrase that introduces the licence name.
_NORMALISATION_RULES = (
    (r"[.!?][\"')\]]*+\s", "\n"),
    (r"[^\p{L}\p{N}\n ]+", " "),
    (r"licence", "license"),
    (r"(?:released|distributed|published|available)\s+under", "licensed under"),
    (r"this\s+\w+\s+is\s+licensed\s+under", "licensed under"),
)
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^ *+(?:copyright ++(?:c ++)?|c ++)\d{4}\b.*?(?=%s|$)"
_HOLDER_TERMINATORS = ("all rights", "licensed", "released")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add columns with the licences detected in each row's ``text``.

    Each span is matched to its most similar template if their Dice coefficient is at least
    ``min_dice``. Conflicting overlaps are resolved in favour of the higher score. ``licenses``
    holds the sorted identifiers found; ``license`` and ``dice`` describe the best match, with ties
    broken alphabetically. Case, punctuation, line wrapping and the holder in a copyright line are
    ignored.

    If nothing matches, as with null or empty text, ``licenses`` is empty and the other two are
    null. Texts are never truncated, and duplicate rows are scanned too. Existing columns with an
    output name are overwritten and others pass through. Empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    license_bigrams = _template_bigrams(docs.sparkSession, templates)
    vocabulary = sorted(
        {bigram for _, bigrams in license_bigrams for bigram in bigrams}
    )
    leading_bigrams = sorted({bigrams[0] for _, bigrams in license_bigrams if bigrams})
    template_structs = F.array(
        *(
            _template_struct(name, bigrams, min_dice)
            for name, bigrams in license_bigrams
        )
    )

    def scan(text: Column, bigrams: Column) -> Column:
        def filter_templates(shared: Column) -> Column:
            return F.filter(
                template_structs,
                lambda template: F.size(F.array_intersect(template["bigrams"], shared))
                >= template["min_shared"],
            )

        shared = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return _let(
            _let(shared, filter_templates),
            lambda candidates: _find_matches(text, bigrams, candidates, min_dice),
        )

    matches = _let(
        _normalise(null_to_empty("text"), leading_bigrams),
        lambda text: _let(_bigrams(text), lambda bigrams: scan(text, bigrams)),
    )
    best_match = F.array_min("matches")
    return unwrap_columns(
        wrap_columns(docs, matches=_suppress_overlapping_matches(matches)),
        license=best_match["license"],
        dice=-best_match["negated_dice"],
        licenses=F.sort_array(F.array_distinct("matches.license")),
    )


def _template_struct(name: str, bigrams: list[str], min_dice: float) -> Column:
    """Build a template struct with a match's minimum shared and maximum distinct bigram counts."""
    distinct = sorted(set(bigrams))
    ratio = min_dice / (2 - min_dice)
    return F.struct(
        F.lit(name).alias("license"),
        _literal_array(distinct).alias("bigrams"),
        F.lit(len(bigrams)).alias("length"),
        F.lit(int(len(distinct) * ratio - _ROUNDING_TOLERANCE) + 1).alias("min_shared"),
        F.lit(len(distinct) / ratio + _ROUNDING_TOLERANCE).alias("max_size"),
    )


def _find_matches(
    text: Column, bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return the spans scoring at least ``min_dice``, each with its best-matching template."""

    def find_candidate_spans(sentences: Column) -> Column:
        def find_template_spans(template: Column) -> Column:
            return _let(
                _indices_where(
                    bigrams,
                    lambda bigram: F.array_contains(template["bigrams"], bigram),
                ),
                lambda hits: F.concat(
                    _candidate_sentence_spans(bigrams, sentences, template, hits),
                    F.filter(
                        _candidate_word_windows(bigrams, template, hits),
                        lambda window: _dice_coefficient(
                            _bigrams_in_span(bigrams, window), template
                        )
                        >= min_dice,
                    ),
                ),
            )

        return F.flatten(F.transform(templates, find_template_spans))

    def find_best_match(span: Column) -> Column:
        def score_template(span_bigrams: Column, template: Column) -> Column:
            return F.struct(
                (-_dice_coefficient(span_bigrams, template)).alias("negated_dice"),
                template["license"].alias("license"),
                (span["end"] - span["start"]).alias("length"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return _let(
            _bigrams_in_span(bigrams, span),
            lambda span_bigrams: F.array_min(
                F.transform(
                    templates, lambda template: score_template(span_bigrams, template)
                )
            ),
        )

    scored = F.transform(
        _let(_sentence_spans(text), find_candidate_spans), find_best_match
    )
    matches = F.filter(scored, lambda match: -match["negated_dice"] >= min_dice)
    return F.when(F.size(templates) > 0, matches).otherwise(F.array())


def _candidate_sentence_spans(
    bigrams: Column, sentences: Column, template: Column, hits: Column
) -> Column:
    """Return spans of consecutive sentences with enough ``hits`` (positions of template bigrams).

    Leading and trailing sentences without a hit are excluded, as they could only lower the score.
    """

    def get_sentence_start(hit: Column) -> Column:
        return F.get(sentences, hit)["start"]

    def build_spans_from_hit(hit: Column, index: Column) -> Column:
        start = get_sentence_start(hit)

        def grow_length(length: Column, next_length: Column) -> Column:
            """Double the length until distinct bigrams exceed the limit; duplicates don't count."""
            within_limit = (
                F.size(_bigrams_in_span(bigrams, _span(start, start + length)))
                <= template["max_size"]
            )
            can_grow = (2 * length == next_length) & (start + length < F.size(bigrams))
            return F.when(can_grow & within_limit, next_length).otherwise(length)

        def build_spans_up_to(max_length: Column) -> Column:
            last_hits = F.slice(hits, index + template["min_shared"], max_length)
            ends = F.array_distinct(
                F.transform(last_hits, lambda last_hit: sentences[last_hit + 1]["end"])
            )
            ends = F.filter(ends, lambda end: end <= start + max_length)
            return F.transform(ends, lambda end: _span(start, end))

        max_length = F.aggregate(
            F.lit([1 << power for power in range(1, 31)]), F.lit(1), grow_length
        )
        sentence_has_prior_hit = get_sentence_start(F.get(hits, index - 1)) == start
        return F.when(sentence_has_prior_hit, F.array()).otherwise(
            _let(max_length, build_spans_up_to)
        )

    return F.flatten(F.transform(hits, build_spans_from_hit))


def _candidate_word_windows(bigrams: Column, template: Column, hits: Column) -> Column:
    """Return template-length sliding windows with enough ``hits``, enumerated by first hit."""
    length = template["length"]

    def build_windows_from_hit(hit: Column, index: Column) -> Column:
        last_required_hit = F.get(hits, index + template["min_shared"] - 1)
        min_start = F.greatest(
            F.get(hits, index - 1) + 1, last_required_hit - length + 1, F.lit(0)
        )
        max_start = F.least(hit, F.size(bigrams) - length)
        spans = F.transform(
            F.sequence(min_start, max_start), lambda start: _span(start, start + length)
        )
        return F.when(
            last_required_hit.isNotNull() & (min_start <= max_start), spans
        ).otherwise(F.array())

    return F.flatten(F.transform(hits, build_windows_from_hit))


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Return matches by descending score, dropping those made redundant by a better overlap.

    For example, most of a BSD 3-Clause text also matches BSD 2-Clause, which is a false positive.
    """

    def contains(outer: Column, inner: Column) -> Column:
        return (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])

    def add_if_no_conflict(accepted: Column, match: Column) -> Column:
        def conflicts_with(better: Column) -> Column:
            overlaps = (better["start"] < match["end"]) & (
                match["start"] < better["end"]
            )
            is_short = _INSERT_RATIO * match["length"] <= better["length"]
            is_separate_declaration = contains(match, better) | (
                contains(better, match) & is_short
            )
            return overlaps & (
                (better["license"] == match["license"]) | ~is_separate_declaration
            )

        return F.when(F.exists(accepted, conflicts_with), accepted).otherwise(
            F.concat(accepted, F.array(match))
        )

    fields = "negated_dice: double, license: string, length: int, start: int, end: int"
    return F.aggregate(
        F.sort_array(matches),
        F.array().cast(f"array<struct<{fields}>>"),
        add_if_no_conflict,
    )


def _dice_coefficient(bigrams: Column, template: Column) -> Column:
    shared_count = F.size(F.array_intersect(bigrams, template["bigrams"]))
    return 2 * shared_count / (F.size(bigrams) + F.size(template["bigrams"]))


def _normalise(text: Column, leading_bigrams: Sequence[str] = ()) -> Column:
    """Normalise text to lowercase words with one sentence per line, and strip copyright holders.

    Any of the ``leading_bigrams`` also terminates a holder's name.
    """
    text = F.lower(text)
    terminator_pattern = "|".join(
        phrase.replace(" ", r"\s+")
        for phrase in (*_HOLDER_TERMINATORS, *leading_bigrams)
    )
    for pattern, replacement in (
        *_NORMALISATION_RULES,
        (_COPYRIGHT_HOLDER_PATTERN % terminator_pattern, ""),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _bigrams(text: Column) -> Column:
    """Extract word bigrams from normalised text, indexed by the position of their first word."""
    single_spaced = F.regexp_replace(F.concat(F.lit(" "), text), r"\s{2,}|\n", " ")
    return F.regexp_extract_all(single_spaced, F.lit(r" (?=([^ ]++ [^ ]++))"), 1)


def _sentence_spans(text: Column) -> Column:
    """Return the span of the enclosing sentence or line for each word of normalised text."""

    def expand_to_words(starts: Column) -> Column:
        def repeat_span(start: Column, index: Column) -> Column:
            return F.array_repeat(
                _span(start, starts[index + 1] - 1), starts[index + 1] - start
            )

        return F.flatten(
            F.transform(F.slice(starts, 1, F.size(starts) - 1), repeat_span)
        )

    separators = F.regexp_extract_all(
        F.concat(F.lit("\n"), text, F.lit("\n")), F.lit(r"\s+"), 0
    )
    return _let(
        _indices_where(separators, lambda sep: sep.contains("\n")), expand_to_words
    )


def _span(start: Column, end: Column) -> Column:
    """Build a span struct from the positions of its first and last words."""
    return F.struct(start.alias("start"), end.alias("end"))


def _bigrams_in_span(bigrams: Column, span: Column) -> Column:
    return F.array_distinct(
        F.slice(bigrams, span["start"] + 1, span["end"] - span["start"])
    )


def _indices_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[tuple[str, list[str]]]:
    """Return each template's licence and bigrams, using the same expressions as for documents."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    texts = F.lit([template.text for template in templates])
    bigrams_col = F.transform(texts, lambda text: _bigrams(_normalise(text)))
    (bigram_lists,) = (
        spark.range(0, 1, numPartitions=1).select(bigrams_col.alias("bigrams")).first()
    )
    return [
        (template.license, bigrams)
        for template, bigrams in zip(templates, bigram_lists)
    ]


def _literal_array(bigrams: Sequence[str]) -> Column:
    """Build a constant array, sent to the JVM as one string rather than element by element."""
    return F.split(F.lit(",".join(bigrams)), ",")
