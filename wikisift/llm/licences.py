"""Licence detection by the Dice coefficient of word bigrams, using only Spark SQL functions.

A passage with bigram set A matches a template with bigram set T if 2 |A ∩ T| / (|A| + |T|)
reaches a threshold. The overlap is bounded by |T| and by the number of the passage's bigrams in
the template vocabulary, so size filtering prunes nearly all passages, and most templates for the
rest. It is also bounded by the full text's overlap, so most texts are never split into passages.
The templates are embedded in the query plan as literals, so no join or shuffle is needed.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.llm.corpus import sanitized_text, with_struct_fields
from wikisift.llm.licence_templates import DEFAULT_TEMPLATES, Template

# Stripped before matching, because the copyright holder varies between copies of a licence.
_COPYRIGHT_HOLDER = r"\n[^\p{L}\n]{0,8}(?:copyright|\(c\)|©) ?(?:\(c\)|©|\d{4}).{0,120}?(?=all rights|\. |\r?\n)"
_NON_WORD_PATTERN = r"[^a-z0-9\n\p{L}\p{N}]+"
_TEMPLATES_TYPE = "array<struct<licence: string, bigrams: array<bigint>>>"
# A gap of 0 separates adjacent notices; a gap of 4 bigrams tolerates up to three changed words.
_SPAN_GAPS = (0, 4)


def with_licences(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the licences matched by each document's lines, paragraphs, spans or full text.

    A span is a run of template bigrams anywhere in the text, starting at the leading bigram of any
    template. This detects a notice within a line without matching a bare licence name. Case,
    punctuation, the spelling of "licence" and copyright holder statements are ignored. Each
    passage contributes only its best-matching template.

    - ``licences``: all detected licences, sorted alphabetically; empty if none match or the text is null.
    - ``licence`` and ``dice``: the best match and its coefficient, or nulls. Ties go to the licence
      that sorts first.

    Each row is scored independently on its full text, regardless of id, so duplicate rows get
    identical results and empty input gives empty output. Existing columns are preserved unless
    they share a name with an output column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")

    def summarise_matches(matches: Column) -> Column:
        return F.struct(
            F.array_min(matches).licence.alias("licence"),
            (-F.array_min(matches).loss).alias("dice"),
            F.coalesce(
                F.array_sort(F.array_distinct(matches.licence)), F.array()
            ).alias("licences"),
        )

    matcher = _TemplateMatcher(
        _prepare_templates(documents.sparkSession, templates), threshold
    )
    return with_struct_fields(
        documents,
        _let(
            _let(_normalise_text(sanitized_text()), matcher.matches), summarise_matches
        ),
    )


class _TemplateMatcher:
    """Builds the expressions that compare a text with the prepared templates."""

    def __init__(self, templates: list[dict], threshold: float):
        deduplicated = [
            template | {"bigrams": sorted(set(template["bigrams"]))}
            for template in templates
        ]
        self._templates = F.from_json(F.lit(json.dumps(deduplicated)), _TEMPLATES_TYPE)
        self._vocabulary = sorted(
            {bigram for template in templates for bigram in template["bigrams"]}
        )
        self._openings = sorted(
            {bigram for template in templates for bigram in template["bigrams"][:1]}
        )
        self._threshold = threshold

    def matches(self, text: Column) -> Column:
        """Return ``(loss, licence)`` per matching passage of a normalised text, or null if there are no candidates."""

        def match_bigrams(bigrams: Column) -> Column:
            positions = F.transform(
                bigrams, lambda bigram, index: F.when(self._is_known(bigram), index + 1)
            )
            return _let(
                F.array_compact(positions), partial(match_known_positions, bigrams)
            )

        def match_known_positions(bigrams: Column, positions: Column) -> Column:
            known_bigrams = F.array_distinct(
                F.transform(positions, lambda position: F.element_at(bigrams, position))
            )
            spans = (
                self._stretches(bigrams, positions, max_gap) for max_gap in _SPAN_GAPS
            )
            passages = F.concat(
                F.transform(_lines_and_paragraphs(text), _bigrams),
                F.array(bigrams),
                *spans
            )
            return F.when(
                F.size(positions) > 0,
                _let(
                    _let(known_bigrams, self._candidates),
                    partial(match_passages, passages),
                ),
            )

        def match_passages(passages: Column, candidates: Column) -> Column:
            best_matches = F.transform(
                passages, lambda passage: self._best_match(passage, candidates)
            )
            return F.when(
                F.size(candidates) > 0,
                F.filter(best_matches, lambda match: -match.loss >= self._threshold),
            )

        return _let(_bigrams(text), match_bigrams)

    def _is_known(self, bigram: Column) -> Column:
        return bigram.isin(self._vocabulary)

    def _candidates(self, known_bigrams: Column) -> Column:
        """Return the templates that a passage could match, given the full text's in-vocabulary bigrams."""

        def is_candidate(template: Column) -> Column:
            def can_match(overlap: Column) -> Column:
                return (
                    _dice(overlap, overlap, F.size(template.bigrams)) >= self._threshold
                )

            return can_match(F.size(known_bigrams)) & _let(
                F.size(F.array_intersect(known_bigrams, template.bigrams)), can_match
            )

        return F.filter(self._templates, is_candidate)

    def _stretches(self, bigrams: Column, positions: Column, max_gap: int) -> Column:
        """Return the spans of ``bigrams`` with at most ``max_gap`` consecutive out-of-vocabulary bigrams.

        Each span is trimmed to start at the first bigram that begins a template, or dropped if it has none.
        """

        def find_boundaries(direction: int) -> Column:
            def is_boundary(position: Column, index: Column) -> Column:
                return F.coalesce(
                    F.abs(F.get(positions, index + direction) - position) > max_gap + 1,
                    F.lit(True),
                )

            return F.filter(positions, is_boundary)

        def trim_to_template_start(span: Column) -> Column:
            start = F.array_position(
                F.transform(span, lambda bigram: bigram.isin(self._openings)), True
            )
            return _let(
                start.cast("int"),
                lambda start: F.when(start > 0, F.slice(span, start, F.size(span))),
            )

        spans = F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda start, end: F.slice(bigrams, start, end - start + 1),
        )
        return F.array_compact(F.transform(spans, trim_to_template_start))

    def _best_match(self, passage: Column, candidates: Column) -> Column:
        """Return the passage's best match among the candidates that pass the size filter."""

        def score_candidates(size: Column, known_bigrams: Column) -> Column:
            """Find the best match for ``size`` distinct bigrams, of which ``known_bigrams`` occur in templates."""

            def passes_size_filter(template: Column) -> Column:
                template_size = F.size(template.bigrams)
                return (
                    _dice(
                        F.least(F.size(known_bigrams), template_size),
                        size,
                        template_size,
                    )
                    >= self._threshold
                )

            def score_template(template: Column) -> Column:
                overlap = F.size(F.array_intersect(template.bigrams, known_bigrams))
                loss = -_dice(overlap, size, F.size(template.bigrams))
                return F.struct(loss.alias("loss"), template.licence.alias("licence"))

            can_match = (
                _dice(F.size(known_bigrams), size, F.size(known_bigrams))
                >= self._threshold
            )
            return F.when(
                can_match,
                F.array_min(
                    F.transform(
                        F.filter(candidates, passes_size_filter), score_template
                    )
                ),
            )

        def match_distinct_bigrams(bigrams: Column) -> Column:
            return _let(
                F.filter(bigrams, self._is_known),
                partial(score_candidates, F.size(bigrams)),
            )

        return _let(F.array_distinct(passage), match_distinct_bigrams)


def _dice(overlap: Column, size: Column, other_size: Column) -> Column:
    return F.try_divide(2 * overlap, size + other_size)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _normalise_text(text: Column) -> Column:
    """Normalise text to lowercase words separated only by single spaces or line breaks."""
    padded = F.concat(F.lit("\n"), F.lower(text), F.lit("\n"))
    normalised = F.regexp_replace(
        F.regexp_replace(padded, _COPYRIGHT_HOLDER, "\n"), _NON_WORD_PATTERN, " "
    )
    for old, new in ((" \n", "\n"), ("\n ", "\n"), ("licenc", "licens")):
        normalised = F.replace(normalised, F.lit(old), F.lit(new))
    return normalised


def _lines_and_paragraphs(text: Column) -> Column:
    return F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, "\n\n")))


def _bigrams(passage: Column) -> Column:
    """Return the 64-bit hashes of a normalised passage's word bigrams, in order."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, index: F.xxhash64(F.get(words, index), word)
        )

    return _let(
        F.array_remove(F.split(F.replace(passage, F.lit("\n"), F.lit(" ")), " "), ""),
        hash_bigrams,
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Collect each template's licence and bigrams, computed with the same expressions used for documents."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(templates_json, "array<struct<licence: string, text: string>>")
        )
    )
    bigrams_df = templates_df.select(
        "licence", _bigrams(_normalise_text(sanitized_text())).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect()]
