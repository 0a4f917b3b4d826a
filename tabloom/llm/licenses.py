"""Licence detection by sentence matching (German, Manabe and Inoue 2010).

Each text is split into sentences, which are normalised and mapped to known licence sentence ids.
Ordered rules then consume sequences of ids, so a licence matches only if its clauses are contiguous
and in order. The scan is a single projection of built-in functions and needs no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabloom.errors import InputError
from tabloom.functions.columns import literal_array, literal_map
from tabloom.llm import license_rules
from tabloom.llm.documents import text_or_empty
from tabloom.llm.license_rules import CATEGORIES, PREAMBLE, LicenseRule

# Notices are line-wrapped, so a single newline does not end a sentence, but a line with no words
# does. Repeated punctuation such as "!!" is treated as emphasis. The delimiter also consumes
# everything up to the next letter, such as a clause number.
_SENTENCE_END = r"(?:[.!?](?<!\bv.|\binc.|\bltd.|[!?].)\s|:[ \t\r]*+\n|\n[^\p{L}\p{N}\n]*+\n)[^\p{L}©]*+"
_UNMATCHED_ID = "-"


@dataclass(frozen=True)
class Catalogue:
    """Sentence patterns keyed by id, licence rules and prefilter keywords.

    A sentence must contain at least one of `legal_words` to be matched.
    """

    sentences: Mapping[str, str] = field(
        default_factory=license_rules.SENTENCE_PATTERNS.copy
    )
    rules: Sequence[LicenseRule] = license_rules.RULES
    legal_words: Sequence[str] = license_rules.LICENSE_KEYWORDS

    def __post_init__(self) -> None:
        referenced_ids = {
            token.rstrip("?") for rule in self.rules for token in rule.sentences.split()
        }
        if unknown_ids := referenced_ids - self.sentences.keys():
            raise InputError(
                f"The rules name unknown sentences: {sorted(unknown_ids)}."
            )


def scan_licenses(docs: DataFrame, catalogue: Catalogue = Catalogue()) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses`` in text order and strictest ``category``.

    ``evidence`` lists the index and id of every matched sentence, including those no rule consumed.
    Matching ignores case, punctuation, comment markers and line wrapping.

    Texts are scanned in full. Null texts, empty texts and texts without a notice get no licences
    and the category ``none``. Duplicate rows and rows with a null id each produce a result. If two
    rules match the same sentences, the earlier takes precedence. Empty input returns no rows; other
    columns are ignored.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, map(text.contains, catalogue.legal_words))

    lowercased_df = docs.select("doc_id", lower(text_or_empty()).alias("text"))
    sentences = when(has_keyword(col("text")), split("text", _SENTENCE_END)).otherwise(
        array()
    )
    normalised = transform(
        sentences, lambda sentence: when(has_keyword(sentence), _normalise(sentence))
    )
    sentence_ids_df = lowercased_df.select(
        "doc_id",
        transform(
            normalised,
            lambda sentence: _match_sentence_ids(sentence, catalogue.sentences),
        ).alias("ids"),
    )
    matched_df = sentence_ids_df.select(
        "doc_id",
        _apply_rules(col("ids"), catalogue.rules).alias("licenses"),
        _build_evidence(col("ids")).alias("evidence"),
    )
    return matched_df.select(
        "doc_id",
        (size("licenses") > 0).alias("has_license"),
        "licenses",
        _strictest_category(col("licenses"), catalogue.rules).alias("category"),
        "evidence",
    )


def _normalise(sentence: Column) -> Column:
    normalised = replace(sentence, lit("licenc"), lit("licens"))
    normalised = replace(normalised, lit("©"), lit(" copyright "))
    return regexp_replace(normalised, r"[^\p{L}\p{N}]+", " ")


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of all matching patterns, ordered by position, or an empty array.

    A sentence can match several patterns if its lines were not split.
    """
    matches = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in patterns.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*matches), lambda match: match["place"] > 0)
    )["id"]
    return when(sentence.isNotNull(), matched_ids).otherwise(array())


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Concatenate the ids, replace each rule's matches, and return the distinct licences."""
    tokens = transform(
        sentence_ids,
        lambda ids: when(size(ids) > 0, array_join(ids, " ")).otherwise(_UNMATCHED_ID),
    )
    id_string = concat(lit(" "), array_join(tokens, " "), lit(" "))
    for rule in rules:
        pattern_parts = (
            rf"(?:\Q{token.rstrip('?')}\E ){'?' if token.endswith('?') else ''}"
            for token in f"{PREAMBLE} {rule.sentences}".split()
        )
        id_string = regexp_replace(
            id_string, "(?<= )" + "".join(pattern_parts), f"<{rule.license}> "
        )
    return array_distinct(regexp_extract_all(id_string, lit("<([^>]+)>")))


def _build_evidence(sentence_ids: Column) -> Column:
    def to_structs(ids: Column, index: Column) -> Column:
        return transform(
            ids,
            lambda sentence_id: struct(
                index.alias("sentence"), sentence_id.alias("id")
            ),
        )

    return flatten(transform(sentence_ids, to_structs))


def _strictest_category(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    ranks = literal_map(
        {rule.license: CATEGORIES.index(rule.category) for rule in rules}, "int"
    )
    min_rank = array_min(transform(licenses, lambda license_id: ranks[license_id]))
    return coalesce(get(literal_array(CATEGORIES, "string"), min_rank), lit("none"))
