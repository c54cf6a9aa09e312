"""Licence detection by sentence matching.

The method is from German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). A text is split into normalised sentences, and each is
replaced by the ids of the known licence sentences that it matches. Ordered rules then rewrite
sequences of ids into licences. Only column expressions are used, so there is no shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import let, evaluate_once
from footfall.functions.text import contains_any
from footfall.llm.frames import select_texts
from footfall.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Placeholder for one or more unknown sentences, so that rules only match adjacent sentences.
_UNKNOWN_SENTENCE_TOKEN = "?"

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:[#;%*>!]++|//++|/\*++|--++|<!--)"
_LIST_NUMBER_PATTERN = r"(?m)^[ \t]*+\(?(?:\d{1,2}|[a-z])[.)](?=\s)"
# A sentence ends at a blank line or at punctuation followed by whitespace, except in an
# abbreviation or in a tag such as "License:".
_SENTENCE_END_PATTERN = (
    r"[.!?:](?<!\b(?:v|ver|inc|ltd|co)\.|identifier:|licen[sc]e:)\s"
    r"|\n[ \t\r]*+\n"
    r"|\n(?=\W{0,8}licen[sc]e:)"
)
# Applied in order to a lower-cased sentence.
_NORMALISATIONS = (
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]++", " "),
    (r"licenc", "licens"),
    (r"(?<=\d)\.0\b", ""),
    (r"\b(?:version|ver|v) (?=\d)", "v"),
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses``, and strictest ``license`` and ``category``.

    ``sentences`` lists the known licence sentences in text order, and ``unexplained`` those that
    no rule matched, such as parts of a modified licence. A text without a licence, including a
    null or empty one, yields an empty list and nulls. Ties within a category go to the name that
    sorts last. Duplicate rows and rows with a null id are all scanned.
    """
    lowercase_df = select_texts(docs).select(
        "doc_id", evaluate_once(F.lower("text")).alias("text")
    )
    sentence_ids = F.when(
        contains_any(F.col("text"), LICENSE_KEYWORDS),
        _encode_sentence_ids(F.col("text")),
    ).otherwise("")
    encoded_df = lowercase_df.select(
        "doc_id", evaluate_once(sentence_ids).alias("identifiers")
    )
    rewritten_df = encoded_df.withColumn(
        "rewritten", evaluate_once(_apply_license_rules(F.col("identifiers")))
    )

    licenses = F.sort_array(
        F.array_distinct(F.regexp_extract_all("rewritten", F.lit(r"=(\S+)")))
    )
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in LICENSE_RULES}
    rank_map = F.create_map(*[F.lit(value) for pair in ranks.items() for value in pair])
    ranked_licenses = F.transform(licenses, lambda name: F.struct(rank_map[name], name))
    strictest = F.array_max(ranked_licenses).cast("struct<rank int, license string>")
    sentence_id_pattern = F.lit(r"<([^>]+)>")
    return rewritten_df.select(
        "doc_id",
        strictest.license.alias("license"),
        F.get(F.lit(list(CATEGORIES)), strictest.rank).alias("category"),
        licenses.alias("licenses"),
        F.regexp_extract_all("identifiers", sentence_id_pattern).alias("sentences"),
        F.regexp_extract_all("rewritten", sentence_id_pattern).alias("unexplained"),
    )


def _encode_sentence_ids(text: Column) -> Column:
    """Encode the text as a string of sentence ids, such as ``?<mit-grant><mit-notice>?``."""
    stripped_text = F.regexp_replace(
        F.regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""), _LIST_NUMBER_PATTERN, ""
    )

    def encode_sentence(sentence: Column) -> Column:
        return (
            F.when(
                contains_any(sentence, LICENSE_KEYWORDS),
                let(_normalise_sentence(sentence), _match_known_sentences),
            )
            .when(sentence.rlike(r"\p{L}"), _UNKNOWN_SENTENCE_TOKEN)
            .otherwise("")
        )

    encoded = F.array_join(
        F.transform(F.split(stripped_text, _SENTENCE_END_PATTERN), encode_sentence), ""
    )
    return F.regexp_replace(
        encoded, rf"\{_UNKNOWN_SENTENCE_TOKEN}++", _UNKNOWN_SENTENCE_TOKEN
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_known_sentences(sentence: Column) -> Column:
    """Return the ids of all matching patterns, since one sentence may name several licences."""
    matches = [
        F.when(sentence.rlike(pattern), f"<{name}>")
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    matched_ids = F.nullif(F.concat_ws("", *matches), F.lit(""))
    return F.coalesce(
        F.when(~sentence.rlike(NEGATION_PATTERN), matched_ids),
        F.lit(_UNKNOWN_SENTENCE_TOKEN),
    )


def _apply_license_rules(sentence_ids: Column) -> Column:
    """Replace each sequence in ``sentence_ids`` that matches a rule with ``=license``."""
    rewritten = sentence_ids
    for rule in LICENSE_RULES:
        rewritten = F.regexp_replace(
            rewritten, _build_rule_pattern(rule), f"={rule.license} "
        )
    return F.when(sentence_ids.contains("<"), rewritten).otherwise("")


def _build_rule_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>)" + "?" * name.endswith("?")
        for name in rule.sentences.split()
    )
