"""Scan documents for licence notices using prioritised rules and built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from furlong.llm.frames import array_literal, bind_once
from furlong.llm.license_rules import RULES, Rule

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

RULE_TYPE = (
    "struct<label:string,keywords:array<string>,pattern:string,priority:int,confidence:double,"
    "is_base:boolean,rank:int>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licence notices in each document.

    Returns one row per input row with ``doc_id``, ``n_words``, ``base_matches``, ``detections``
    and ``score``.

    Text is tokenised into runs of digits, letters and non-ASCII characters, with A to Z lowercased.
    A rule is applied only if the text contains one of its keywords. ``detections`` holds the
    matches left after overlap resolution: nested matches are suppressed, and for partially
    overlapping or identical spans the higher priority wins, then the earlier match.
    ``base_matches`` holds all base rule matches, including suppressed ones. Each match has
    ``label``, ``start`` and ``end`` (zero-based word offsets, end exclusive) and ``confidence``.
    ``score`` is the highest detection confidence, or 0 if there are no detections.

    Rows are scanned independently without a shuffle, so null ids and duplicate rows are supported.
    Null text is treated as empty, and other columns are ignored.
    """
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    scan_result = bind_once(
        words,
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            _matches(words, rules).alias("matches"),
        ),
    )
    base_matches = F.filter("matches", lambda match: match["is_base"])
    detections = F.filter(
        _resolve_overlaps(col("matches")), lambda match: match["label"].isNotNull()
    )
    # Use a generator so the scan runs once, regardless of downstream filters and projections.
    return (
        docs.select("doc_id", inline(array(scan_result)))
        .select(
            "doc_id",
            "n_words",
            transform(base_matches, _to_detection).alias("base_matches"),
            transform(detections, _to_detection).alias("detections"),
        )
        .withColumn("score", coalesce(array_max("detections.confidence"), lit(0.0)))
    )


def _to_indexed_pattern(pattern: str) -> str:
    """Convert a rule pattern to match indexed text of the form ``<0>first<1>second<``.

    Spark's regex extraction does not return offsets, so they are embedded in the matched text.
    """
    body = pattern.replace(" ", r"(?:<\d+>)").replace("_", "[^<]+")
    return rf"<\d+>(?:{body})(?=<)"


def _matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all rule matches, sorted by start offset, descending length, then rule rank."""
    ranked_rules = sorted(rules, key=lambda rule: -rule.priority)
    entries = [
        asdict(rule) | {"pattern": _to_indexed_pattern(rule.pattern), "rank": rank}
        for rank, rule in enumerate(ranked_rules)
    ]
    rule_array = array_literal(entries, f"array<{RULE_TYPE}>")
    keywords = array_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )

    def apply_candidate_rules(doc_keywords: Column) -> Column:
        indexed_words = transform(
            words, lambda word, i: concat(lit("<"), i, lit(">"), word)
        )
        indexed_text = concat(array_join(indexed_words, ""), lit("<"))
        text = translate(indexed_text, ascii_uppercase, ascii_lowercase)
        candidates = F.filter(
            rule_array, lambda rule: arrays_overlap(rule["keywords"], doc_keywords)
        )
        matches = bind_once(
            text,
            lambda text: transform(candidates, lambda rule: _apply_rule(rule, text)),
        )
        return when(size(doc_keywords) > 0, sort_array(flatten(matches))).otherwise(
            array()
        )

    lowercase_words = transform(words, lambda word: lower(word))
    return bind_once(array_intersect(lowercase_words, keywords), apply_candidate_rules)


def _apply_rule(rule: Column, text: Column) -> Column:
    def parse_match(match: Column) -> Column:
        first_index = regexp_extract(match, r"^<(\d+)>", 1).cast("long")
        last_index = regexp_extract(match, r"<(\d+)>[^<]*$", 1).cast("long")
        return struct(
            first_index.alias("start"),
            (-last_index).alias("longest_first"),
            rule["rank"].alias("rank"),
            (last_index + 1).alias("end"),
            *(
                rule[name].alias(name)
                for name in ("label", "priority", "confidence", "is_base")
            ),
        )

    return transform(regexp_extract_all(text, rule["pattern"], 0), parse_match)


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps in sorted matches by comparing each with the last accepted match."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        is_disjoint = last.isNull() | (match["start"] >= last["end"])
        replaces_last = (match["end"] > last["end"]) & (
            match["priority"] > last["priority"]
        )
        return (
            when(is_disjoint, concat(acc, array(match)))
            .when(replaces_last, concat(F.slice(acc, 1, size(acc) - 1), array(match)))
            .otherwise(acc)
        )

    return aggregate(matches, F.slice(matches, 1, 0), merge_match)


def _to_detection(match: Column) -> Column:
    return struct(
        *(match[name].alias(name) for name in ("label", "start", "end", "confidence"))
    )
