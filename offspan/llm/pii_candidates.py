"""High-recall PII candidate generation and feature extraction.

Every pattern runs in linear time and without recursion, so no input can stall a task or cause a stack overflow. The
possessive quantifiers and lookbehinds are there to guarantee this.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from offspan.llm.corpus import ascii_lower
from offspan.llm.expressions import let, prefix_scan

# This order breaks ties between spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

CONTEXT_CHARS = 32

# Keywords that typically precede each kind of PII, and those that precede non-PII numbers or codes.
CONTEXT_CUES = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|server",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|teléfono|téléphone|call|mobile|cell|fax|whatsapp",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|key|apikey|password|passwd|bearer|credential",
}
NON_PII_CUES = (
    "order|invoice|isbn|serial|tracking|version|commit|sha|sha1|sha256|md5|checksum|hash|ref|part|sku|ticket|"
    "timestamp|date|total|price|page|id|uuid|build"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def luhn_sum(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & (luhn_sum(value) % 10 == 0)


def _is_international_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """Generates candidates from a pattern's leftmost, non-overlapping matches of at least ``min_length`` characters.

    Matches that satisfy the ``certain`` predicate are treated as PII regardless of the model score. Texts that lack
    the substring ``needs`` cannot match and are skipped.
    """

    kind: str
    pattern: str
    needs: str = ""
    min_length: int = 1
    certain: Callable[[Column], Column] = lambda value: lit(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", certain=_is_ipv4
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[\x20-]?[0-9])++", min_length=12, certain=_is_card_number
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        min_length=8,
        certain=_is_international_number,
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?\[at\] ?[\w-]++(?:(?:\.| ?\[dot\] ?)[\w-]++)++",
        needs="[at]",
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?\(at\) ?[\w-]++(?:(?:\.| ?\(dot\) ?)[\w-]++)++",
        needs="(at)",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{1,4}::?){2,7}\p{XDigit}{1,4}(?![\w:])",
        needs=":",
    ),
    CandidateGenerator(
        "card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[\x20.-][0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator("card", r"[0-9](?<![0-9]{2})[0-9]{13,18}+(?![0-9])"),
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![0-9].)[0-9]{1,4}\)?(?:[\x20./-]?[0-9]{2,4}){2,4}(?![0-9])",
        min_length=8,
    ),
    CandidateGenerator(
        "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])[\w+/-]{16,}+={0,2}"),
)


def find_candidates(text: Column) -> Column:
    """Return all generators' candidates, which may overlap, as structs of start, kind_no, end, certain and features.

    Offsets are in code points, zero-based and end-exclusive. ``kind_no`` is an index into ``PII_KINDS``.
    """

    def with_features(match: Column) -> Column:
        fields = [
            match[name].alias(name) for name in ("start", "kind_no", "end", "certain")
        ]
        return struct(*fields, _extract_features(match).alias("features"))

    def find_all_matches(text: Column) -> Column:
        return concat(
            *(
                _find_matches(text, i, generator)
                for i, generator in enumerate(CANDIDATE_GENERATORS)
            )
        )

    return transform(let(text, find_all_matches), with_features)


def _find_matches(
    text: Column, generator_idx: int, generator: CandidateGenerator
) -> Column:
    """Find a generator's matches. Spark returns only the matched text, so offsets and context are derived from the gaps."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                lit(PII_KINDS.index(generator.kind)).alias("kind_no"),
                end.alias("end"),
                generator.certain(values[i]).alias("certain"),
                lit(generator_idx).alias("generator"),
                values[i].alias("value"),
                ascii_lower(substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)).alias(
                    "before"
                ),
                substring(gaps[i + 1], 1, 2).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        matches = transform(prefix_scan(segment_lengths, operator.add), build_match)
        return F.filter(
            matches, lambda match: match["end"] - match["start"] >= generator.min_length
        )

    def locate_if_matched(values: Column) -> Column:
        gaps = split(text, generator.pattern)
        return when(
            size(values) > 0, let(gaps, lambda gaps: locate_matches(values, gaps))
        ).otherwise(array())

    return let(
        when(
            text.contains(generator.needs),
            regexp_extract_all(text, lit(generator.pattern), 0),
        ),
        locate_if_matched,
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?<![a-z])({cues})s?(?![a-z])[^a-z]*([a-z]+[^a-z]+){{0,2}}\z"
        )

    def count_chars(characters: str) -> Column:
        return length(regexp_replace(value, f"[^{characters}]", ""))

    format_features = [
        *(match["generator"] == i for i in range(len(CANDIDATE_GENERATORS))),
        length(value),
        *map(count_chars, ("0-9", "a-z", "A-Z", r"\x20", "._/:-")),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(
            r"^(\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|0[0-9](\x20[0-9]{2}){4})$"
        ),
        value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        value.rlike(r"^(AKIA|ASIA|gh[oprsu]_|xox[abp]-|sk[_-]|AIza|eyJ)"),
        when(value.rlike(r"^[0-9]{14,19}$"), _is_card_number(value)).otherwise(False),
    ]
    context_features = [
        coalesce(
            *(
                when(match["kind_no"] == PII_KINDS.index(kind), is_preceded_by(cues))
                for kind, cues in CONTEXT_CUES.items()
            )
        ),
        is_preceded_by(NON_PII_CUES),
        before.rlike(r"""[=:]\s*["']?\z"""),
        before.rlike(r"[\w+/-]\z"),
        after.rlike(r"^[./-]?\w"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
