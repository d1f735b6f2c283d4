"""Synthetic annotated examples for training the PII model when no labelled data is available.

Every value is randomly generated from a template, so no real personal data is used. In a template, ``#`` is a digit,
``%`` a hex digit, ``?`` a lowercase letter, ``^`` an uppercase letter or digit and ``*`` any letter or digit. A
trailing ``!`` is the Luhn check digit of the preceding digits, and a trailing ``~`` is an invalid check digit.
"""

from __future__ import annotations

import json
import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from offspan.llm.expressions import let
from offspan.llm.pii_candidates import luhn_sum

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ["", "see ", "and ", "it was ", "\n", "value = ", 'name: "']
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial number ",
    "tracking: ",
    "ticket #",
    "ref ",
    "id = ",
    "total ",
]
_DIGEST_PREFIXES = [
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5 ",
    "build ",
    'uuid: "',
    "hash=",
]
_CARD_FORMATS = [
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
]
_PHONE_FORMATS = [
    "#" * 10,
    "###-####",
    "0### ######",
    "0## #### ####",
    "0##/#######",
    "### ### ###",
    "+### ######",
]
_SECRET_FORMATS = [
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "^" * 20,
    "^" * 40,
    "*" * 24,
    "*" * 40,
    "*" * 43 + "=",
]

# Each spec is (kind, value templates, prefixes). A kind of None marks hard negatives that only resemble PII.
_EXAMPLE_SPECS = [
    (
        "email",
        ["????? [at] ?????? [dot] com", "???.????(at)?????.org", "????##[at]????.net"],
        [*_NEUTRAL_PREFIXES, "mail "],
    ),
    ("email", ["?????? (at) ???? (dot) org"], [*_NEUTRAL_PREFIXES, "write to "]),
    (
        "ip",
        [
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%:%%",
        ],
        [*_NEUTRAL_PREFIXES, "host "],
    ),
    (
        "card",
        _CARD_FORMATS,
        ["card ", "Visa: ", "credit card number ", "my card is ", "Karte ", "tarjeta "],
    ),
    (
        "phone",
        ["(###) 555-####", "###-555-####", "###.555.####", "0# ## ## ## ##"],
        [*_NEUTRAL_PREFIXES, "call ", "Tel. "],
    ),
    (
        "phone",
        _PHONE_FORMATS,
        ["phone: ", "Tel. ", "call me at ", "mobile ", "fax ", "Telefon "],
    ),
    ("ssn", ["###-##-####"], [*_NEUTRAL_PREFIXES, "SSN ", "social security number "]),
    (
        "ssn",
        ["#" * 9, "### ## ####"],
        ["SSN: ", "ssn = ", "social security no. ", "taxpayer "],
    ),
    (
        "iban",
        ["DE" + "#" * 20, "DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14],
        [*_NEUTRAL_PREFIXES, "IBAN ", "account "],
    ),
    (
        "iban",
        ["FR## #### #### #### #### #### ###", "NL##^^^^" + "#" * 10],
        ["", "IBAN: ", "transfer to "],
    ),
    (
        "secret",
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32, "AIza" + "*" * 35],
        [*_NEUTRAL_PREFIXES, "key "],
    ),
    (
        "secret",
        _SECRET_FORMATS,
        [
            'token = "',
            "api_key: ",
            "secret=",
            "Bearer ",
            "password: '",
            'ACCESS_TOKEN="',
        ],
    ),
    (
        None,
        [
            *_CARD_FORMATS,
            *_PHONE_FORMATS,
            "#" * 9,
            "#" * 13,
            "#" * 22,
            "###-#-##-######-#",
        ],
        _NEUTRAL_PREFIXES + _NON_PII_PREFIXES,
    ),
    (None, ["###-##-####", "###-###-####", "XK" + "#" * 16], _NON_PII_PREFIXES),
    (
        None,
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/1#/20##",
            "19##-20##",
            "1#:3#:0#",
            "## ### ###",
        ],
        [*_NEUTRAL_PREFIXES, "date: "],
    ),
    (
        None,
        ["#.#.####.###", "1#.0.1####.#", "3##.9##.#.#", "##.######"],
        [*_NEUTRAL_PREFIXES, "version ", "server "],
    ),
    (
        None,
        [*_SECRET_FORMATS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
        _NEUTRAL_PREFIXES + _DIGEST_PREFIXES,
    ),
    (
        None,
        ["?" * 17, "?" * 28, "S" + "?" * 21, "?????_??????_?????", "???/??????/?????#"],
        [*_NEUTRAL_PREFIXES, "key ", "key: "],
    ),
    (
        None,
        ["SETTINGS_FILE_NAME", "INTERNATIONALIZATION", "-" * 30, "?????-??-???-????"],
        [*_NEUTRAL_PREFIXES, "token = "],
    ),
]
_SUFFIXES = ["", ".", ", ????", " ???? ???", '"', ")\n"]

# Contiguous digit runs next to other numbers, where only the Luhn check digit identifies a card number.
_DIGIT_RUN_SPECS = [
    (
        "card",
        ["#" * count + "!" for count in (13, 14, 15, 18)],
        [*_NEUTRAL_PREFIXES, "card ", "Visa: ", "order ", "ref "],
    ),
    (
        None,
        ["#" * count + "~" for count in (13, 14, 15, 18)],
        [*_NEUTRAL_PREFIXES, "order ", "ref "],
    ),
]
_NUMERIC_AFFIXES = [
    ("", " 0#/2#"),
    ("", " ### ????"),
    ("", " ########"),
    ("7 ", ""),
    ("2031 ", ", ????"),
    ("12 ", " ###"),
]


def generate_annotated_examples(spark: SparkSession, copies: int = 6) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans`` (kind, start, end), with ``copies`` rows per template and context."""
    specs = [
        {"kind": kind, "shape": template, "lead": prefix}
        for kind, templates, prefixes in _EXAMPLE_SPECS
        for template, prefix in product(templates, prefixes)
    ]
    specs += [
        {"kind": kind, "shape": template, "lead": prefix + left, "tail": right}
        for kind, templates, prefixes in _DIGIT_RUN_SPECS
        for template, prefix, (left, right) in product(
            templates, prefixes, _NUMERIC_AFFIXES
        )
    ]
    spec_array = from_json(
        lit(json.dumps(specs)),
        "array<struct<kind string, shape string, lead string, tail string>>",
    )
    rows = spark.range(copies).select("id", inline(spec_array))
    rows = rows.withColumn("seed", xxhash64("id", "shape", "lead", "tail"))
    leading_filler = when(col("id") % 3 == 0, "").otherwise("??? ?????? ")
    default_suffix = lit(_SUFFIXES)[pmod("seed", lit(len(_SUFFIXES))).cast("int")]
    parts = rows.select(
        "kind",
        concat(_generate_value(leading_filler), "lead").alias("before"),
        let(_generate_value(col("shape")), _with_check_digit).alias("value"),
        _generate_value(coalesce("tail", default_suffix)).alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = when(col("kind").isNotNull(), array(span)).otherwise(array())
    return parts.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _with_check_digit(value: Column) -> Column:
    checksum_error = value.endswith("~").cast("int")
    check_digit = pmod(
        checksum_error - luhn_sum(translate(value, "!~", "00")), lit(10)
    ).cast("string")
    return when(
        value.rlike("[!~]$"), regexp_replace(value, lit("[!~]$"), check_digit)
    ).otherwise(value)


def _generate_value(template: Column) -> Column:
    def sample_character(symbol: Column, position: Column) -> Column:
        alphabet = try_element_at(
            map_from_arrays(lit([*_ALPHABETS]), lit([*_ALPHABETS.values()])), symbol
        )
        char_idx = pmod(xxhash64("seed", position), length(alphabet)).cast("int")
        return coalesce(substr(alphabet, char_idx + 1, lit(1)), symbol)

    return array_join(transform(split(template, ""), sample_character), "")
