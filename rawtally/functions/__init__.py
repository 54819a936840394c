"""Column expressions: trimming, integer and decimal checks, field splitting,
packed-list values, gender labels, word and code-point tokenisation."""

from rawtally.functions.columns import (
    GENDERS,
    WORD_PATTERN,
    casefold,
    code_points,
    count_ascii,
    csv_field_count,
    csv_fields,
    first_label,
    gender_labels,
    has_even_quotes,
    is_digits_int32,
    is_int32,
    jtrim,
    list_labels,
    packed_entries,
    packed_values,
    parses_decimal,
    quote_count,
    raw_fields,
    to_decimal,
    to_int32,
    to_int64,
    trimmed_fields,
    uniform_hash,
    unquote,
    words,
)

__all__ = [
    "GENDERS",
    "WORD_PATTERN",
    "casefold",
    "code_points",
    "count_ascii",
    "csv_field_count",
    "csv_fields",
    "first_label",
    "gender_labels",
    "has_even_quotes",
    "is_digits_int32",
    "is_int32",
    "jtrim",
    "list_labels",
    "packed_entries",
    "packed_values",
    "parses_decimal",
    "quote_count",
    "raw_fields",
    "to_decimal",
    "to_int32",
    "to_int64",
    "trimmed_fields",
    "uniform_hash",
    "unquote",
    "words",
]
