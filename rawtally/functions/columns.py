"""Column expressions shared by every reader and analysis.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that a classic `String.trim()` strips.
_EDGE_CONTROL = "".join(chr(c) for c in range(0x21))

# A signed decimal integer, the only form a 32- or 64-bit id may take.
_INTEGER = r"\A[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One field of a comma-separated line under quote parity: runs of plain
# characters and whole quoted sections, starting at the line start or after
# a comma.  Possessive so that long fields never backtrack.
_CSV_FIELD = r'(?<=\A|,)(?:[^,"]+|"[^"]*")*+'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Strip leading and trailing characters U+0000..U+0020 (tabs included).

    Spark's trim with an explicit character set does this without a
    regular expression.
    """
    return F.trim(col_of(c), F.lit(_EDGE_CONTROL))


def unquote(c: Column | str) -> Column:
    """Remove every double quote, then trim."""
    return jtrim(F.replace(col_of(c), F.lit('"'), F.lit("")))


def is_int32(c: Column | str) -> Column:
    """True when the text is a signed decimal integer within 32 bits."""
    c = col_of(c)
    return F.coalesce(c.rlike(_INTEGER) & c.try_cast("int").isNotNull(), F.lit(False))


def to_int32(c: Column | str) -> Column:
    """The 32-bit integer value of the text, or NULL when it is not one."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def to_int64(c: Column | str) -> Column:
    """The 64-bit integer value of the text, or NULL when it is not one."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def is_digits_int32(c: Column | str) -> Column:
    """Unsigned digits only (no sign, no padding) and at most 2147483647."""
    c = col_of(c)
    return F.coalesce(c.rlike(r"\A[0-9]+\z") & c.try_cast("int").isNotNull(), F.lit(False))


def parses_decimal(c: Column | str, allow_nan: bool = True) -> Column:
    """True when the trimmed text is a decimal number (or 'NaN' if allowed)."""
    t = jtrim(c)
    ok = t.rlike(_DECIMAL)
    if allow_nan:
        ok = ok | (t == "NaN")
    return F.coalesce(ok, F.lit(False))


def to_decimal(c: Column | str) -> Column:
    """The trimmed text as a double; 'NaN' and anything unparsable give NULL."""
    t = jtrim(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def raw_fields(line: Column | str) -> Column:
    """Split on every comma, ignoring quotes and keeping trailing empty fields."""
    return F.split(col_of(line), ",", -1)


def trimmed_fields(line: Column | str) -> Column:
    """Split on every comma after dropping trailing commas.

    This is the classic `split(",")` that discards trailing empty fields.
    """
    return F.split(F.rtrim(col_of(line), F.lit(",")), ",", -1)


def count_ascii(text: Column | str, ch: str) -> Column:
    """Occurrences of a one-byte character, from byte lengths (no regex, no
    per-character lookup table)."""
    text = col_of(text)
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(ch), F.lit("")))


def quote_count(line: Column | str) -> Column:
    return count_ascii(line, '"')


def has_even_quotes(line: Column | str) -> Column:
    return (quote_count(line) % 2) == 0


def _unwrap_csv(field: Column) -> Column:
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """Quote-aware fields of a line with an even number of quotes.

    Commas inside double quotes do not separate fields; enclosing quotes are
    removed and doubled quotes inside them become one.  Empty fields stay ''.
    """
    parts = F.regexp_extract_all(col_of(line), F.lit(_CSV_FIELD), 0)
    return F.transform(parts, _unwrap_csv)


def csv_field_count(line: Column | str) -> Column:
    """Number of quote-aware fields: commas outside quoted sections, plus one."""
    line = col_of(line)
    outside = F.when(F.instr(line, '"') > 0, F.regexp_replace(line, r'"[^"]*"', "")).otherwise(line)
    return (count_ascii(outside, ",") + 1).cast("int")


def _packed_parts(c: Column | str) -> Column:
    """The entries of a packed list that hold a value, each split into its parts.

    Entries are split on '||' and then on '::'.  An entry holds a value when
    its second part is non-empty and every later part is empty, so `0::` and
    `0::a::b` give nothing while `::x` and `0::x::` give `x`.
    """
    entries = F.transform(F.split(col_of(c), r"\|\|", -1), lambda e: F.split(e, "::", -1))
    return F.filter(
        entries,
        lambda p: F.coalesce(F.get(p, 1) != "", F.lit(False))
        & F.forall(F.slice(p, 3, F.greatest(F.size(p) - 2, F.lit(0))), lambda x: x == ""),
    )


def packed_values(c: Column | str) -> Column:
    """Values of a packed list such as `0::Handgun||1::Rifle`."""
    return F.transform(_packed_parts(c), lambda p: F.get(p, 1))


def packed_entries(c: Column | str) -> Column:
    """`idx, value` of a packed list's entries, trimmed; never NULL.

    Entries whose index is not made of digits, or beyond 32 bits, are left out.
    """
    entries = F.transform(
        _packed_parts(c),
        lambda p: F.struct(F.when(is_digits_int32(jtrim(F.get(p, 0))), jtrim(F.get(p, 0)).try_cast("int")).alias("idx"), jtrim(F.get(p, 1)).alias("value")),
    )
    return F.coalesce(F.filter(entries, lambda e: e["idx"].isNotNull()), F.array().cast("array<struct<idx: int, value: string>>"))


def first_label(text: Column | str, labels: Sequence[str]) -> Column:
    """The first of `labels` that the text contains (case matters), or NULL."""
    return F.coalesce(*[F.when(col_of(text).contains(label), F.lit(label)) for label in labels])


def list_labels(c: Column | str, labels: Sequence[str]) -> Column:
    """The label of each '||' piece that contains one; earlier labels come before later ones."""
    found = F.transform(F.split(col_of(c), r"\|\|", -1), lambda piece: first_label(piece, labels))
    return F.filter(found, lambda label: label.isNotNull())


# 'Female' does not contain 'Male', so both are recognised on their own.
GENDERS = ("Male", "Female")


def gender_labels(c: Column | str) -> Column:
    """'Male' or 'Female' for each piece of a packed list that names one."""
    return list_labels(c, GENDERS)


# Words are maximal runs of ASCII letters and hyphens, found after full
# Unicode upper-casing of the line.
WORD_PATTERN = r"[A-Za-z-]+"


def casefold(c: Column | str) -> Column:
    """Caseless form for comparisons: full upper-casing, then lower-casing.

    Going through upper case first applies the full case mappings, so
    'Straße', 'STRASSE' and 'strasse' all give 'strasse'.  The empty
    concatenation keeps the optimizer from folding lower(upper(x)) into
    lower(x), and a final sigma folds to the plain sigma.
    """
    upper = F.concat(F.upper(col_of(c)), F.lit(""))
    return F.replace(F.lower(upper), F.lit("ς"), F.lit("σ"))


def words(line: Column | str) -> Column:
    return F.regexp_extract_all(F.upper(col_of(line)), F.lit(WORD_PATTERN), 0)


def code_points(line: Column | str) -> Column:
    """Each Unicode code point as a one-character string; '' gives ['']."""
    line = col_of(line)
    return F.when(line == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(line, F.lit(r"(?s)."), 0)
    )


def uniform_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A deterministic value in [0, 1) from the given columns and a seed.

    It depends only on the row's values, never on partitioning or retries,
    so a sample drawn with it is reproducible.
    """
    h = F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
