"""Column expressions for name matching, label parsing, tokenization and SQL normalization."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"
LABEL_PATTERN = r'([^=,"]++)="((?:[^"\\]++|\\.)*+)"'

# SQL normalization rules, applied in order: string literals, numbers, whitespace, literal lists.
STATEMENT_REWRITES = (
    (r"(?:'[^']*+')++", "?"),
    (r"(?<![a-z0-9_])[0-9]++(?:\.[0-9]++)?", "?"),
    (r"[ \t\n\x0B\f\r]++", " "),
    (r"\?(?: ?, ?\?)++", "?"),
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, avoiding the seconds `lower` spends loading ICU on each executor."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_wildcard(name: Column, pattern: str) -> Column:
    """Return whether the entire name matches `pattern`, where `*` is the only wildcard.

    Uses LIKE, which Spark can rewrite as a prefix filter and use for partition pruning.
    """
    return name.like(re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%"))


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of Unicode letters and digits."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def parse_labels(label_set: Column) -> Column:
    """Parse `name="value",...` into an array of structs with `name` and `value` fields."""
    names, values = (
        regexp_extract_all(label_set, lit(LABEL_PATTERN), group) for group in (1, 2)
    )
    return arrays_zip(names.alias("name"), values.alias("value"))


def get_label_value(label_set: Column, name: str) -> Column:
    """Return the value of the named label, or null if the label is absent."""
    labels = parse_labels(label_set)
    return get(labels["value"], (array_position(labels["name"], name) - 1).cast("int"))


def statement_shape(statement: Column) -> Column:
    """Normalize a SQL statement: lowercase it and replace each literal or literal list with `?`."""
    normalized = lower(statement)
    for pattern, replacement in STATEMENT_REWRITES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)
