"""Word and phrase matching over the text of JSON documents.

A document's text is all its string values. A word is a maximal run of Unicode letters and digits
within one string, and is compared in lowercase. A term is a word or a phrase of consecutive words.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    transform,
)

from docferry.functions.json import extract_string_values
from docferry.functions.parsing import may_contain_literals


def normal_term(term: str) -> str:
    """Normalize a search term to lowercase words separated by single spaces."""
    words = re.findall(r"[^\W_]+", term)
    if not words:
        raise ValueError(f"The search term {term!r} holds no word")
    return " ".join(word.lower() for word in words)


def searchable_text(content: Column) -> Column:
    """Normalize a valid JSON body to space-delimited words, with `|` between string values."""
    strings = transform(
        extract_string_values(content),
        lambda text: regexp_replace(text, r"[^\p{L}\p{N}]++", " "),
    )
    return lower(concat(lit(" "), array_join(strings, " | "), lit(" ")))


def count_occurrences(search_text: Column, term: str) -> Column:
    """Count the occurrences of a normalized term in the output of `searchable_text`."""
    return regexp_count(search_text, lit(f" {term}(?= )")).cast("bigint")


def may_contain_term(content: Column, term: str) -> Column:
    """Build a prefilter on the raw body that is false only if the normalized term cannot match."""
    # Use ASCII words only, because lowercasing other letters can be context-sensitive.
    ascii_words = [word for word in term.split() if word.isascii()]
    return (
        may_contain_literals(lower(content), [max(ascii_words, key=len)])
        if ascii_words
        else lit(True)
    )
