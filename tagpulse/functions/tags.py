"""Column expressions for extracting hashtags and plain words from text.

Tokens are delimited by the space character only. Each grammar applies a single regular expression
to the whole text, which avoids creating strings or rows for the many non-tag tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    rlike,
    sort_array,
    split,
    transform,
    translate,
)


@dataclass(frozen=True)
class TagGrammar:
    """A hashtag matching rule: the regex for the token after its ``#``, and whether to lowercase matches."""

    name: str
    body: str
    folds_case: bool

    def find(self, text: Column | str) -> Column:
        """Return the matching tokens in order of appearance, without normalising them."""
        return regexp_extract_all(text, self._in_text, 0)

    def occurs_in(self, text: Column | str) -> Column:
        return rlike(text, self._in_text)

    def accepts(self, token: Column) -> Column:
        # Anchor with \z because $ would also match before a trailing newline.
        return token.rlike(rf"\A#{self.body}\z")

    def normalize(self, token: Column) -> Column:
        return lower(token) if self.folds_case else token

    @property
    def _in_text(self) -> Column:
        return lit(f"#(?<![^ ]#){self.body}(?![^ ])")


# Supported grammars. STRICT is the default for all analyses.
STRICT = TagGrammar("strict", "[A-Za-z0-9_]{2,}+", folds_case=True)
ALNUM = TagGrammar("alnum", "[A-Za-z0-9]++", folds_case=False)
PREFIX = TagGrammar("prefix", "[^ ]*+", folds_case=False)
UNICODE = TagGrammar("unicode", r"[\p{L}\p{M}\p{Nd}_]{2,}+", folds_case=True)


def extract_tags(text: Column | str, grammar: TagGrammar = STRICT) -> Column:
    """Return normalised tags in order of appearance, including duplicates, or null for null text."""
    return transform(grammar.find(text), grammar.normalize)


def strip_non_tags(text: Column | str) -> Column:
    """Remove everything except tags, which shrinks the text without affecting tag counts."""
    return array_join(STRICT.find(text), " ")


def sorted_distinct(items: Column | str) -> Column:
    return sort_array(array_distinct(items))


def extract_distinct_tags(text: Column | str, grammar: TagGrammar = STRICT) -> Column:
    """Return distinct tags in ascending order, or null for null text."""
    return sorted_distinct(extract_tags(text, grammar))


def is_non_ascii(token: Column) -> Column:
    return octet_length(token) != length(token)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_context_terms(text: Column | str) -> Column:
    """Return distinct lowercased tokens of four or more ASCII letters."""
    raw_terms = regexp_extract_all(text, lit("(?<![^ ])[A-Za-z]{4,}+(?![^ ])"), 0)
    return array_distinct(transform(raw_terms, lower))


def extract_plain_words(text: Column | str) -> Column:
    """Return distinct lowercased words in any script, excluding tags, handles, URLs and punctuation."""

    def is_plain_token(token: Column) -> Column:
        return ~(token.contains("#") | token.startswith("@") | token.contains("://"))

    plain_text = array_join(F.filter(split(lower(text), " "), is_plain_token), " ")
    return array_distinct(
        regexp_extract_all(plain_text, lit(r"[\p{L}\p{M}\p{Nd}\p{So}]+"), 0)
    )
