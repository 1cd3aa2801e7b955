"""Text columns for matching free-text and keyword fields.

Free text is matched the way a search index analyses it: words are maximal
runs of Unicode letters or digits, compared lower-cased. A keyword view of
a text field only holds values up to 256 characters; longer values are not
searchable through it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = r"[^\p{L}\p{N}]+"
KEYWORD_MAX_CHARS = 256

# Unicode white space, as str.strip() removes it: the ASCII controls
# U+0009-U+000D and U+001C-U+001F, the space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_SPACE = r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def word_text(text: Column) -> Column:
    """Lower-cased words separated and surrounded by single spaces.

    ``"Family  Pharmacy, Inc."`` becomes ``" family pharmacy inc "``, so a
    phrase test is a plain ``contains`` on whole words.
    """
    words = F.lower(F.trim(F.regexp_replace(text, NON_WORD, " ")))
    return F.concat(F.lit(" "), words, F.lit(" "))


def phrase_words(phrase: str) -> str:
    """The phrase in the same form, computed once on the driver."""
    words = [w.lower() for w in re.findall(r"[^\W_]+", phrase)]
    return " " + " ".join(words) + " "


def contains_phrase(text: Column, phrase: str) -> Column:
    """True when the phrase's words occur as consecutive words of ``text``."""
    words = phrase_words(phrase)
    if not words.strip():
        return text.isNotNull()
    return word_text(text).contains(words)


def keyword_view(text: Column, max_chars: int = KEYWORD_MAX_CHARS) -> Column:
    """The exact value when at most ``max_chars`` long, else NULL."""
    return F.when(F.length(text) <= max_chars, text)


def strip_unicode_space(text: Column) -> Column:
    return F.regexp_replace(text, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def spelling_form(text: Column) -> Column:
    """Outer white space removed and fully lower-cased: the city's form."""
    return F.lower(strip_unicode_space(text))
