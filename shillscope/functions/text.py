"""Text column functions: cleaning, weak labels and n-gram term arrays.

Everything here is a native Spark expression (regular expressions and
higher-order array functions), evaluated row by row inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed by text cleaning (77 words). They must match the stored
# text model's training, so the list is fixed.
STOP_WORDS = (
    "a about after all also an and any are as at be been but by can could did do does for from "
    "had has have he here how i if in into is it its just may might more most my no not of on "
    "or our out over she should so some such than that the their then there they this to up "
    "very was we what when where which who will with would you your"
).split()

# Java regular expressions treat only ASCII as white space unless UNICODE_CHARACTER_CLASS
# is on; (?U) makes \s and \S follow Unicode, like Python's ``re``. Python's str.split()
# additionally splits on the four ASCII separator controls 0x1C-0x1F.
_URL = r"(?U)(http|www)[^\s\x{1c}-\x{1f}]+"
_WS = r"(?U)[\s\x{1c}-\x{1f}]+"


def _drop_pattern(words: list[str]) -> str:
    """A space followed by a stop word or a one-character token, up to the next space."""
    alternatives = "|".join(sorted(words, key=len, reverse=True))
    return f" (?:{alternatives}|[a-z0-9])(?= )"


def clean_text(text: Column, stop_words: list[str] | None = None) -> Column:
    """Lower-case, blank out URLs and every character outside a-z0-9, drop stop words
    and one-character tokens, and join the rest with single spaces. NULL becomes ''.

    Every step is a regular expression, so the whole function runs in generated code.
    """
    words = stop_words if stop_words is not None else STOP_WORDS
    lowered = F.lower(F.coalesce(text, F.lit("")))
    no_urls = F.regexp_replace(lowered, _URL, " ")
    spaced = F.concat(F.lit(" "), F.regexp_replace(no_urls, r"[^a-z0-9]+", " "), F.lit(" "))
    kept = F.regexp_replace(spaced, _drop_pattern(words), "")
    return F.trim(F.regexp_replace(kept, " +", " "))


def whitespace_words(text: Column) -> Column:
    """Words separated by runs of white space, as Python's ``str.split()`` gives them."""
    return F.filter(F.split(text, _WS), lambda w: w != "")


def heuristic_points(text: Column) -> Column:
    """Weak fake-review points on raw text.

    +2 when the text equals its upper-case form and is longer than 5 characters;
    +1 for at least two '!'; +1 for at most 5 words; +1 when at least two words are
    longer than 2 characters, have a cased letter and no lower-case letter.
    """
    t = F.coalesce(text, F.lit(""))
    words = whitespace_words(t)
    shouting = F.size(
        F.filter(
            words,
            lambda w: (F.length(w) > 2) & w.rlike(r"\p{Lu}") & ~w.rlike(r"[\p{Ll}\p{Lt}]"),
        )
    )
    bangs = F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))
    return (
        F.when((F.upper(t) == t) & (F.length(t) > 5), 2).otherwise(0)
        + F.when(bangs >= 2, 1).otherwise(0)
        + F.when(F.size(words) <= 5, 1).otherwise(0)
        + F.when(shouting >= 2, 1).otherwise(0)
    ).cast("int")


def clean_tokens(text_clean: Column) -> Column:
    """Tokens of an already cleaned text (single-space separated)."""
    return F.filter(F.split(text_clean, " "), lambda t: t != "")


def ngram_terms(text_clean: Column) -> Column:
    """Unigrams followed by adjacent-pair bigrams of a cleaned text."""
    toks = clean_tokens(text_clean)
    n_pairs = F.greatest(F.size(toks) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(toks, 1, n_pairs),
        F.slice(toks, 2, n_pairs),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.concat(toks, bigrams)
