"""Text cleaning as Column -> Column functions.

Everything here compiles to built-in Spark SQL expressions (regular
expressions, ``split``, maps and higher-order array functions), so cleaning
runs inside the executors' JVM with no Python worker in the path.

Pipeline of the clean-word family:
    strip_html -> letters_only -> split_words -> remove_words
The raw-token family follows Spark ML's ``Tokenizer``:
    tokenize -> remove_words
"""

from __future__ import annotations

from collections.abc import Iterable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup removed before entity decoding: comments, script and style
# elements with their content, then any other tag ('<' followed by a letter,
# '/' or '!', up to the next '>').  Case-insensitive, '.' spans newlines;
# alternatives are tried leftmost first.  The shared '<' is factored out so
# that every other character fails the pattern with a single comparison.
HTML_MARKUP = (
    r"(?is)<(?:!--.*?-->|script\b.*?</script\s*>|style\b.*?</style\s*>|[a-z/!][^>]*>)"
)

# Names of the HTML standard that end in ';', with the characters they stand
# for.  Short names come first: they are the common ones, and a lookup goes
# through the map in order.
HTML_NAMES = {name[:-1]: characters for name, characters in sorted(html5.items(), key=lambda item: len(item[0]))
              if name.endswith(";")}
LONGEST_HTML_NAME = max(map(len, HTML_NAMES))
# Separators that occur in no name and in no character a name stands for.
PAIR_END, NAME_END = "\x01", "\x02"

# Java's \s class, the separator set of Spark ML's Tokenizer.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _character(number: Column) -> Column:
    """The character with a code point; null for surrogates and beyond the last one."""
    exists = number.between(0, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    return F.when(exists, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))


def _reference(name: Column) -> Column:
    """What a reference stands for, given the text between '&' and ';'; null if nothing."""
    names = F.str_to_map(F.lit(PAIR_END.join(n + NAME_END + c for n, c in HTML_NAMES.items())),
                         F.lit(PAIR_END), F.lit(NAME_END))
    decimal, hexadecimal = (F.regexp_extract(name, pattern, 1) for pattern in
                            (r"^#0*([0-9]{1,7})$", r"^#[xX]0*([0-9a-fA-F]{1,6})$"))
    return (F.when(~name.startswith("#"), F.when(F.length(name) <= LONGEST_HTML_NAME, F.try_element_at(names, name)))
            .when(decimal != "", _character(decimal.cast("long")))
            .when(hexadecimal != "", _character(F.conv(hexadecimal, 16, 10).cast("long"))))


def decode_entities(c: Column | str) -> Column:
    """Decode HTML character references that end in ';' once: decimal, hexadecimal and every standard name.

    Unknown names, and numbers of no character, stay as they are.  A reference
    holds no '&', so the text is cut there and each part decodes its own start.
    """
    c = _col(c)
    parts = F.split(c, "&")
    decoded = F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.coalesce(
        F.when(F.instr(part, ";") > 0, F.concat(_reference(F.substring_index(part, ";", 1)),
                                                F.substr(part, F.instr(part, ";") + 1))),
        F.concat(F.lit("&"), part)))
    return F.when(F.instr(c, "&") > 0, F.concat(parts[0], F.array_join(decoded, ""))).otherwise(c)


def strip_html(c: Column | str) -> Column:
    """Remove markup, then decode HTML entities once; adds no separator.

    ``'good<br>film'`` gives ``'goodfilm'``; null stays null.  All markup ends
    in '>', so the text after the last one is not searched: an unclosed tag or
    comment would be tried from every '<' to the end.
    """
    c = _col(c)
    rest = F.substring_index(c, ">", -1)
    marked = F.substring(c, F.lit(1), F.length(c) - F.length(rest))
    return decode_entities(F.concat(F.regexp_replace(marked, F.lit(HTML_MARKUP), F.lit("")), rest))


def letters_only(c: Column | str) -> Column:
    """Turn every code point outside ASCII a-z/A-Z into one space; keep case."""
    return F.regexp_replace(_col(c), F.lit("[^a-zA-Z]"), F.lit(" "))


def split_words(c: Column | str) -> Column:
    """Maximal runs of ASCII letters, lower-cased, in order; [] for null."""
    words = F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z]+"), F.lit(0))
    return F.coalesce(words, _empty_strings())


def ascii_words(c: Column | str) -> Column:
    """Runs of ASCII letters, lower-cased; [] for null.

    Equal to ``split_words(letters_only(c))`` in one regular-expression pass:
    only ASCII letters are matched, and only they are lower-cased.
    """
    words = F.regexp_extract_all(_col(c), F.lit("[A-Za-z]+"), F.lit(0))
    return F.coalesce(F.transform(words, F.lower), _empty_strings())


def tokenize(c: Column | str) -> Column:
    """Lower-case, then split at every single whitespace character.

    Same result as Spark ML's ``Tokenizer`` (Java ``String.split``): empty
    strings between neighbouring separators and at the start stay, trailing
    empty strings go, ``''`` gives ``['']`` and a blank string ``[]``.
    Null gives ``[]``.
    """
    c = _col(c)
    lowered = F.lower(c)
    trimmed = F.regexp_replace(lowered, F.lit(f"(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}++" + r"\z"), F.lit(""))
    return (
        F.when(c.isNull(), _empty_strings())
        .when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def remove_words(tokens: Column | str, words: Iterable[str], ignore_case: bool = True) -> Column:
    """Drop tokens found in ``words``; order and repeats of the rest are kept.

    The word list becomes a literal set in the plan (an ``InSet`` lookup), so
    the cost per token is a hash probe whatever the list length.
    """
    words = sorted({w.lower() for w in words} if ignore_case else set(words))
    if not words:
        return _col(tokens)
    key = (lambda t: F.lower(t)) if ignore_case else (lambda t: t)
    return F.filter(_col(tokens), lambda t: ~key(t).isin(words))


def clean_tokens(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Markup-free, letters-only, lower-case words without stop words."""
    return remove_words(ascii_words(strip_html(c)), stop_words, ignore_case=False)


def clean_text(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Clean words joined by single spaces; '' for null or no words."""
    return F.array_join(clean_tokens(c, stop_words), " ")


def bigrams(tokens: Column | str) -> Column:
    """Neighbouring token pairs joined by one space, in order."""
    t = _col(tokens)
    n = F.size(t)
    pairs = F.zip_with(
        F.slice(t, 1, n - 1), F.slice(t, 2, n - 1), lambda a, b: F.concat_ws(" ", a, b)
    )
    return F.when(n >= 2, pairs).otherwise(_empty_strings())


def count_in(tokens: Column | str, words: Iterable[str]) -> Column:
    """Number of tokens that are in ``words`` (repeats counted)."""
    words = sorted(set(words))
    return F.size(F.filter(_col(tokens), lambda t: t.isin(words)))
