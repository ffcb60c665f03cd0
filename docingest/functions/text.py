"""Column expressions over decoded text.

Lines and words follow Python's ``str.splitlines`` and ``str.split`` rules,
which differ from Java's ``\\R`` and ``\\s``; the classes are spelled out so the
work stays in JVM regular expressions and higher-order array functions,
with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docingest.functions.common import as_col

# Line boundaries of Python's str.splitlines: \r\n, \n, \v, \f, \r,
# the file/group/record separators, NEL, LINE SEPARATOR, PARAGRAPH SEPARATOR.
LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x85\x{2028}\x{2029}]"

# Whitespace of Python's str.split() that can remain inside a line: tab, space,
# unit separator, no-break space, ogham space mark, the U+2000-U+200A spaces,
# narrow no-break space, medium mathematical space, ideographic space.
INLINE_SPACE = r"[\t\x20\x1F\xA0\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+"

# All characters for which Python's str.isspace() is true.
PY_WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Blocks whose letters are written right to left: Hebrew, Arabic, Syriac,
# Thaana, NKo, Samaritan, Mandaic, Arabic Extended, and the Hebrew and Arabic
# presentation forms.
RTL_LETTER = r"[\x{0590}-\x{08FF}\x{FB1D}-\x{FDFF}\x{FE70}-\x{FEFF}]"

# A line whose first letter (Unicode category L*) is a right-to-left letter.
_RTL_LINE = r"^\P{L}*(?=\p{L})" + RTL_LETTER


def lines(text) -> Column:
    """Array of lines, as Python's ``str.splitlines()`` gives them.

    Every break becomes ``\\n``, one final break is removed (it ends the last
    line rather than starting an empty one), then the text is split keeping
    empty lines. An empty text has no lines.
    """
    text = as_col(text)
    unified = F.regexp_replace(text, LINE_BREAK, "\n")
    trimmed = F.regexp_replace(unified, r"\n\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "\n", -1)
    )


def words(line) -> Column:
    """Array of the words of a line, as Python's ``str.split()`` gives them."""
    return F.filter(F.split(as_col(line), INLINE_SPACE, -1), lambda w: w != "")


def reverse_words(line) -> Column:
    """The words of a line in reverse order, joined by one space."""
    return F.array_join(F.reverse(words(line)), " ")


def reverse_line_words(text) -> Column:
    """Reverse the word order of every line, collapsing whitespace.

    Letters keep their order within words and lines keep their order; each
    output line, blank ones included, ends with ``\\n``.
    """
    return F.array_join(
        F.transform(lines(text), lambda ln: F.concat(reverse_words(ln), F.lit("\n"))), ""
    )


def is_rtl_line(line) -> Column:
    """True when the first letter of the line belongs to a right-to-left script."""
    return F.regexp_like(as_col(line), F.lit(_RTL_LINE))


def reverse_rtl_lines(text) -> Column:
    """Reverse word order on right-to-left lines only; other lines stay as they are.

    Every output line ends with ``\\n``.
    """
    return F.array_join(
        F.transform(
            lines(text),
            lambda ln: F.concat(
                F.when(is_rtl_line(ln), reverse_words(ln)).otherwise(ln), F.lit("\n")
            ),
        ),
        "",
    )


def char_count(text) -> Column:
    """Unicode code points of the text, newlines included; null stays null."""
    return F.length(as_col(text)).cast("bigint")


def utf8_bytes(text) -> Column:
    """UTF-8 encoding of the text."""
    return F.encode(as_col(text), "UTF-8")


def utf8_length(text) -> Column:
    """Number of UTF-8 bytes of the text."""
    return F.octet_length(as_col(text)).cast("bigint")


def is_empty(text) -> Column:
    """Null or the empty string."""
    text = as_col(text)
    return text.isNull() | (text == "")


def is_blank(text) -> Column:
    """Non-empty and made only of characters that Python calls whitespace."""
    text = as_col(text)
    return F.coalesce(
        (text != "") & F.regexp_like(text, F.lit("^" + PY_WHITESPACE + r"+\z")), F.lit(False)
    )


def end_lines(text) -> Column:
    """The text followed by a newline, as each page is ended in a document."""
    return F.concat(as_col(text), F.lit("\n"))
