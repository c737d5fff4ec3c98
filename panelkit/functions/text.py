"""Column -> Column text clean-up: names, money, season labels and markup.

Every function here builds a Catalyst expression, so it runs inside whole-stage
codegen on the executors. The one exception is :func:`decode_entities`, an
Arrow-batched pandas UDF, because HTML5 character references need a 2,231-entry
lookup that Spark SQL has no function for.
"""

from __future__ import annotations

import html
import itertools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters with no Unicode decomposition, and typographic marks, folded by hand
# (everything else in the Latin blocks is folded by dropping combining marks).
LATIN_SPECIAL_FOLDS = {
    "Æ": "AE", "æ": "ae", "Ð": "D", "ð": "d", "Đ": "D", "đ": "d",
    "Ħ": "H", "ħ": "h", "ı": "i", "Ŀ": "L", "ŀ": "l", "Ł": "L", "ł": "l",
    "Ø": "O", "ø": "o", "Œ": "OE", "œ": "oe", "ß": "ss", "Þ": "Th", "þ": "th",
    "Ŋ": "NG", "ŋ": "ng", "Ə": "E", "ə": "e", "Ŧ": "T", "ŧ": "t", "‘": "'", "’": "'", "ʼ": "'",
}

# Unicode blocks treated as Latin script: Latin-1 Supplement letters, Latin
# Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Derive the fold from Unicode data: one-to-one pairs for ``translate`` and
    the few one-to-many expansions that need ``replace``."""
    src, dst, multi = [], [], []
    for cp in itertools.chain(*_LATIN_RANGES):
        ch = chr(cp)
        if ch in LATIN_SPECIAL_FOLDS:
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base == ch or not base.isascii() or not base:
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    for ch, base in LATIN_SPECIAL_FOLDS.items():
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi.append((ch, base))
    return "".join(src), "".join(dst), multi


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _fold_tables()

# Accents that follow their letter as characters of their own (U+0300 to U+036F).
_COMBINING = "".join(map(chr, range(0x300, 0x370)))

# Marks deleted from names before they become join keys.
NAME_PUNCTUATION = "*.'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_fold(c: Column | str) -> Column:
    """Transliterate Latin letters to ASCII: accents dropped, whether part of
    the letter or a character behind it, ``đ``->``d``,
    ``ł``->``l``, ``ø``->``o``, ``ß``->``ss``, curly apostrophes to ``'``.
    Characters of other scripts pass through unchanged."""
    out = _col(c)
    for ch, base in _FOLD_MULTI:
        out = F.replace(out, F.lit(ch), F.lit(base))
    # translate() deletes the characters that have no counterpart.
    return F.translate(out, _FOLD_SRC + _COMBINING, _FOLD_DST)


def strip_name_punctuation(c: Column | str) -> Column:
    """Delete ``*``, ``.`` and ``'``; hyphens stay."""
    return F.translate(_col(c), NAME_PUNCTUATION, "")


def snake_lower(c: Column | str) -> Column:
    """Turn each space into ``_`` and lower-case. No trimming or collapsing."""
    return F.lower(F.translate(_col(c), " ", "_"))


def normalize_name(c: Column | str) -> Column:
    """The player join key: fold to ASCII, delete name punctuation, snake-case.

    Folding comes first so that curly apostrophes become ``'`` and are deleted
    with the straight ones. The key of a key is itself."""
    return snake_lower(strip_name_punctuation(ascii_fold(_col(c).cast("string"))))


def strip_after_comma(c: Column | str) -> Column:
    """The part of a listed name before its first comma (all of it if none)."""
    return F.substring_index(_col(c), ",", 1)


def parse_whole_number(c: Column | str, strip: str = "$,", trim: bool = True) -> Column:
    """Parse money text such as ``$1,250,000`` as a whole number.

    The characters in ``strip`` are deleted, surrounding spaces are trimmed when
    ``trim`` is set, and what remains must be ASCII digits; anything else (empty,
    ``--``, ``n/a``, a fraction, an overflow) gives null instead of an error."""
    s = F.translate(_col(c), strip, "")
    if trim:
        s = F.trim(s)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def parse_currency(c: Column | str) -> Column:
    """``$1,250,000`` (optionally with surrounding spaces) -> 1250000; else null."""
    return parse_whole_number(c, "$,", trim=True)


def coerce_int(c: Column | str) -> Column:
    """A cell's value as a whole number when it is optional white space, an
    optional sign and digits only; else null."""
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("bigint"))


def season_end_year(c: Column | str) -> Column:
    """Season label to end year: ``1984-85`` -> 1985, ``1999-00`` -> 2000 and a
    bare ``2019`` -> 2019. Anything else gives null."""
    s = F.trim(_col(c))
    return (
        F.when(s.rlike("^[0-9]{4}-[0-9]{2}$"), F.substring(s, 1, 4).cast("int") + 1)
        .when(s.rlike("^[0-9]{4}$"), s.cast("int"))
    )


# Comments and script elements: their text is never document content.
SKIPPED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)"
# One tag: a '<' up to the next '>'.
TAG = r"<[^>]*>"


def strip_skipped_markup(c: Column | str) -> Column:
    """Remove comments and scripts, scanning left to right as a browser does."""
    return F.regexp_replace(_col(c), SKIPPED_MARKUP, "")


def strip_tags(c: Column | str) -> Column:
    """Remove every tag, keeping the text between tags as it is."""
    return F.regexp_replace(_col(c), TAG, "")


def _unescape(v):
    return html.unescape(v) if isinstance(v, str) else v


@F.pandas_udf(T.StringType())
def decode_entities(s: pd.Series) -> pd.Series:
    """Decode each HTML5 named or numeric character reference once."""
    return s.map(_unescape)


def html_text(c: Column | str) -> Column:
    """All text of a fragment: tags removed, then character references decoded."""
    return decode_entities(strip_tags(c))
