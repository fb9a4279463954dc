"""Column expressions that key names: normalisation, accent folding, token and
character n-gram fingerprints, and the order-sensitive rolling signature.

All of them are native Spark expressions, so keying a column runs inside the
JVM on every partition with no Python in the loop.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by normalisation: C0 controls, ASCII punctuation except the
# backslash, DEL and the C1 controls. Tab and newline go too, joining neighbours.
DELETED_CHARS = r"[\x{00}-\x{1F}\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{9F}]+"

# Runs of Unicode space separators split tokens.
TOKEN_SEPARATOR = r"\p{Z}+"

# Key shared by all names too short to hold one n-gram.
BLANK_NGRAM_KEY = "(blank)"

_ACCENTED = re.compile(r"LATIN (?:CAPITAL|SMALL) LETTER ([A-Z]) WITH ")


def _accent_folds() -> dict[str, str]:
    """Accented Latin letters and the plain lower-case letter in their Unicode name."""
    names = ((chr(code), unicodedata.name(chr(code), "")) for code in range(0xC0, 0x1F00))
    return {char: found[1].lower() for char, name in names if (found := _ACCENTED.match(name))}


_FOLDS = _accent_folds()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c) -> Column:
    """Replace accented Latin letters with their plain lower-case letter."""
    return F.translate(_col(c), "".join(_FOLDS), "".join(_FOLDS.values()))


def normalize_name(c, fold: bool = False) -> Column:
    """Lower-case, then delete punctuation and control characters (see DELETED_CHARS)."""
    src = fold_accents(c) if fold else _col(c)
    return F.regexp_replace(F.lower(src), DELETED_CHARS, "")


def _sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def token_key(c, fold: bool = False) -> Column:
    """Order-free key: distinct tokens of the normalised name, sorted, joined by a space."""
    tokens = F.split(normalize_name(c, fold), TOKEN_SEPARATOR)
    return F.array_join(_sorted_distinct(F.array_remove(tokens, "")), " ")


def char_ngrams(s: Column, n: int) -> Column:
    """All substrings of ``n`` consecutive characters; empty when ``s`` is shorter."""
    last = F.char_length(s) - F.lit(n) + 1
    return F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(s, i, n)),
    ).otherwise(F.array().cast("array<string>"))


def ngram_text(c, fold: bool = False) -> Column:
    """The normalised name with ASCII white space removed, as n-gram keys see it."""
    return F.regexp_replace(normalize_name(c, fold), r"[ \t\n\r\x{0B}\x{0C}]", "")


def ngram_key_of(text_col: str, n: int = 6, blank: str | None = BLANK_NGRAM_KEY) -> Column:
    """Character n-gram key of a projected ``ngram_text`` column: distinct n-grams
    sorted and concatenated; texts shorter than ``n`` get ``blank``.

    Whole tables should project ``ngram_text`` first: the n-grams come from a
    lambda per character position, which would otherwise normalise the name
    again at every position.
    """
    s = F.col(text_col)
    key = F.array_join(_sorted_distinct(char_ngrams(s, n)), "")
    return F.when(F.char_length(s) >= n, key).otherwise(F.lit(blank))


def ngram_key(c, n: int = 6, blank: str | None = BLANK_NGRAM_KEY, fold: bool = False) -> Column:
    """Character n-gram key: ASCII white space removed, distinct n-grams sorted and
    concatenated. Names shorter than ``n`` get ``blank`` (null when ``blank`` is None).
    A one-expression form for small inputs; see ``ngram_key_of``."""
    s = ngram_text(c, fold)
    key = F.array_join(_sorted_distinct(char_ngrams(s, n)), "")
    return F.when(F.char_length(s) >= n, key).otherwise(F.lit(blank))


# Rolling signature constants: character hash h_i(c) = (3*code + 11*i) mod HASH_MOD + 1
# and the fold a <- (a * 2^(h_i(c) + 2)) mod FOLD_MOD + 1.
HASH_MOD = 90679
FOLD_MOD = 659


def _pow2_table() -> Column:
    # 2^e mod 659 for e = 0..657; 659 is prime, so 2^e repeats with period 658.
    return F.array(*[F.lit(pow(2, e, FOLD_MOD)).cast("long") for e in range(FOLD_MOD - 1)])


def code_points(c) -> Column:
    """Array of the Unicode code points of a string, in order."""
    s = _col(c)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(s), F.lit(1))),
        lambda i: F.ascii(F.substring(s, i, 1)).cast("long"),
    )


def _signature(codes: Column, n: int) -> Column:
    table = _pow2_table()

    def h(code: Column, i: Column) -> Column:
        return F.pmod(code * 3 + i * 11, F.lit(HASH_MOD)) + 1

    def sig_i(i: Column) -> Column:
        rest = F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0)))
        return F.aggregate(
            rest,
            h(F.element_at(codes, 1), i),
            lambda a, code: F.pmod(
                F.pmod(a, F.lit(FOLD_MOD))
                * F.element_at(table, (F.pmod(h(code, i) + 2, F.lit(FOLD_MOD - 1)) + 1).cast("int")),
                F.lit(FOLD_MOD),
            ) + 1,
        )

    return F.transform(F.sequence(F.lit(1), F.lit(n)).cast("array<long>"), sig_i)


def rolling_signature_codes(codes_col: str, n: int = 60) -> Column:
    """Order-sensitive signature from a projected, non-empty ``code_points`` column.

    Exact big-integer semantics: the power of two is reduced through Fermat's
    little theorem, so every intermediate fits a long. Each of the ``n`` values
    folds the codes in a lambda, so the codes must be a column, not an
    expression that would be recomputed per value.
    """
    return _signature(F.col(codes_col), n)


def rolling_signature(c, n: int = 60) -> Column:
    """Order-sensitive signature of a non-empty string: ``n`` folded character hashes.

    A one-expression form for small inputs; whole tables project ``code_points``
    and use ``rolling_signature_codes``.
    """
    return F.when(F.char_length(_col(c)) > 0, _signature(code_points(c), n))
