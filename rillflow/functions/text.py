"""Word extraction shared by every text job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of characters that are not white space. White space here is
# exactly Java's Character.isWhitespace set: U+0009-U+000D, U+001C-U+0020, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F and U+3000. No-break spaces
# (U+00A0, U+2007, U+202F) do not separate words.
WORD_PATTERN = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]+"
)


# The same white-space set as single characters, in code-point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; null text gives null.

    Every white-space character is first mapped to a plain space, so the split runs on a
    single literal character (no regular expression), and the empty pieces between
    adjacent separators are dropped. This gives the same words as extracting every
    maximal non-space run, in less time.
    """
    spaced = F.translate(text, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def word_total(text: Column) -> Column:
    """Number of words in ``text``; null and blank text count 0."""
    return F.coalesce(F.array_size(words(text)), F.lit(0))


def split_words(rows: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based, int) and ``word``.

    Case, punctuation and code points are kept exactly. Null, empty and blank texts
    give no rows. Runs inside the scan stage; no shuffle.
    """
    return rows.select(*keep, F.posexplode(words(F.col(text_col))).alias("pos", "word"))


def words_with_positions(rows: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per text and different word: ``keep`` columns, ``word`` and ``positions``, the
    ascending 0-based places of the word in the text.

    Each text's words are sorted beside their places, so that equal words form runs, and
    each run is cut out as one array. Runs inside the scan stage; no shuffle.
    """
    placed = F.transform(words(F.col(text_col)), lambda word, i: F.struct(word.alias("word"), i.alias("pos")))
    rows = rows.select(*keep, F.sort_array(placed).alias("_placed"))
    rows = rows.select(*keep, F.col("_placed.word").alias("_words"), F.col("_placed.pos").alias("_pos"))
    changes = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0))), lambda a, b: a.eqNullSafe(b))
    last = F.filter(F.transform(changes, lambda same, i: F.when(~same, i)), lambda i: i.isNotNull())
    rows = rows.select(*keep, "_words", "_pos", last.alias("_last"))
    runs = F.transform(
        "_last",
        lambda end, i: F.struct(F.when(i > 0, F.get("_last", i - 1) + 1).otherwise(0).alias("start"), end.alias("end")),
    )
    rows = rows.select(*keep, "_words", "_pos", F.explode(runs).alias("_run"))
    start, end = F.col("_run.start"), F.col("_run.end")
    return rows.select(
        *keep, F.get("_words", start).alias("word"), F.slice("_pos", start + 1, end - start + 1).alias("positions")
    )
