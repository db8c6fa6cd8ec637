"""Text expressions for wiki lines and the saved link-graph layout.

Spark's regular expressions are Java's, so ``.`` already stops at the line
terminators \\n, \\r, U+0085, U+2028 and U+2029, which is the rule the corpus
format relies on.  Nothing here needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
# Tabs, carriage returns and spaces go; a no-break space (U+00A0) stays.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Shortest [[...]] on one line; nested openings are kept inside the match.
LINK_PATTERN = r"\[\[.*?\]\]"

# Delimiters of the saved link-graph text layout:
#   page<TAB>#!#!#<pageRank>R</pageRank><outlinks>A####B####</outlinks>
RECORD_DELIMITER = "#!#!#"
OUTLINK_DELIMITER = "####"
RANK_TAG = "pageRank"
OUTLINKS_TAG = "outlinks"

# A decimal or hexadecimal floating literal as Java's Double.valueOf reads it
# (after trimming), with the optional f/F/d/D type suffix.
_JAVA_DOUBLE = (
    r"^[+-]?(NaN|Infinity|("
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    r"|(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    r")[fFdD]?)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends (``F.trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def first_tag(c: Column | str, tag: str) -> Column:
    """Text of the first ``<tag>...</tag>`` (at least one character), or ''.

    Case-sensitive, no attributes, shortest match, not across line terminators.
    The tag name is used as written, like the original record helper.
    """
    return F.regexp_extract(_col(c), f"<{tag}>(.+?)</{tag}>", 1)


def link_targets(line: Column | str) -> Column:
    """Cleaned targets of every ``[[...]]`` in a line, in order.

    Each match loses every '[[' and then every ']]'; matches that become ''
    are dropped, the rest are trimmed (so '[[ ]]' yields '').
    """
    raw = F.regexp_extract_all(_col(line), F.lit(LINK_PATTERN), F.lit(0))
    cleaned = F.transform(
        raw, lambda m: F.replace(F.replace(m, F.lit("[["), F.lit("")), F.lit("]]"), F.lit("")))
    kept = F.filter(cleaned, lambda t: t != F.lit(""))
    return F.transform(kept, jtrim)


def is_staging_file(path: Column | str) -> Column:
    """True when the last '/'-separated segment starts with '_' or '.'.

    Hadoop-style file scans skip such files, so a table of lines that records
    its source file applies the same rule.
    """
    segment = F.substring_index(_col(path), "/", -1)
    return F.left(segment, F.lit(1)).isin("_", ".")


def double_text(c: Column | str) -> Column:
    """Java's text form of a double: 0.15000000000000002, 5.0E-4, Infinity."""
    return _col(c).cast("string")


def parse_java_double(text: Column | str) -> Column:
    """Read text the way Java's Double.valueOf does; null where Java would fail.

    Padding is ignored, 'Infinity' and 'NaN' (with an optional sign) are
    accepted, and so is a trailing f/F/d/D; 'inf', '0.1.5' or '' are not.
    """
    t = jtrim(text)
    body = F.regexp_replace(t, r"[fFdD]$", "")
    unsigned = F.regexp_replace(body, r"^[+-]", "")
    negative = F.startswith(body, F.lit("-"))
    value = (F.when(unsigned == "NaN", F.lit(float("nan")))
             .when((unsigned == "Infinity") & negative, F.lit(float("-inf")))
             .when(unsigned == "Infinity", F.lit(float("inf")))
             .otherwise(body.try_cast("double")))
    return F.when(F.regexp_like(t, F.lit(_JAVA_DOUBLE)), value)


def split_dropping_trailing_empty(text: Column | str, delimiter: str) -> Column:
    """Split like Java's String.split: trailing empty pieces are removed.

    Text without the delimiter gives a one-element list ('' gives ['']);
    text made only of delimiters gives an empty list.
    """
    t = _col(text)
    pieces = F.split(t, F.lit(delimiter), -1)
    nonempty_from_end = F.array_position(F.reverse(F.transform(pieces, lambda p: p != F.lit(""))),
                                         F.lit(True))
    keep = F.when(nonempty_from_end == 0, F.lit(0)).otherwise(F.size(pieces) - nonempty_from_end + 1)
    return F.when(~F.contains(t, F.lit(delimiter)), F.array(t)).otherwise(
        F.slice(pieces, F.lit(1), keep.cast("int")))
