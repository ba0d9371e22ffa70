"""Rule-based document quality: a threshold table compiled into Spark column expressions.

``measure_texts`` adds the measures and ``apply_rules`` turns a table of thresholds over them into
one condition per rule.  All of it runs inside Spark's own expressions, without user functions.

A word is a run of characters other than ASCII white space.  A null text counts as an empty one:
all its measures are 0 and it fails the minimum length.  Repeated rows are measured alike, and
extra columns pass through unless they carry the name of a measure, which is then replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Frequent function words of English, German, French and Spanish, as they stand inside a sentence.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der die ein eine für im ist mit nicht sich und von zu "
    "dans de des du elle en est et la le les ou par pas pour que qui sur un une "
    "como con del el es las los no o para por se su una y"
).split()


class Rule(NamedTuple):
    """``measure`` (an SQL expression) must lie in [low, high]; a null measure passes."""

    name: str
    measure: str
    low: float
    high: float


#: Documents that break one of these are dropped whatever the other rules say.
BASE_RULES = (
    Rule("length", "n_words", 10, float("inf")),
    Rule("repetition", "100 * n_repeat_words - 20 * n_words", float("-inf"), 0),
)
QUALITY_RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", 2, 20),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0, 0.2),
    # A short text may do without them.
    Rule("stop words", "if(n_words >= 40, n_stop_words / n_words, null)", 0.03, 1),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", 0, 0.5),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeated_positions(windows: Column) -> Column:
    """Sorted start positions of the windows whose hash occurs more than once."""
    keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The one-element array names the sorted rows, so that they are computed once per text.
    found = F.transform(
        F.array(keyed),
        lambda rows: F.filter(
            rows, lambda x, k: (x.h == F.get(rows, k - 1).h) | F.coalesce(x.h == F.get(rows, k + 1).h, F.lit(False))
        ),
    )
    return F.sort_array(F.transform(F.get(found, F.lit(0)), lambda x: x.i))


def _covered(starts: Column) -> Column:
    """Number of positions inside the windows that begin at the sorted ``starts``."""
    first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        starts,
        first,
        lambda s, i: F.struct(i.alias("last"), (s.n + F.least(i - s.last, F.lit(WINDOW))).alias("n")),
        lambda s: s.n,
    )


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the measures that the rules read.

    Added: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    that hold a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words
    inside five-word windows that occur at least twice in the text) and ``n_stop_words``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    documents = documents.withColumns(
        {"_words": _words(content), "_lines": F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))}
    ).withColumns({"_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    hashes = F.col("_hashes")
    window = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
    )
    documents = documents.withColumns({"_windows": window})
    repeats = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered(_repeated_positions(F.col("_windows")))
    ).otherwise(0)
    return documents.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeats.cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"),
        }
    ).drop("_words", "_lines", "_hashes", "_windows")


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a measured document breaks, in the table's order."""
    broken = [
        F.when(~F.expr(r.measure).cast("double").between(float(r.low), float(r.high)), F.lit(r.name)) for r in rules
    ]
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def apply_rules(
    documents: DataFrame, base: Sequence[Rule] = BASE_RULES, quality: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """Measured ``documents`` with ``base_failed``, ``failed`` (names of broken rules) and ``kept``."""
    return (
        measure_texts(documents)
        .withColumns({"base_failed": F.size(failed_rules(base)) > 0, "failed": failed_rules([*base, *quality])})
        .withColumn("kept", F.size("failed") == 0)
    )
