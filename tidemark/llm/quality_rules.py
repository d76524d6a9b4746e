"""Document quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import let, read

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Very common English, German, French and Spanish words.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les par pour que qui sur un une "
    "como con de del el en es la las los no para por que se su un una y"
)

#: Up to so many repeated windows are looked up one by one; beyond, all windows are sorted with their places.
FEW = 24


@dataclass(frozen=True)
class Rule:
    """A document passes if the measure lies in the closed range."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=2, most=20),
    Rule("symbols_per_word", most=0.2),
    Rule("stop_word_ratio", least=0.03),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("repeated_word_ratio", most=0.5),
)


def _repeated(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(size)]))
    return F.when(F.size(words) > size, let(windows, lambda w: _covered(w, size))).otherwise(0)


def _covered(windows: Column, size: int) -> Column:
    """How many positions the windows with an equal one cover, given each window's hash in text order."""
    twice = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: F.get(s, k - 1) == x))
    return let(
        F.array_distinct(twice),
        lambda known: F.when(F.size(known) == 0, 0)
        .when(F.size(known) <= FEW, _spread(F.filter(F.sequence(F.lit(0), F.size(windows) - 1), lambda i: F.array_contains(known, F.get(windows, i))), size))
        .otherwise(_spread(_positions(windows), size)),
    )


def _positions(windows: Column) -> Column:
    """Sorted positions of the windows that have an equal one, for any number of them."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(placed, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1).h == x.h, F.lit(False)) | F.coalesce(F.get(s, k + 1).h == x.h, F.lit(False))))
    return F.sort_array(F.transform(twice, lambda x: x.i))


def _spread(positions: Column, size: int) -> Column:
    """How many words the windows of ``size`` words at these sorted positions cover together."""
    return let(
        positions,
        lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - x, F.lit(size)))), F.lit(0), lambda a, x: a + x
        ),
    )


def measures(text: Column) -> Column:
    """A struct of everything the rules compare, for one text; null is empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(rf"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, f"{SPACE}+", -1), lambda w: w != "")
    stop = list(dict.fromkeys(STOP_WORDS.split()))
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(stop))).alias("n_stop_words"),
        ),
    )
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long")
    return let(
        F.struct(counts.alias("c"), by_line.alias("l"), symbols.alias("s")),
        lambda m: F.struct(
            m.c.n_words.alias("n_words"), m.c.word_chars.alias("word_chars"), m.s.alias("n_symbols"),
            m.l.n_dup_lines.alias("n_dup_lines"), m.c.n_repeat_words.alias("n_repeat_words"),
            F.try_divide(m.c.word_chars, m.c.n_words).alias("mean_word_length"),
            F.try_divide(m.s, m.c.n_words).alias("symbols_per_word"),
            F.try_divide(m.c.n_stop_words, m.c.n_words).alias("stop_word_ratio"),
            F.try_divide(m.l.n_dup_lines, m.l.n_lines).alias("duplicate_line_ratio"),
            F.try_divide(m.c.n_repeat_words, m.c.n_words).alias("repeated_word_ratio"),
        ),
    )


def failed(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures that lie outside their rule's range; one without a value (no words) is outside."""
    tests = [
        F.when(F.coalesce(measured[r.measure].between(r.least, r.most), F.lit(False)), None).otherwise(r.measure) for r in rules
    ]
    return F.array_compact(F.array(*tests))


def quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` and the array ``failed`` of the rules each row breaks.

    Every row comes back, in one pass without a shuffle.  A null text counts as empty and
    fails the length rule.  Columns of those two names are replaced.
    """
    return docs.withColumn("measures", measures(F.col(text_col))).withColumn("failed", failed(F.col("measures"), rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the keep verdict of every document."""
    m = F.col("measures")
    base = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *(m[c].alias(c) for c in counts), base.alias("base_failed"), (~base & (F.size("failed") == 0)).alias("kept"), "failed"
    )
