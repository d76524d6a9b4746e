"""Secrets in texts: known patterns, and tokens that a battery of randomness tests cannot tell from noise."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import let, read

#: Kinds with a fixed pattern, in the order that breaks ties.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
#: Part of a long token: up to an equals sign between name and value, or with the padding at its end.
TOKEN = r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+(?:=+(?![A-Za-z0-9+/_=-]))?"
#: Encodings in the order they are tried: what its tokens look like, and its symbols.
ENCODINGS = (
    (r"[0-9a-f]+", "0123456789abcdef"),
    (r"[0-9A-F]+", "0123456789ABCDEF"),
    (r"[A-Z2-7]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"[0-9a-z]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"[A-Za-z0-9+/]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"[A-Za-z0-9_-]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Least token length of each class, and the share of false rejections allowed there.  Tests of short
#: tokens are weak, so they are rejected more readily.
LEVELS = {20: 0.1, 32: 0.05, 64: 0.01}
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: int, value: int = 0, least: int = 1) -> Column:
    """Spans of the leftmost non-overlapping matches whose group ``value`` has ``least`` characters or more.

    A match begins where the texts between matches and the matches before it end.
    """
    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("groups"),
    )
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPANS).alias("spans"))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far.at + x.gap
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + x.size).alias("end"))
        spans = F.coalesce(so_far.spans, F.array().cast(_SPANS))
        return F.struct((begin + x.size).alias("at"), F.when(x.kept, F.array_append(spans, span)).otherwise(spans).alias("spans"))

    each = let(
        found,
        lambda m: F.transform(
            m.hits,
            lambda x, i: F.struct(F.length(F.get(m.gaps, i)).alias("gap"), F.length(x).alias("size"), (F.length(F.get(m.groups, i)) >= least).alias("kept")),
        ),
    )
    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), F.coalesce(F.aggregate(each, start, step).spans, none)).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(N > z) of a standard normal N, to about seven digits (the usual five-term rational approximation)."""
    a = F.abs(z)
    t = 1 / (1 + 0.2316419 * a)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-a * a / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(token: Column) -> Column:
    """The probability that uniformly random symbols look as structured as ``token``; null without a known encoding.

    Fisher's method joins three tests over the symbols of the inferred encoding: chi-squared for
    even use of the alphabet, runs above and below its middle, and correlation of neighbours.
    """
    alphabet = F.coalesce(*[F.when(token.rlike(f"^{pattern}$"), F.lit(symbols)) for pattern, symbols in ENCODINGS])
    codes = F.transform(F.split(F.rtrim(token, F.lit("=")), ""), lambda c: F.instr(alphabet, c) - 1)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def figures(x: Column) -> Column:
        pairs = total(F.transform(F.array_distinct(x), lambda c: F.pow(F.size(x) - F.size(F.array_remove(x, c)), F.lit(2))))
        high = F.transform(x, lambda c: (2 * c >= F.length(alphabet)).cast("int"))
        changes = let(high, lambda h: total(F.transform(h, lambda b, i: F.coalesce((b != F.get(h, i - 1)).cast("int"), F.lit(0)))))
        products = total(F.transform(x, lambda c, i: c * F.get(x, (i + 1) % F.size(x))))
        return F.struct(
            F.size(x).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"), pairs.alias("pairs"), total(high).alias("high"),
            (changes + 1).alias("runs"), total(x).alias("sum"), total(F.transform(x, lambda c: c * c)).alias("squares"), products.alias("products"),
        )

    def combined(f: Column) -> Column:
        df = f.k - 1
        chi = F.greatest(F.lit(0.0), f.k / f.n * f.pairs - f.n)
        uniform = _upper_tail((F.pow(chi / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
        mean = 1 + 2 * f.high * (f.n - f.high) / f.n
        spread = (mean - 1) * (mean - 2) / (f.n - 1)
        runs = F.when(spread > 0, 2 * _upper_tail(F.abs(f.runs - mean) / F.sqrt(spread))).otherwise(F.pow(F.lit(2.0), 1 - f.n))
        varied = f.n * f.squares - f.sum * f.sum
        serial = F.when(varied > 0, 2 * _upper_tail(F.abs((f.n * f.products - f.sum * f.sum) / varied + 1 / (f.n - 1)) * F.sqrt(f.n)))
        logs = [F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-90))) for p in (uniform, runs, F.coalesce(serial, F.lit(0.0)))]
        half = -(logs[0] + logs[1] + logs[2])
        return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))

    return F.when(alphabet.isNotNull(), let(let(codes, figures), combined))


def _candidates(text: Column) -> Column:
    """Long tokens with digits and letters: their span, length class and how little they look like noise (tenths of powers of ten)."""
    spans = _matches(text, TOKEN, KINDS.index("random"), least=min(LEVELS))
    tokens = F.transform(spans, lambda s: F.struct(s.alias("span"), F.substring(text, s.start + 1, s.end - s.start).alias("token")))
    mixed = F.filter(tokens, lambda t: t.token.rlike("[0-9]") & t.token.rlike("[A-Za-z]"))
    scored = F.transform(
        mixed,
        lambda t: F.struct(
            t.span.alias("span"), F.greatest(*[F.when(F.length(t.token) >= n, F.lit(n)).otherwise(0) for n in LEVELS]).alias("size"),
            F.floor(-10 * F.log10(randomness(t.token))).cast("int").alias("structure"),
        ),
    )
    return F.filter(scored, lambda t: t.structure.isNotNull())


def structure_limits(docs: DataFrame, text_col: str = "text") -> dict[int, int]:
    """Per length class, the largest ``structure`` with which a token still counts as random.

    Benjamini and Hochberg's procedure over all tokens of the class, from the number of tokens
    at each value.  Only those counts, a few hundred per class, come to the driver.
    """
    found = docs.select(F.explode(_candidates(F.coalesce(F.col(text_col), F.lit("")))).alias("c")).groupBy("c.size", "c.structure").count()
    counts = defaultdict(dict)
    for size, structure, n in found.collect():
        counts[size][structure] = n
    limits = {}
    for size, by in counts.items():
        below, total, limits[size] = 0, sum(by.values()), max(by)
        for structure in sorted(by, reverse=True):
            below += by[structure]
            if 10 ** (-structure / 10) <= LEVELS[size] * below / total:
                limits[size] = structure - 1
    return limits


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: the sorted (start, kind, end) spans found in each whole text.

    Positions are code points and ends exclusive; ``kind`` is a place in ``KINDS``.  Patterned
    secrets always count.  Other long tokens count if the tests over all of ``docs`` do not
    reject them as structured and they touch no patterned one.  A null text has no secrets.
    Every row comes back; a column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = structure_limits(docs, text_col)
    known = F.concat(_matches(text, ASSIGN, 0, value=2, least=8), _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    if not limits:
        return docs.withColumn("secrets", F.sort_array(known))
    most = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    random = F.transform(F.filter(_candidates(text), lambda c: c.structure <= F.element_at(most, c["size"])), lambda c: c.span)
    both = let(known, lambda k: F.concat(k, F.filter(random, lambda r: ~F.exists(k, lambda s: (s.start < r.end) & (r.start < s.end)))))
    return docs.withColumn("secrets", F.sort_array(both))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that secrets cover replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        clear = F.when(s.start >= done.at, F.concat(F.substring(text, done.at + 1, s.start - done.at), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(done.at, s.end).alias("at"), F.concat(done.out, clear).alias("out"))

    cut = let(F.aggregate(secrets, start, step), lambda d: F.concat(d.out, F.substring(text, d.at + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, a checksum of the patterned spans, and all spans."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s.kind == i), False)).cast("long").alias(f"n_{KINDS[i]}") for i in range(4)]
    known = F.filter("secrets", lambda s: s.kind < 3)
    return found.select("doc_id", *counts[:3], F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), counts[3])
