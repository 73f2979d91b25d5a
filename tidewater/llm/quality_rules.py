"""Quality rules as a ledger of failure bits, so that policies can change without reading texts again.

Every rule is evaluated once for a document. Its failure is one bit of a number,
kept beside the measurements. A policy is a set of rules, hence a bit mask: which
documents it keeps, and what each of its rules removes alone, follow from the
ledger by bit operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every rule's name and the condition under which a document fails it. A rule's bit is its
#: place here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "shouting": "100 * n_capital_words > 40 * n_words",
    "word_length": "word_chars > 20 * n_words or word_chars < 2 * n_words",
    "few_different_words": "20 * n_different_words < n_words",
}
#: Versioned policies: the rules that each applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}
_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words in three-word windows that occur twice or more, from the words' hashes."""

    def covered(places: Column) -> Column:
        # Each window adds the words up to the next one's begin, three at most.
        following = F.concat(F.slice(places, 2, F.size(places)), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(places, following, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0), lambda x, y: x + y)

    def repeated(ordered: Column) -> Column:
        def same(entry: Column, i: Column) -> Column:
            before, after = (F.get(ordered, F.when(i + k >= 0, i + k)) for k in (-1, 1))
            return F.coalesce(before.w == entry.w, F.lit(False)) | F.coalesce(after.w == entry.w, F.lit(False))

        return _let(F.sort_array(F.transform(F.filter(ordered, same), lambda entry: entry.i)), covered)

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, _let(F.sort_array(placed), repeated)).otherwise(0)

    def windows(own: Column) -> Column:
        every = F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda i: F.xxhash64(own[i], own[i + 1], own[i + 2]))
        return F.when(F.size(own) >= 3, _let(every, count)).otherwise(0)

    return windows(hashes)


def _measured(text: Column) -> Column:
    """All measurements of a text as one struct."""

    def of_words(words: Column) -> Column:
        def of_hashes(hashes: Column) -> Column:
            return F.struct(
                F.size(hashes).cast("long").alias("n_words"),
                F.size(F.array_distinct(hashes)).cast("long").alias("n_different_words"),
                _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            )

        return _let(F.transform(words, lambda word: F.xxhash64(word)), of_hashes)

    def of_lines(lines: Column) -> Column:
        size = F.size(lines)
        return F.struct(size.cast("long").alias("n_lines"), (size - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _let(F.array_remove(F.split(text, _SPACE, -1), ""), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        F.length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"(?<![^\s])\p{Lu}{2,}(?!\p{Ll})")).cast("long").alias("n_capital_words"),
    )


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's measurements and ``failures``, one bit for each rule it fails.

    One row per input row; texts are read whole and never leave their task. A null
    text counts as empty: no words, so the rule on few words fails. Repeated rows
    stay repeated. Other columns aren't read. An empty table gives an empty result.
    """
    found = docs.select(F.col(key).alias("key"), _measured(F.coalesce(text, F.lit(""))).alias("m"))
    found = found.select("key", "m.words.*", "m.lines.*", "m.word_chars", "m.n_symbols", "m.n_capital_words")
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return found.withColumn("failures", failures).withColumnRenamed("key", key)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in rules)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For every rule of a policy: documents that fail it, and those that only it removes."""
    rules = POLICIES[policy]
    own = F.col("failures").bitwiseAND(F.lit(mask(rules)))
    sums = []
    for rule in rules:
        bit = F.lit(mask((rule,)))
        counts = F.count_if(own.bitwiseAND(bit) != 0).alias("failed"), F.count_if(own == bit).alias("only_this")
        sums.append(F.struct(F.lit(rule).alias("rule"), *counts))
    return entries.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
