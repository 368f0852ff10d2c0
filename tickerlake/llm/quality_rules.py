"""Quality rules as a ledger of failure bits.

``rule_ledger`` reads each text once. It stores the measurements and one bit
for each rule that the document fails. Policies are named sets of rules, so a
new policy, or the effect of leaving a rule out, is computed from the stored
bits without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 3

#: Rule name and the condition under which a document fails it; the position is the bit.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "capitals": lambda: 10 * F.col("n_capital_words") > 3 * F.col("n_words"),
    "word_length": lambda: F.col("word_chars") > 15 * F.col("n_words"),
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals"),
    "v2": tuple(RULES),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, though ``use`` may refer to it for every array element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice.

    Each window becomes a number: its hash with the low bits replaced by its place. Sorted, equal
    windows are neighbours, and the words of neighbours with equal hashes are compared.
    """

    def covered(places: Column) -> Column:
        width = lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, width), F.lit(0).cast("bigint"), lambda total, n: total + n)

    def places(words: Column, windows: Column, low: Column) -> Column:
        def same(one: Column, two: Column) -> Column:
            a, b = (x.bitwiseAND(low).cast("int") for x in (one, two))
            equal = one.bitwiseXOR(two).between(0, low)
            for k in range(WINDOW):
                equal &= F.get(words, a + k) == F.get(words, b + k)
            return equal

        found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))

    def packed(words: Column, low: Column) -> Column:
        window = lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW)))
        return F.sort_array(F.transform(words, lambda word, i: window(word, i).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i)))

    low_bits = lambda words: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(words)))) - 1
    found = lambda words: _once(low_bits(words), lambda low: _once(packed(words, low), lambda windows: places(words, windows, low)))
    return _once(_once(words, found), covered)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and ``failures``, a bit for each failed rule, of documents (doc_id and text; others are ignored).

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no words and fail ``few_words`` alone. Each row is judged by itself, so repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    split = documents.select("doc_id", text.alias("text"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    measured = split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        _once(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]{3,}")).cast("bigint").alias("n_capital_words"))
    counted = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", (F.col("lines.n") - F.col("lines.distinct")).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words", F.col("lines.n").cast("bigint").alias("n_lines"), "n_capital_words")
    failures = F.lit(0).cast("bigint")
    for bit, fails in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(fails(), F.lit(1 << bit)).otherwise(0).cast("bigint"))
    return counted.withColumn("failures", failures)


def policy_bits(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(policy)).cast("bigint")) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that leaving it out would keep."""
    own = F.col("failures").bitwiseAND(F.lit(policy_bits(policy)).cast("bigint"))
    sets = ledger.groupBy(own.alias("failures")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("bigint").alias("bit")) for name in POLICIES[policy]))
    each = sets.select("failures", "n", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_by_it_alone"))
