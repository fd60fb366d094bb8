"""Document quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements
and one failure bit per rule; policies are versioned sets of rules, applied to
the stored bits with a bitwise AND, and ablations (what a policy would keep
without one of its rules) are aggregations over the bits, so neither reads the
texts again.

Words are runs of characters other than space and the ASCII controls 9 to 13.
A null or empty text has no words: it fails ``few_words`` and is not kept.
Repeated rows are judged alike and each stay in the ledger.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 8

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_stutter_words")

#: Rule name to the condition on the measurements under which a document fails it, in bit order.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "duplicate_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "stuttered_words": lambda m: 4 * m["n_stutter_words"] > m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}

#: Policy version to the rules that reject a document under it.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "standard-1": tuple(RULES),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASUREMENTS``."""
    if not text:
        return (0,) * len(MEASUREMENTS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    solid = data.translate(None, SPACES)
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else words[:1]
    repeat = stutter = 0
    if n > 1:
        ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        stutter = int((ids[1:] == ids[:-1]).sum())
        repeat = _words_in_repeated_windows(ids)
    return (n, len(text) - (len(data) - len(solid)), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeat, stutter)


def _words_in_repeated_windows(ids: np.ndarray) -> int:
    """How many words lie in a window of eight words found twice or more."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = (windows ^ ids[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(ids) + 1, np.int32)
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges)[:-1] > 0).sum())


def _measurements(text: Column) -> Column:
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASUREMENTS), dtype="int64")

    # evaluated once per row, not once per reference to it
    return measure.asNondeterministic()(text)


def _failures(measured: str) -> Column:
    """The failure bits: bit i is set where the i-th rule fails."""
    bits = F.lit(0).cast("long")
    for i, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(F.col(measured)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def policy_mask(policy: str) -> int:
    """The bits of the rules of one policy version."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(fail_bits: Column, policy: str) -> Column:
    """Whether stored failure bits pass a policy."""
    return fail_bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``fail_bits``.

    Other columns of the input are not read, whatever their names.
    """
    measured = documents.select(F.col(id_column), _measurements(F.col(text_column)).alias("_m"))
    return measured.select(id_column, *(F.col(f"_m.{name}") for name in MEASUREMENTS),
                           _failures("_m").alias("fail_bits"))


def keep_documents(documents: DataFrame, policy: str = "standard-1", text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with all of their columns."""
    judged = "_quality_ledger"
    return documents.withColumn(judged, _measurements(F.col(text_column))) \
        .where(passes(_failures(judged), policy)).select(*(F.col(f"`{c}`") for c in documents.columns))


def ablations(ledger_rows: DataFrame, policy: str = "standard-1") -> DataFrame:
    """Per rule of a policy: documents failing it, documents failing only it
    (kept if the rule were dropped), and documents kept with all rules.

    Documents are first counted per distinct bitmask, of which there are at
    most two to the number of rules.
    """
    names, mask = list(RULES), policy_mask(policy)
    per_mask = ledger_rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]))
    each = per_mask.select("bits", "count", F.explode(rules).alias("r"))
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        total(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
        total(F.col("bits") == F.col("r.bit")).alias("failed_alone"),
        total(F.col("bits") == 0).alias("kept"))
