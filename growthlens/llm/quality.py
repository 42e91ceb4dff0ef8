"""Quality rules: text statistics and a decision list learned from labels.

A decision list is an ordered set of rules such as "symbols per character
above 0.09 and words below 300: reject". Sequential covering learns them: each
rule grows one threshold at a time on two thirds of the labelled rows (each set
midway between the values it parts), loses the thresholds that do not help on
the remaining third, and takes the rows that it covers out of the training set. The result is an ordinary Spark conditional
expression that people can read and change.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.checkpoints import cut
from growthlens.llm.texts import Texts, map_texts, mixed, span_hashes

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long"
_SYMBOL, _CAPITAL, _MARK = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", range(65, 91), b"!?;:=+~^_@/\\()[]{}"))
#: What rules may look at, as SQL over the statistics.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


def _distinct_per_text(texts: Texts, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    _, place = np.unique(mixed(hashes + owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[place], minlength=len(texts))


def _repeated_words(texts: Texts) -> np.ndarray:
    """Words of each text that lie in a run of three words found twice or more in it."""
    words, owner = texts.word_hashes(), texts.text_of_word()
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= 3:
        runs = np.flatnonzero(owner[2:] == owner[:-2])
        key = mixed((words[runs] * np.uint64(3) + words[runs + 1]) * np.uint64(5) + words[runs + 2] + owner[runs].astype(np.uint64))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(key), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        hit = np.zeros(len(words), bool)
        for k in range(3):
            hit[runs[twice] + k] = True
        np.cumsum(hit, out=covered[1:])
    return np.diff(covered[texts.firsts])


def _statistics(texts: Texts) -> dict:
    data = texts.data
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(texts.bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    with_word = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    space = np.isin(data, [32, *range(9, 14)])
    return {
        "n_words": np.diff(texts.firsts),
        "word_chars": texts.counted(((data & 0xC0) != 0x80) & ~space),
        "n_symbols": texts.counted(_SYMBOL[data]),
        "n_dup_lines": np.bincount(owner, minlength=len(texts)) - _distinct_per_text(texts, span_hashes(data, starts, ends), owner),
        "n_repeat_words": _repeated_words(texts),
        "n_capitals": texts.counted(_CAPITAL[data]),
        "n_marks": texts.counted(_MARK[data]),
    }


def text_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """docs with counts over each whole text.

    n_words; word_chars: code points in words; n_symbols: characters of
    #*$%&|<>; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in three-word runs found twice or more; n_capitals:
    A to Z; n_marks: other punctuation than full stop and comma. A null or
    empty text has zero of each. Columns of these names are replaced.
    """
    return map_texts(docs, _statistics, STATISTICS, keep)


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: above the value, or at most the value."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        x = F.expr(FEATURES[self.feature])
        return x > self.value if self.above else x <= self.value

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.feature] > self.value) == self.above


def _covered(rule: list[Threshold], rows: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(rows.values()))), bool)
    for t in rule:
        out &= t.holds(rows)
    return out


def _grown(rows: dict[str, np.ndarray], bad: np.ndarray, steps: int, most: int) -> list[Threshold]:
    """Thresholds added one at a time, each with the greatest information gain for finding bad rows."""
    rule: list[Threshold] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and bad[inside].mean() < 1:
        before, best = np.log2(bad[inside].mean()), (0.0, None)
        for name, values in rows.items():
            for value in np.unique(np.quantile(values[inside], np.linspace(0, 1, steps))):
                high = values[inside] > value
                for above, hit in ((True, high), (False, ~high)):
                    good = np.count_nonzero(bad[inside] & hit)
                    if good:
                        gain = good * (np.log2(good / np.count_nonzero(hit)) - before)
                        best = max(best, (gain, Threshold(name, above, float(value))), key=lambda x: x[0])
        if best[1] is None:
            break
        chosen = best[1]
        values = rows[chosen.feature][inside]
        higher = values[values > chosen.value]
        gap = (values[values <= chosen.value].max() + higher.min()) / 2 if len(higher) else chosen.value
        rule.append(Threshold(chosen.feature, chosen.above, float(gap)))
        inside &= rule[-1].holds(rows)
    return rule


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, steps: int = 64, most_thresholds: int = 4) -> list[list[Threshold]]:
    """Ordered rules that find bad rows, by sequential covering.

    rows has an array for each feature. A rule stays only if at least
    least_precision of the unseen rows that it covers are bad; the first rule
    that misses this ends the list. Without rows of both kinds there is none.
    """
    rules: list[list[Threshold]] = []
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while True:
        grow, prune = left & ~held, left & held
        if not bad[grow].any() or bad[grow].all() or not bad[prune].any():
            return rules
        rule = _grown({k: v[grow] for k, v in rows.items()}, bad[grow], steps, most_thresholds)
        unseen = {k: v[prune] for k, v in rows.items()}

        def worth(r: list[Threshold]) -> float:
            hit = _covered(r, unseen)
            return (np.count_nonzero(hit & bad[prune]) - np.count_nonzero(hit & ~bad[prune])) / max(1, np.count_nonzero(hit)) if r else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covered(rule, unseen)
        if not rule or not hit.any() or bad[prune][hit].mean() < least_precision:
            return rules
        rules.append(rule)
        left &= ~_covered(rule, rows)


def passes(rules: list[list[Threshold]]) -> Column:
    """The decision list as one ordered conditional: false at the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        holds = F.lit(True)
        for t in rule:
            holds = holds & t.column()
        verdict = F.when(holds, F.lit(False)) if verdict is None else verdict.when(holds, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def fit_rules(statistics: DataFrame, labels: DataFrame, most_rows: int = 50_000) -> list[list[Threshold]]:
    """Rules learned from labels(doc_id, quality), where quality 0 is bad, on rows that pass the base limits.

    At most most_rows labelled rows are used, those with the smallest hash of
    their id, so the fit takes a bounded amount of the driver's memory.
    """
    labelled = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("_quality"))
    features = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    open_rows = statistics.where(~base_failed())
    sample = open_rows.join(labelled, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("_quality", *features).toPandas()
    return learn_rules({f: sample[f].to_numpy(float) for f in FEATURES}, (sample["_quality"] == 0).to_numpy())


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, whether it fails the base limits, and whether it is kept by the learned rules too."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    statistics = cut(text_statistics(docs, ["doc_id"]))
    rules = fit_rules(statistics, spark.read.parquet(f"{root}/labels.parquet"))
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passes(rules))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the base limits and the learned rules, with their own columns."""
    statistics = cut(text_statistics(docs, ["doc_id"]))
    rules = fit_rules(statistics, spark.read.parquet(f"{root}/labels.parquet"))
    added = text_statistics(docs.select(F.struct(*docs.columns).alias("_row"), "text"), ["_row"])
    return added.where(~base_failed() & passes(rules)).select("_row.*")
