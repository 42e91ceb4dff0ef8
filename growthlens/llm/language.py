"""Language identification by spans: script ranges, then Viterbi over words.

Each distinct word gets a score per language from the frequencies of its
letter runs. The script of its letters rules out languages that are not written
in it. Viterbi then labels every word of a text, with a penalty for each change
of language, so that names and shared words follow their surroundings and only
real passages in another language become spans of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.texts import Texts, blocks, map_texts, mixed

#: First code points of Unicode ranges, and the script that begins there; "" has no letters to tell.
SCRIPTS = (
    (0x0000, ""), (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"),
    (0x2C00, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x2D00, "georgian"), (0x2D30, "other"), (0x2DE0, "cyrillic"), (0x2E00, "han"),
    (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
_NAMES = sorted({name for _, name in SCRIPTS})
_FIRST = np.array([first for first, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
SPANS = "array<struct<lang: string, first_word: long, n_words: long>>"


def _letter_runs(texts: Texts, place: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the runs of 2 to 4 bytes of each chosen word with its borders, and the owner of each run."""
    starts, lengths = texts.starts[place], texts.ends[place] - texts.starts[place]
    begins = np.concatenate([[0], np.cumsum(lengths + 2)])
    flat = np.full(begins[-1] + 3, 32, np.uint64)
    owner = np.repeat(np.arange(len(place)), lengths)
    inside = np.arange(len(owner)) - np.repeat(begins[:-1] - 2 * np.arange(len(place)), lengths)
    letters = texts.data[np.repeat(starts, lengths) + inside].astype(np.uint64)
    flat[np.repeat(begins[:-1], lengths) + inside + 1] = letters + np.uint64(32) * ((letters >= 65) & (letters <= 90)).astype(np.uint64)
    whose = np.repeat(np.arange(len(place)), lengths + 2)
    at, runs, owners = np.arange(len(whose)), [], []
    for n in (2, 3, 4):
        fits = at + n <= begins[whose + 1]
        code = np.full(np.count_nonzero(fits), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + flat[at[fits] + k]
        runs.append(mixed(code) % np.uint64(slots))
        owners.append(whose[fits])
    return np.concatenate(runs).astype(np.int64), np.concatenate(owners)


@cache
def _script_of_letters() -> np.ndarray:
    """For each code point, its script's place in _NAMES; that of "" where it is no letter."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    return np.where(letter, _SCRIPT[np.searchsorted(_FIRST, points, "right") - 1], _NAMES.index("")).astype(np.uint8)


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points whose UTF-8 bytes begin at the given places of data."""
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    a, b, c, d = (wide[at + k] for k in range(4))
    b, c, d = b & 63, c & 63, d & 63
    return np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c], (a & 7) << 18 | b << 12 | c << 6 | d)


def _scripts(texts: Texts, place: np.ndarray) -> np.ndarray:
    """The script of each chosen word: that of its last letter."""
    starts, lengths = texts.starts[place], texts.ends[place] - texts.starts[place]
    owner = np.repeat(np.arange(len(place)), lengths)
    at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    begins = (texts.data[at] & 0xC0) != 0x80
    script = _script_of_letters()[_code_points(texts.data, at[begins])]
    letter = script != _NAMES.index("")
    out = np.full(len(place), _NAMES.index(""))
    out[owner[begins][letter]] = script[letter]
    return out


@dataclass
class LanguageModel:
    """languages: sorted names. runs: log-probability of each slot by language.
    scripts: whether a language is written in a script. penalty: cost of a
    change of language, in the same logarithmic units."""

    languages: list[str]
    runs: np.ndarray
    scripts: np.ndarray
    penalty: float = 12.0

    def word_scores(self, texts: Texts, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores by word and language, above or below the word's mean; and which words have letters."""
        slots, owner = _letter_runs(texts, place, len(self.runs))
        scripts = _scripts(texts, place)
        out = np.stack([np.bincount(owner, weights=self.runs[slots, k], minlength=len(place)) for k in range(len(self.languages))], 1)
        out /= np.maximum(np.bincount(owner, minlength=len(place)), 1)[:, None] / 3
        candidates = self.scripts[scripts]
        none = ~candidates.any(1)
        out = np.where(candidates, out, out.min(1, initial=0, keepdims=True) - 8)
        out -= out.max(1, initial=-1e9, keepdims=True)
        out[none] = 0
        return np.maximum(out, -8), scripts != _NAMES.index("")


def _best_paths(scores: np.ndarray, begins: np.ndarray, lengths: np.ndarray, penalty: float, path: np.ndarray) -> None:
    """Sets path, for each text (a stretch of scores), to the languages with the greatest sum of scores less the penalties.

    All texts advance together, word by word, the longest first, so that each
    step works on those that are left.
    """
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    left = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    stay, source = np.ones(scores.shape, bool), np.zeros(len(scores), np.int64)
    best, rows = scores[begins], np.arange(len(begins))
    for i in range(1, lengths[0]):
        n = left[i]
        at, own = begins[:n] + i, best[:n]
        top = own.argmax(1)
        change = (own[rows[:n], top] - penalty)[:, None]
        stay[at], source[at] = own >= change, top
        np.maximum(own, change, out=own)
        own += scores[at]
    now = best.argmax(1)
    for i in range(lengths[0] - 1, 0, -1):
        n = left[i]
        at = begins[:n] + i
        path[at] = own = now[:n]
        now[:n] = np.where(stay[at, own], own, source[at])
    path[begins] = now


def _one_language(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best single language, and whether no change of language can pay.

    A stretch in other languages costs at least one penalty, so none pays when
    no stretch of words gains that much even with free changes among the others.
    """
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, 0, dtype=np.float64)])
    best = (sums[firsts[1:]] - sums[firsts[:-1]]).argmax(1)
    if scores.shape[1] == 1:
        return best, np.ones(len(best), bool)
    own = np.repeat(best, np.diff(firsts))
    at = np.arange(len(own))
    base = scores[at, own]
    others = scores.copy()
    others[at, own] = -np.inf
    gains = np.concatenate([[0], np.cumsum(others.max(1) - base)])
    # A fall between texts, deeper than any sum within one, starts the running minimum anew.
    fall = np.repeat(np.arange(len(best)), np.diff(firsts)) * (np.ptp(gains) + 1)
    least = np.minimum.accumulate(gains[:-1] - fall)
    most = np.full(len(best), 0.0)
    np.maximum.at(most, np.repeat(np.arange(len(best)), np.diff(firsts)), gains[1:] - fall - least)
    return best, most <= penalty


def label_spans(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """docs with spans, the languages of each whole text in order; lang_pred, that of most words with letters; and score, their share.

    A text without letters, or a null one, has lang_pred "und" and score 0.
    Equal shares go to the language that sorts first.
    """
    names = np.array(model.languages)

    def compute(texts: Texts) -> dict:
        _, place, codes = texts.vocabulary()
        by_word, letters = model.word_scores(texts, place)
        scores, letters = by_word[codes], letters[codes]
        best, plain = _one_language(scores, texts.firsts, model.penalty)
        path = np.repeat(best, np.diff(texts.firsts))
        if not plain.all():
            _best_paths(scores, texts.firsts[:-1][~plain], np.diff(texts.firsts)[~plain], model.penalty, path)
        owner = texts.text_of_word()
        shares = np.bincount(owner[letters] * len(names) + path[letters], minlength=len(texts) * len(names)).reshape(len(texts), -1)
        total, top = shares.sum(1), shares.argmax(1)
        begins = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])])[: len(path)])
        spans = pa.StructArray.from_arrays(
            [pa.array(names[path[begins]], pa.string()), pa.array(begins - texts.firsts[owner[begins]]), pa.array(np.diff(np.append(begins, len(path))))],
            fields=[pa.field("lang", pa.string()), pa.field("first_word", pa.int64()), pa.field("n_words", pa.int64())],
        )
        return {
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, texts.firsts), pa.int32()), spans),
            "lang_pred": np.where(total > 0, names[top], "und").astype(object),
            "score": shares.max(1) / np.maximum(total, 1),
        }

    return map_texts(docs, compute, f"spans {SPANS}, lang_pred string, score double", keep)


def fit_languages(labelled: DataFrame, slots: int = 1 << 15, least_script_share: float = 0.02) -> LanguageModel:
    """A model from every row of labelled(text, lang) with a language.

    The model's size is slots times the number of languages, whatever the
    amount of text. A language counts as written in each script that at least
    least_script_share of its words use. Without labelled rows every text is "und".
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch, texts in blocks(batches, "text"):
            if not len(texts.starts):
                continue
            _, place, codes = texts.vocabulary()
            run, owner = _letter_runs(texts, place, slots)
            scripts = _scripts(texts, place)
            langs = np.array(batch.column("lang").to_pylist(), object)[texts.text_of_word()]
            for lang in set(langs):
                times = np.bincount(codes[langs == lang], minlength=len(place))
                total = sums.setdefault(lang, np.zeros(slots + len(_NAMES)))
                total[:slots] += np.bincount(run, weights=times[owner], minlength=slots)
                total[slots:] += np.bincount(scripts, weights=times, minlength=len(_NAMES))
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at].astype(np.int64))], names=["lang", "slot", "n"])

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
    table = rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return LanguageModel(["und"], np.zeros((slots, 1), np.float32), np.zeros((len(_NAMES), 1), bool))
    languages = sorted(table["lang"].unique())
    counts = np.zeros((slots + len(_NAMES), len(languages)))
    counts[table["slot"], table["lang"].map(languages.index)] = table["n"]
    runs, scripts = counts[:slots] + 0.5, counts[slots:].copy()
    scripts[_NAMES.index("")] = 0
    written = scripts >= least_script_share * np.maximum(scripts.sum(0), 1)
    written[_NAMES.index("")] = False
    return LanguageModel(languages, np.log(runs / runs.sum(0)).astype(np.float32), written)


def held_out() -> Column:
    """The third of the documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, from a model of the rows that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return label_spans(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def single_language_documents(spark: SparkSession, docs: DataFrame, root: str, least_score: float = 0.35) -> DataFrame:
    """The documents with letters of which at least least_score of the words are in one language, with their own columns."""
    model = fit_languages(docs.where(~held_out()))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return label_spans(rows, model, ["_row"]).where((F.col("lang_pred") != "und") & (F.col("score") >= least_score)).select("_row.*")
