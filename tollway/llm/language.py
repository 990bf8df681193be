"""Language identification that looks at words first and at their letters when it must.

The model holds, for each language, the log frequency of its common words and of
character n-grams. A text's score for a language is the sum over its words: a
known word counts with its own log frequency; an unknown one with the mean over
its longest known n-grams, from four characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway.llm.text import slices
from tollway.sources.sinks import checkpoint_stage, new_run_dir

UNDETERMINED = "und"
LONGEST = 4
#: Score rows of seen words that a task keeps; beyond this it starts anew.
MAX_MEMO = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None):
    """Runs of letters in lower case, slice by slice."""
    for piece in slices(text or ""):
        yield _WORD.findall(piece.lower())


def _grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that training never reads."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


@dataclass
class LanguageModel:
    """Log frequencies by language; ``tables[0]`` is for words, ``tables[n]`` for n-grams of length n."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]

    def word_score(self, word: str) -> np.ndarray:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in range(LONGEST, 0, -1):
            found = [s for g in _grams(word, n) if (s := self.tables[n].get(g)) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)


class Scorer:
    """Predicts languages with a memo of word scores."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((1 << 12, len(self._model.languages)), np.float32)

    def _add(self, found: list[str]) -> np.ndarray:
        rows = list(map(self._rows.get, found))
        if None in rows:
            if len(self._rows) > MAX_MEMO:
                self._forget()
            for word in dict.fromkeys(found):
                if word not in self._rows:
                    n = self._rows[word] = len(self._rows)
                    if n == len(self._scores):
                        self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
                    self._scores[n] = self._model.word_score(word)
            rows = list(map(self._rows.__getitem__, found))
        return self._scores[rows].sum(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; the first in alphabetical order where several tie."""
        total, letters = np.zeros(len(self._model.languages)), False
        for found in words(text):
            letters = letters or any(map(str.isalpha, "".join(found[:100]))) or any(map(str.isalpha, "".join(found)))
            if found and self._model.languages:
                total += self._add(found)
        if not letters or not self._model.languages:
            return UNDETERMINED, 0.0
        best = int(np.argmax(total))
        return self._model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _token_counts(batches):
    """Task function: how often each word and n-gram occurs by language."""
    kinds = pa.string(), pa.int32(), pa.string(), pa.int64()
    for batch in batches:
        seen: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for found in words(text):
                seen.setdefault(lang, Counter()).update(found)
        rows = []
        for lang, counted in seen.items():
            rows += ((lang, 0, w, n) for w, n in counted.items())
            for size in range(1, LONGEST + 1):
                grams: Counter = Counter()
                for word, n in counted.items():
                    for gram in _grams(word, size):
                        grams[gram] += n
                rows += ((lang, size, g, n) for g, n in grams.items())
        if rows:
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "token", "n"])


def even_shares(sizes: dict[str, int], total: int) -> dict[str, float]:
    """``total`` dealt evenly over ``sizes``; what the small ones can't take goes to the others."""
    shares, left = {}, float(total)
    for i, (name, size) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        shares[name] = min(size, left / (len(sizes) - i))
        left -= shares[name]
    return shares


def train(docs: DataFrame, max_documents: int = 20_000, max_tokens: int = 30_000) -> LanguageModel:
    """Learn from the texts and languages of ``docs``, without the held-out third.

    At most about ``max_documents`` labelled documents are read, picked by a hash of
    ``doc_id``. Languages share them evenly, and those with fewer are read whole. Each language keeps its ``max_tokens`` most frequent words and
    n-grams of each length; both bound the model, which the driver holds.
    """
    labelled = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL").where(~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # the model has a column for each
    if sum(sizes.values()) > max_documents:
        rates = [(lang, n / sizes[lang]) for lang, n in even_shares(sizes, max_documents).items()]
        rates = docs.sparkSession.createDataFrame(rates, labelled.select("lang", F.lit(1.0).alias("rate")).schema)
        draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
        labelled = labelled.join(F.broadcast(rates), "lang").where(draw < F.col("rate"))
    counted = (
        labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .mapInArrow(_token_counts, "lang string, kind int, token string, n long")
        .groupBy("lang", "kind", "token")
        .agg(F.sum("n").alias("n"))
    )
    top = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "token")
    counted = checkpoint_stage(counted, new_run_dir(docs.sparkSession, "language_counts"))
    totals = counted.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    kept = counted.withColumn("place", F.row_number().over(top)).where(F.col("place") <= max_tokens)
    rows = kept.drop("place").join(totals, ["lang", "kind"]).toArrow().to_pydict()

    languages = sorted(set(rows["lang"]))
    column = {lang: i for i, lang in enumerate(languages)}
    size = {(lang, kind): total for lang, kind, total in zip(rows["lang"], rows["kind"], rows["total"], strict=True)}
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST + 1)]
    # A token that a language lacks counts as half an occurrence there.
    floors = [np.log([0.5 / (size.get((lang, k), 0) + 1) for lang in languages]).astype(np.float32) for k in range(LONGEST + 1)]
    for lang, kind, token, n in zip(rows["lang"], rows["kind"], rows["token"], rows["n"], strict=True):
        scores = tables[kind].get(token)
        if scores is None:
            scores = tables[kind][token] = floors[kind].copy()
        scores[column[lang]] = np.log(n / (size[lang, kind] + 1))
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of each row, from its whole text alone.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, or
    where the model knows no language. ``score`` is the probability of the predicted
    language. Columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of tokens it keeps

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([x[0] for x in found], pa.string()),
                    pa.array([x[1] for x in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    predicted = read.mapInArrow(run, "doc_id long, lang_pred string, score double")
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang`` set to the predicted language, without those whose language can't be told."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("lang")

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            found = pa.array([scorer.predict(t)[0] for t in batch.column("text").to_pylist()], pa.string())
            named = pa.table(batch.columns, names=batch.schema.names).set_column(at, "lang", found)
            keep = pc.not_equal(found, UNDETERMINED)
            yield from named.filter(keep).to_batches()

    return docs.mapInArrow(run, docs.withColumn("lang", F.col("lang").cast("string")).schema)
