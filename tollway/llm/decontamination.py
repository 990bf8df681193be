"""Documents that hold benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units after a number become
typed placeholders, and all else is lower case without punctuation. Capitals don't
always tell names, so windows are read in up to three ways: with the capitalised
words within sentences as names, with those that begin a sentence too, and with none.
A document holds an item when it has at least ``threshold`` of the item's windows of
``window`` words, in any reading, whose placeholders agree. Within a passage, one
value of the item stands for one value of the document. Where a name or unit stands
for several, only windows with the most frequent one count. A number that stands for
several makes another question, so no window with that number counts. Windows with
fewer than two plain words say little as templates and many tables of numbers would
share them, so these are compared word for word.

Windows meet in a hash join. Most windows of a corpus are in no benchmark, so
tasks hold their hashes against a bitmap of fixed size first and pass on only those
that may match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.text import SLICE, slices
from tollway.operators.lookup import bounded_broadcast
from tollway.sources.sinks import checkpoint_stage, new_run_dir

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours minutes seconds days years kmh mph "
    "meters metres miles feet inches grams kilograms liters litres degrees percent dollars euros pounds cents".split()
)
NUMBER, NAME, UNIT = (np.uint64(xxhash.xxh64_intdigest(x)) for x in ("<number>", "<name>", "<unit>"))
_EMPTY, _NUMERIC, _CAPITAL, _MEASURE, _ENDS = 1, 2, 4, 8, 16
#: Size of the bitmap that screens windows; 2 MB whatever the size of the benchmark.
BITMAP_BITS = 1 << 24
MAX_MEMO = 400_000
#: Plain words that a window needs to be compared as a template.
MIN_PLAIN = 2
_WINDOWS = "id long, at long, hash long, slots array<long>"


class Templates:
    """Hashes and placeholder flags of words, with a memo."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._hash: list[int] = []
        self._flag: list[int] = []

    def _learn(self, raw: str) -> None:
        word = raw if raw.isalnum() else "".join(filter(str.isalnum, raw))
        low = word.lower()
        flag = _EMPTY | _ENDS if not word else 0
        flag |= _NUMERIC if any(map(str.isdecimal, word)) else 0
        flag |= _CAPITAL if word[:1].isupper() and (len(word) == 1 or not word.isupper()) else 0
        flag |= _MEASURE if low in UNITS else 0
        flag |= _ENDS if raw.rstrip("\"')]}!*#%&$")[-1:] in (".", "?", ":") or raw[-1:] in ("!", "%") else 0
        self._known[raw] = len(self._hash)
        self._hash.append(xxhash.xxh64_intdigest(low))
        self._flag.append(flag)

    def places(self, raw: list[str]) -> list[int]:
        """Where the latest text, split into ``raw``, has words rather than mere punctuation."""
        return [i for i, word in enumerate(raw) if not self._flag[self._known[word]] & _EMPTY]

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """For each word of the texts the number of its text, its own hash, and for each reading its template hash and hidden value.

        The value is 0 where no placeholder hides the word, odd for numbers and even for names and units.
        """
        raw: list[str] = []
        counts = []
        for text in texts:
            new = text.split()
            raw += new
            counts.append(len(new))
        codes = list(map(self._known.get, raw))
        if None in codes:
            if len(self._known) > MAX_MEMO:
                self._forget()
            for word in dict.fromkeys(raw):
                if word not in self._known:
                    self._learn(word)
            codes = list(map(self._known.__getitem__, raw))
        codes = np.array(codes, np.int64)
        own, flag = np.array(self._hash, np.uint64)[codes], np.array(self._flag, np.uint8)[codes]
        owner = np.repeat(np.arange(len(texts)), counts)
        start = np.ones(len(codes), bool)
        start[1:] = (flag[:-1] & _ENDS > 0) | (owner[1:] != owner[:-1])
        kept = flag & _EMPTY == 0
        own, flag, owner, start = own[kept], flag[kept], owner[kept], start[kept]
        numeric = flag & _NUMERIC > 0
        unit = np.zeros(len(own), bool)
        unit[1:] = (flag[1:] & _MEASURE > 0) & numeric[:-1] & (owner[1:] == owner[:-1])
        capital = flag & _CAPITAL > 0
        value = np.where(numeric, own | np.uint64(1), own & ~np.uint64(1))
        readings = []
        for name in (capital & ~start, capital, np.zeros(len(own), bool)):
            form = np.select([numeric, unit, name], [NUMBER, UNIT, NAME], own)
            readings.append((form, np.where(numeric | unit | name, value, np.uint64(0))))
        return owner, own, readings


def _windows(window: int, screen: np.ndarray | None, slice_size: int = SLICE):
    """Task function: template windows of texts, only those on the bitmap ``screen`` if there is one.

    Texts longer than ``slice_size`` are worked through in slices, with the same result.
    """
    mix = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(window)], np.uint64)

    def found(templates: Templates, ids: np.ndarray, texts: list[str]):
        owner, own, readings = templates.words(texts)
        yield from short(ids, owner, own)
        yield from full(ids, owner, own, readings)

    def in_slices(templates: Templates, ids: np.ndarray, text: str):
        """One long text. Each slice takes along the last words before it, so that no window is cut apart."""
        carried: list[str] = []
        before, seen = 0, False  # words before the carried ones, and whether these were a window already
        for piece in slices(text, slice_size):
            raw = carried + piece.split()
            yield from full(ids, *templates.words([" ".join(raw)]), before, seen)
            places = templates.places(raw)
            last = places[-window:]
            # Punctuation standing alone ends a sentence, so it goes along with the word behind it.
            alone = {i - 1 for i in (*last, len(raw)) if i > 0} - set(places)
            carried = [raw[i] for i in sorted(alone.union(last))]
            before, seen = before + len(places) - len(last), len(places) >= window
        if not seen:
            yield from found(templates, ids, [" ".join(carried)])

    def full(ids: np.ndarray, owner: np.ndarray, own: np.ndarray, readings: list, before: int = 0, seen: bool = False):
        """Windows of ``window`` words; ``before`` words precede the text, and its first window may have been ``seen``."""
        n = len(owner) - window + 1
        if n <= 0:
            return
        inside = owner[:n] == owner[window - 1 :]
        inside[: int(seen)] = False
        usual = readings[0][0]
        for form, hidden in readings:
            # Other readings add only the windows that they change.
            changed = np.concatenate([[0], np.cumsum(form != usual)])
            at = np.flatnonzero(inside if form is usual else inside & (changed[window:] > changed[:n]))
            if len(at):
                yield rows(ids, owner, own, form, hidden, at, before=before)

    def short(ids: np.ndarray, owner: np.ndarray, own: np.ndarray):
        """A text with fewer words than a window is one window, which only the same words match."""
        counts = np.bincount(owner, minlength=len(ids))
        for size in range(1, window):
            texts = np.flatnonzero(counts == size)
            if len(texts):
                at = np.searchsorted(owner, texts)
                yield rows(ids, owner, own, own, np.zeros(len(own), np.uint64), at, size)

    def rows(
        ids: np.ndarray,
        owner: np.ndarray,
        own: np.ndarray,
        form: np.ndarray,
        hidden: np.ndarray,
        at: np.ndarray,
        size: int = window,
        before: int = 0,
    ) -> pa.RecordBatch:
        held = np.concatenate([[0], np.cumsum(hidden != 0)])
        literal = held[at + size] - held[at] > size - MIN_PLAIN
        whole = np.zeros(len(at), np.uint64)
        for i in range(size):
            whole += np.where(literal, own[at + i], form[at + i]) * mix[i]
            whole ^= whole >> np.uint64(29)
        if screen is not None:
            place = whole % np.uint64(BITMAP_BITS)
            keep = screen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
            at, whole, literal = at[keep], whole[keep], literal[keep]
        first = np.searchsorted(owner, owner[at])
        slots = hidden[at[:, None] + np.arange(size)] if len(at) else np.zeros((0, size), np.uint64)
        slots[literal] = 0
        ends = np.concatenate([[0], np.cumsum((slots != 0).sum(axis=1))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slots[slots != 0].view(np.int64)))
        columns = [pa.array(ids[owner[at]]), pa.array(at - first + before), pa.array(whole.view(np.int64)), lists]
        return pa.RecordBatch.from_arrays(columns, ["id", "at", "hash", "slots"])

    def run(batches):
        templates = Templates()
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("text").to_pylist()
            start, size = 0, 0
            for i, text in enumerate(texts):
                if len(text) > slice_size:
                    if start < i:
                        yield from found(templates, ids[start:i], texts[start:i])
                    yield from in_slices(templates, ids[i : i + 1], text)
                    start, size = i + 1, 0
                    continue
                size += len(text)
                if size >= slice_size or i == len(texts) - 1:
                    yield from found(templates, ids[start : i + 1], texts[start : i + 1])
                    start, size = i + 1, 0

    return run


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for each window hash, modulo the size of the bitmap."""
    place = F.pmod(F.col("hash"), F.lit(BITMAP_BITS)) + 1
    parts = (
        windows.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()  # at most 512 rows of 4 kB
    )
    screen = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(bytes(part["bits"]), np.uint8)
        at = (part["bucket"] - 1) * 4096
        screen[at : at + len(bits)] = bits
    return screen


def agreeing(windows: list[tuple[int, list[int], list[int]]]) -> set[int]:
    """Places of the windows ``(place, item values, document values)`` of a passage whose values agree with the others."""
    places: dict[int, dict[int, set[int]]] = {}
    for at, values, others in windows:
        for value, other in zip(values, others, strict=True):
            places.setdefault(value, {}).setdefault(other, set()).add(at)
    stands_for = {}
    for value, found in places.items():
        if len(found) == 1 or value % 2 == 0:
            stands_for[value] = max(found, key=lambda x: (len(found[x]), x == value, x))
    return {at for at, values, others in windows if all(stands_for.get(v) == o for v, o in zip(values, others, strict=True))}


def _settle(batches):
    """Task function: the places of each passage's windows that agree."""
    for batch in batches:
        found = [sorted(agreeing([tuple(w.values()) for w in ws])) for ws in batch.column("windows").to_pylist()]
        columns = [batch.column("doc_id"), batch.column("item_id"), pa.array(found, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "found"])


def contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 5, threshold: float = 0.8, work_dir: str | None = None
) -> DataFrame:
    """``(doc_id, item_id, score)``: the benchmark items a document holds, with the share of their windows found.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are not read. Null texts hold nothing, and rows without an id
    are left out. An item of fewer words than a window is too short to tell from chance
    within a text, so it is found only where it is the whole text. Rows that repeat an id
    are taken as one text in several parts.
    """
    work_dir = work_dir or new_run_dir(docs.sparkSession, "contaminated")
    read = lambda df, name: df.where(F.col("text").isNotNull() & F.col(name).isNotNull()).select(
        F.col(name).cast("long").alias("id"), F.col("text").cast("string")
    )
    items = read(benchmark, "item_id").mapInArrow(_windows(window, None), _WINDOWS).distinct()
    items = checkpoint_stage(items.toDF("item_id", "item_at", "hash", "item_slots"), f"{work_dir}/items")
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"))
    hits = read(docs, "doc_id").mapInArrow(_windows(window, _bitmap(items)), _WINDOWS)
    shift = F.col("at") - F.col("item_at")
    passages = (
        hits.join(bounded_broadcast(items), "hash")
        .groupBy(F.col("id").alias("doc_id"), "item_id", shift.alias("shift"))
        # A few rows per window of the item at most, so these sets are as bounded as an item is.
        .agg(F.collect_set(F.struct("item_at", "item_slots", "slots")).alias("windows"))
        .select("doc_id", "item_id", "windows")
    )
    share = F.size(F.array_distinct(F.flatten(F.collect_set("found")))) / F.first("n_windows")
    return (
        passages.mapInArrow(_settle, "doc_id long, item_id long, found array<long>")
        .join(bounded_broadcast(sizes), "item_id")
        .groupBy("doc_id", "item_id")
        .agg(share.alias("score"))
        .where(F.col("score") >= threshold)
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = contaminated(docs, benchmark, window, threshold).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
