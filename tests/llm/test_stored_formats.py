"""Token files, web archives, source mixing, token totals and vector search."""

from __future__ import annotations

import io
import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tollway.llm import elias_fano, mixing, queries, token_counts, token_files, vector_search, warc
from tollway.llm.encoding import WordEncoder
from tollway.llm.files import open_file

TOKENIZER = queries.tokenizer_path()
ODD_TEXTS = [
    None, "", " \n\n", "a\x1cb \x85x\xa0y", "e ́ é", "<|endoftext|> <|startoftext|>x < |endoftext|>", "ΑΣ ΑΣ.", "don't 's\n 't",
    "\t\x0b x", "İstanbul K", "x" * 3000, "日本語 12345", "long words " * 120_000,
]


@pytest.mark.parametrize(("n", "top"), [(0, 1), (1, 5), (3, 0), (1000, 10), (70_000, 10**9), (999, 2**62)])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n)) - top // 2
    coded = elias_fano.EliasFano(elias_fano.encode(values))
    assert len(coded) == n and np.array_equal(coded.slice(0, n), values)
    assert [coded[i] for i in range(0, n, 97)] == values[::97].tolist()
    assert np.array_equal(coded.slice(n // 3, n // 2), values[n // 3 : n // 2])


def test_word_encoder_equals_whole_texts():
    whole = [Tokenizer.from_file(TOKENIZER).encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    encoder = WordEncoder(TOKENIZER)
    parts = list(encoder.encode(ODD_TEXTS))
    assert sum(p[1] for p in parts).tolist() == encoder.count(ODD_TEXTS).tolist() == [len(ids) for ids in whole]
    assert np.concatenate([p[0] for p in parts]).tolist() == [i for ids in whole for i in ids]


def test_token_files_hold_every_text(spark, odd_dir):
    table = queries.read(spark, odd_dir, "documents").select("doc_id", "text")
    more = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(-5, "first")], "doc_id long, text string")
    table = table.union(more)
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for row in sorted(table.collect(), key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        want.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_index(table, TOKENIZER).collect())) == want
    assert token_files.token_index(table.limit(0), TOKENIZER).count() == 0


def test_token_file_random_access(spark, tmp_out):
    table = spark.createDataFrame([(3, "b"), (3, "b"), (1, "a a")], "doc_id long, text string")
    manifest = token_files.write_token_files(table.coalesce(1), tmp_out, TOKENIZER, 1).collect()
    found = []
    for row in sorted(manifest, key=lambda r: r["part"]):
        with open_file(row["path"]) as stream:
            tokens = token_files.TokenFile(stream)
            found += [(tokens.doc_ids[i], len(tokens.document(i)), int(tokens.document(i)[-1])) for i in range(len(tokens))]
    assert found == [(1, 3, 1), (3, 2, 1), (3, 2, 1)]


# --- web archives ------------------------------------------------------------------------------------------------


def test_archived_pages_come_back(spark, odd_dir):
    pages = queries.read(spark, odd_dir, "pages").select("page_id", "url", "html")
    extra = [(10**6, "http://a/\r\nWARC-Type: x", "é" * 100_000), (10**6 + 1, None, ""), (10**6 + 2, "u", None), (10**6 + 3, "u", "é" * 100_000)]
    pages = pages.union(spark.createDataFrame(extra, pages.schema)).coalesce(2)
    rows, first = pages.collect(), {}
    for r in sorted(rows, key=lambda r: r["page_id"]):
        first.setdefault(r["html"] or "", r["page_id"])
    got = {r["page_id"]: r for r in warc.page_records(pages).collect()}
    assert len(got) == len(rows)
    for r in rows:
        payload, own = (r["html"] or "").encode(), got[r["page_id"]]
        response = first[r["html"] or ""] == r["page_id"]
        assert (own["payload_bytes"], own["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert own["record_type"] == ("response" if response else "revisit") and own["problem"] is None
        assert own["refers_to"] == (None if response else first[r["html"] or ""])
    assert warc.page_records(pages.limit(0)).count() == 0


def test_payloads_of_a_repeated_page_are_all_kept(spark):
    pages = [(1, "u", "same"), (2, "u", "same"), (2, "u", "only here"), (2, "u", "same")]
    got = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got)
    assert found == [(1, 4, "response", None), (2, 4, "revisit", 1), (2, 4, "revisit", 1), (2, 9, "response", None)]


def test_records_after_a_long_one_are_read(monkeypatch):
    monkeypatch.setattr(warc, "MAX_BLOCK_BYTES", 1 << 21)
    pack = zstandard.ZstdCompressor().compress
    archive = pack(b"a") + pack(b"x" * (3 << 21)) + pack(b"b")
    first, long, last = (data for _, data in warc.frames(io.BytesIO(archive)))
    assert (first, last) == (b"a", b"b") and "longer than" in str(long)


def test_damaged_archives_are_reported():
    record = warc.write_record(1, "http://a", b"page", 4, warc.payload_digest(b"page"), None)
    assert warc.read_record(record)["problem"] is None
    for broken, problem in (
        (record.replace(b"page\r\n", b"pace\r\n"), "payload digest differs"),
        (record[:-1], "block is not"),
        (record.replace(b"WARC/1.1", b"WARC/9"), "no WARC header"),
        (record.replace(b"WARC-Type", b"X"), "header missing: warc-type"),
        (b"", "no WARC header"),
    ):
        assert warc.read_record(broken)["problem"].startswith(problem)
    words = b"WARC/1.1\r\nWARC-Type: response" * 9
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words)).compress
    for stored in (words, zstandard.compress(words)):
        archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored + pack(record) * 2
        assert [d for _, d in warc.frames(io.BytesIO(archive))] == [record, record]
        *_, last = warc.frames(io.BytesIO(archive[:-3]))
        assert isinstance(last[1], ValueError)


# --- mixing ------------------------------------------------------------------------------------------------------


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, freeze the sources that overflow, share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in over or open_:
            target[s] = float(most * sizes[s]) if over else level * weight[s]
            left -= target[s]
        open_ -= over or open_
    return target


def test_mix_meets_targets(spark, odd_dir):
    table = queries.read(spark, odd_dir, "documents").select("doc_id", "text", "source")
    odd = [(-1, None, None), (-2, "one", None), (-3, "", "Ω"), (-4, "a b c", "Ω"), (-5, "x " * 50_000, "src3")]
    table = table.union(spark.createDataFrame(odd, table.schema))
    sizes, source, longest = defaultdict(int), {}, defaultdict(int)
    for r in table.collect():
        n = len((r["text"] or "").encode().split())
        source[r["doc_id"]] = r["source"]
        sizes[r["source"]] += n
        longest[r["source"]] = max(longest[r["source"]], n)
    want, taken = plain_targets(sizes), defaultdict(int)
    got = mixing.mix_sources(table).collect()
    assert len(got) == table.count()
    for r in got:
        own = source[r["doc_id"]]
        assert r["source_size"] == sizes[own] and math.isclose(r["target"], want[own], abs_tol=1e-6)
        assert 0 <= r["copies"] <= 3
        taken[own] += r["copies"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in sizes)
    assert sorted(map(tuple, mixing.mix_sources(table.repartition(5)).collect())) == sorted(map(tuple, got))
    repeated = mixing.repeat_documents(table)
    assert repeated.columns == table.columns and repeated.count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_mix_repeats_rows_without_or_with_the_same_id(spark):
    rows = [(None, "a", "one two three")] * 3 + [(5, None, "x"), (5, None, "x " * 40), (5, "b", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    drawn = {(r["doc_id"], r["source"], r["size"]): 0 for r in mixing.mix_sources(table).collect()}
    for r in mixing.mix_sources(table).collect():
        drawn[r["doc_id"], r["source"], r["size"]] += r["copies"]
    got = Counter((r["doc_id"], r["source"], len((r["text"] or "").split())) for r in mixing.repeat_documents(table).collect())
    assert got == Counter(drawn) and got[None, "a", 3] > 3


# --- token totals ------------------------------------------------------------------------------------------------


def test_token_totals_follow_changes(spark, tmp_out):
    columns = "change string, source string, lang string, tokenizer string, n_tokens long, old_tokens long"
    first = [("insert", "a", "en", "t1", 5, None), ("insert", "a", "en", "t1", 5, None), ("insert", None, None, "t1", 7, None)]
    later = [("revise", "a", "en", "t1", 2, 5), ("delete", None, None, "t1", None, 7), ("insert", "a", "en", "t2", None, None)]
    assert token_counts.read_totals(spark, tmp_out).count() == 0
    for batch, rows in ((1, first), (2, later), (2, later), (1, first)):
        token_counts.commit_batch(spark.createDataFrame(rows, columns), tmp_out, batch)
    got = {tuple(r) for r in token_counts.read_totals(spark, tmp_out).collect()}
    assert got == {("a", "en", "t1", 2, 7), ("a", "en", "t2", 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        token_counts.signed_totals(spark.createDataFrame([("drop", "a", "en", "t1", 1, 1)], columns)).collect()


def test_token_counts_match_the_tokenizer(spark, odd_dir):
    table = queries.read(spark, odd_dir, "documents")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted((r["doc_id"], len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)) for r in table.collect())
    got = token_counts.count_tokens(table, TOKENIZER, "v1").collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in got) == want


# --- vector search -----------------------------------------------------------------------------------------------


def test_search_matches_all_products(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    table = queries.read(spark, odd_dir, "embeddings").select("vec_id", "embedding")
    odd = [(10_000, [1.0] * 64), (10_050, [1.0] * 64), (10_001, [1.0] * 63 + [float("nan")]), (10_100, [0.5, 2.0]), (10_002, []), (10_150, None), (10_003, [1.0, None])]
    # Large components, whose products no double can hold.
    odd += [(20_000 + i, [x, 1.0, 0.5]) for i, x in enumerate((300_000.0, 400_000.0, 1_000_000.0, 1e6 + 0.0625, -3e7, 2e7))]
    table = table.union(spark.createDataFrame(odd, table.schema))
    fit = {}
    for r in table.collect():
        v = r["embedding"]
        if v and all(x is not None and math.isfinite(x) for x in v):
            fit[r["vec_id"]] = [math.floor(256 * x) for x in v]
    want = []
    for q in (i for i in fit if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(fit[q], v, strict=True)), i) for i, v in fit.items() if i != q and len(v) == len(fit[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, vector_search.top_products(table).collect())) == sorted(want)
    assert vector_search.top_products(table.limit(0)).count() == 0
