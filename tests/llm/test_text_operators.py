"""Chat, licenses, languages, near-duplicates and benchmark leaks against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from tollway.llm import chat, decontamination, language, licenses, queries, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, words string"


def docs(spark, rows):
    """Made-up documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x", "y") for i, t in rows], DOCS)


# --- chats -------------------------------------------------------------------------------------------------------

# Made-up turns: control strings, nulls, ties and repeated rows.
TURNS = [
    (1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
    (2, 0, "user", r"a <\| b <\\| c <| < |"),
    (2, 1, "assistant", "é\n\n<"),
    (2, 1, "assistant", "é\n\n<"),
    (2, None, "system", None),
    (3, 0, None, ""),
    (4, 5, "ro%0Ale\n<|x", "\n"),
]


def test_chats_come_back_as_they_were(spark):
    turns = spark.createDataFrame([(*r, 1) for r in TURNS], "conv_id long, turn long, role string, text string, segments int")
    got = {r["conv_id"]: r for r in chat.chat_digests(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, 3, 4}
    for conv, row in got.items():
        own = sorted(
            ((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in TURNS if r[0] == conv)
        )
        learned = "".join(t for *_, role, t in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == sha("".join(f"{role}\n{t}\n" for *_, role, t in own))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
    assert [got[c]["first_bad_turn"] for c in (1, 2, 3, 4)] == [None, 3, 0, 0]


def test_chat_segments_and_early_end(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    row = chat.format_chats(turns).first()
    assert row["formatted"] == "<|im_start|>user\nhi<|im_end|>\n" == "".join(s["text"] for s in row["segments"])
    assert row["first_bad_turn"] == 1
    assert chat.format_chats(turns.limit(0)).count() == 0


# --- licenses ----------------------------------------------------------------------------------------------------

PHRASE_WORDS = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}


def plain_phrases(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for i in range(len(words)) for p, label in PHRASE_WORDS.items() if tuple(words[i : i + len(p)]) == p]
    return (
        len(words),
        len(places),
        min((i for i, _ in places), default=None),
        max((i for i, _ in places), default=None),
        ",".join(sorted({label for _, label in places})),
    )


LICENSE_TEXTS = [
    None,
    "",
    "  \n",
    "CC-BY-NC cc by nc, cc by ncc; cc by nc",
    "Under the MIT License. under the mit licenses",
    "Apache License, Version 2.0 é under the mit license",
    "This work is licensed under the GNU General Public License, version 3.",
    "licenſe Kelvin K under the mit license",
    "Licensed under  the apache\nlicense version 2",
    "w " * 70_000 + "released under the MIT licence of license",
]


def test_license_phrases_match_plain_scan(spark, odd_dir):
    got = licenses.scan_licenses(docs(spark, enumerate(LICENSE_TEXTS))).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in got} == dict(enumerate(map(plain_phrases, LICENSE_TEXTS)))
    assert {r["doc_id"]: r["labels"] for r in got}[6] == "gpl-3"
    assert all(0 <= r["score"] <= 1 for r in got)
    table = queries.read(spark, odd_dir, "documents")
    want = sorted((r["doc_id"], *plain_phrases(r["text"])) for r in table.collect())
    assert sorted((r["doc_id"], *(r[c] for c in columns)) for r in licenses.scan_licenses(table).collect()) == want


def test_notices_match_every_block_compared_with_every_template(spark):
    notices = {"alpha beta gamma delta epsilon": "five", "alpha beta": "two", "zeta": "one"}
    texts = ["alpha beta gamma delta", "alpha gamma. beta delta epsilon", "zeta! beta, alpha", "epsilon delta gamma beta x", "alpha"]
    want = set()
    for i, text in enumerate(texts):
        for block in re.split(licenses.SENTENCE_END, text):
            words = set(re.findall("[a-z]+", block))
            scores = {lab: len(words & set(t.split())) / len(t.split()) for t, lab in notices.items()}
            want |= {(i, lab, s) for lab, s in scores.items() if s >= 0.8}
    assert {tuple(r) for r in licenses.notice_matches(docs(spark, enumerate(texts)), notices).collect()} == want


def test_notices_wrapped_over_lines(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "Some heading\n\n * This work is licensed under the GNU General Public\n * License, version 3.\nMore text.",
        "This work is licensed under the GNU General\n\nPublic License, version 3.",
    ]
    got = licenses.scan_licenses(docs(spark, enumerate(texts))).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == {0: "bsd", 1: "gpl-3", 2: ""}


def test_several_licenses_in_one_line(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0 or the MIT license": "apache-2,mit",
        "Licensed under the Mozilla Public License, Version 2.0": "mpl-2",
        "This work is licensed under the GNU Lesser General Public License": "lgpl",
        "\r\n".join("This work is licensed under the GNU General Public License version 3".split()): "gpl-3",
    }
    got = licenses.scan_licenses(docs(spark, enumerate(texts))).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == dict(enumerate(texts.values()))


# The beginnings of common license texts and of the headers in source files, and prose that is neither.
REAL_NOTICES = {
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
    'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc",
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License": "gpl",
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": "mpl-2",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': "apache-2",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "/* SPDX-License-Identifier: Apache-2.0 */": "apache-2",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Permission to park is hereby granted to any person with a copy of this letter": "",
    "The public may use the general terms of the license to modify and distribute copies": "",
    "You can use this software for any purpose, said the teacher, and copy it too": "",
}


def test_real_license_texts_and_headers(spark):
    got = licenses.scan_licenses(docs(spark, enumerate(REAL_NOTICES))).collect()
    assert {r["doc_id"]: r["labels"] for r in got} == dict(enumerate(REAL_NOTICES.values()))


# --- near-duplicates ---------------------------------------------------------------------------------------------


def plain_simhash(text, size=3):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    parts = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    long = " ".join(f"w{i}" for i in range(9000))
    texts = [None, "", "One two", "one TWO", "one two three four", long, long + " end", "É x y z", *(f"a b{i} c" for i in range(200))]
    want = {i: plain_simhash(t) for i, t in enumerate(texts)}
    table = docs(spark, enumerate(texts))
    for bits in (2, 18):
        got = simhash.near_duplicates(table, 3, bits).collect()
        assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == want
        assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(want, bits)
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert kept.where("doc_id IN (1, 3)").count() == 0 and kept.where("doc_id IN (0, 2)").count() == 2
    assert simhash.near_duplicates(table.limit(0)).count() == 0


# --- languages ---------------------------------------------------------------------------------------------------


def test_languages_of_held_out_documents(spark, medium_dir):
    table = queries.read(spark, medium_dir, "documents")
    found = queries.document_languages(spark, medium_dir).join(table.select("doc_id", "lang"), "doc_id")
    judged = found.where("held_out AND lang IS NOT NULL")
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count() > 200
    assert found.where("score < 0 OR score > 1").count() == 0


def test_texts_without_letters_or_languages(spark):
    rows = [(i, "the house and the tree" if i % 2 else "das Haus und der Baum", "en" if i % 2 else "de") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table)
    odd = docs(spark, [(1, None), (2, ""), (3, "12 ² !?"), (4, "treehouse"), (5, "Und")])
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de"}
    kept = language.keep_identified(odd, model)
    assert kept.columns == odd.columns
    assert [(r["doc_id"], r["lang"]) for r in kept.sort("doc_id").collect()] == [(4, "en"), (5, "de")]
    untaught = language.train(table.where("lang IS NULL"))
    assert {r["lang_pred"] for r in language.identify(odd, untaught).collect()} == {"und"}


def test_scores_match_a_plain_version(spark):
    """Log frequencies counted by hand: known words by their own, others by their longest known letters."""
    texts = {"en": "the house and the tree", "de": "das haus und der baum das"}
    rows = [(i, texts[lang], lang) for i in range(60) for lang in (("en", "de")[i % 2],)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taught = [t for i, t, _ in rows if zlib.crc32(str(i).encode()) % 3 != 1]
    grams = lambda w, n: [w] if n == 0 else [m[i : i + n] for m in (f"<{w}>" if n > 1 else w,) for i in range(len(m) - n + 1)]
    counts = {
        (lang, n): Counter(g for t in taught if t == text for w in t.split() for g in grams(w, n))
        for lang, text in texts.items()
        for n in range(5)
    }

    def score(word, lang):
        for n in (0, 4, 3, 2, 1):
            known = [g for g in grams(word, n) if any(g in counts[x, n] for x in texts)]
            if known:
                total = counts[lang, n].total() + 1
                return sum(math.log((counts[lang, n][g] or 0.5) / total) for g in known) / len(known)
        return 0.0

    odd = ["the baum", "treehouse und", "xyz", "house", "hausen the"]
    got = {r["doc_id"]: r for r in language.identify(docs(spark, enumerate(odd)), language.train(table)).collect()}
    for i, text in enumerate(odd):
        de, en = (sum(score(w, lang) for w in text.split()) for lang in ("de", "en"))
        assert got[i]["lang_pred"] == ("en" if en > de else "de")
        assert got[i]["score"] == pytest.approx(1 / (1 + math.exp(-abs(en - de))), abs=1e-5)


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, "the house and the tree", "en") for i in range(3000)] + [(i, "das Haus und der Baum", "de") for i in range(3000, 3006)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=20)
    assert model.languages == ["de", "en"]
    assert language.even_shares({"a": 100, "b": 2, "c": 50}, 20) == {"a": 9, "b": 2, "c": 9}


# --- benchmark leaks ---------------------------------------------------------------------------------------------

QUESTION = "A train leaves the town of Ulm at 9 km per hour. How long does Ada wait when it is 9 km away?"


@pytest.mark.parametrize(
    ("text", "leaks"),
    [
        (f"Some words before. {QUESTION} And some after.", True),
        (QUESTION.lower().replace("ulm", "Ulm").replace("ada", "Ada"), True),
        (QUESTION.lower(), True),
        (QUESTION.replace("9 km", "12 miles").replace("Ulm", "Bern").replace("Ada", "Bob"), True),
        (QUESTION.replace("9 km away", "7 km away"), False),  # one number of the question became two
        (QUESTION[:40], False),
        ("A train leaves the town at night and nobody waits for it any more.", False),
        (None, False),
        ("", False),
    ],
)
def test_reworded_questions(spark, text, leaks):
    items = spark.createDataFrame([(7, QUESTION, 1), (8, "too short", 1), (9, None, 1)], "item_id long, text string, hash int")
    got = decontamination.contaminated(docs(spark, [(1, text)]), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in got] == ([(1, 7)] if leaks else [])


STORY = "Ada has 3 red marbles. Ada buys 5 more marbles. Ada then gives 2 marbles to Ben."
# Made up: a long item that names one person three times.
LONG = " ".join(f"word{chr(97 + i % 26)}{'x' * (i // 26)} " + ("Anna" if i in (9, 19, 29) else "and") for i in range(30))


@pytest.mark.parametrize(
    ("item", "text"),
    [
        (STORY, STORY.replace("Ada", "Bob")),
        (LONG, LONG[::-1].replace("annA", "ennA", 1)[::-1]),
        ("Tom puts 3 apples and 4 pears on the table", "Tom puts 5 apples and 5 pears on the table"),
    ],
)
def test_leaks_with_changed_names_and_numbers(spark, item, text):
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert decontamination.contaminated(docs(spark, [(1, text)]), items).count() == 1


def test_short_items_null_ids_and_tables_of_numbers(spark):
    # Made up: numbers that all look alike as templates.
    numbers = " ".join(str(i) for i in range(20_000))
    items = [(i, " ".join(str(j * 7 + i) for j in range(30))) for i in range(50)] + [(60, "too short"), (None, QUESTION), (61, numbers[-300:])]
    items = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, numbers), (2, "Too short!"), (3, "this is too short for it"), (None, QUESTION), (4, QUESTION)]
    got = {tuple(r)[:2] for r in decontamination.contaminated(docs(spark, texts), items).collect()}
    assert got == {(1, 61), (2, 60)}
    kept = decontamination.remove_contaminated(docs(spark, texts), items).collect()
    assert {r["doc_id"] for r in kept} == {None, 3, 4}


def test_long_texts_have_the_same_windows_in_slices():
    # Made up: sentences, numbers with units, punctuation standing alone, and texts of a few words.
    mixed = f"{QUESTION} - - Ben , {STORY} ... 12 km - km ! Ulm {STORY.lower()}\n* * * Ada {LONG} ."
    texts = [mixed, "a " + "- " * 100 + "Bob", "- " * 100, "x" * 300, "", mixed[::-1], "one two three four five" + " ." * 90]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})

    def windows(size):
        found = [r for b in decontamination._windows(5, None, size)([batch]) for r in b.to_pylist()]
        return sorted((r["id"], r["at"], r["hash"], r["slots"]) for r in found)

    whole = windows(1 << 20)
    assert {w[0] for w in whole} == {0, 1, 3, 5, 6}
    for size in (1, 7, 20, 50, 111):
        assert windows(size) == whole


def test_leaks_match_plain_containment(spark, medium_dir):
    """In these tables passages stand as they are, so plain word windows find the same."""
    grams = lambda t: (lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)})(re.findall(r"[^\W_]+", (t or "").lower()))
    items = {r["item_id"]: grams(r["text"]) for r in queries.read(spark, medium_dir, "benchmark").collect()}
    want = set()
    for r in queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect():
        own = grams(r["text"])
        want |= {(r["doc_id"], i) for i, g in items.items() if g and len(g & own) >= 0.8 * len(g)}
    got = {(r["doc_id"], r["item_id"]) for r in queries.benchmark_leaks(spark, medium_dir).collect()}
    assert got == want and want
