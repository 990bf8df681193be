"""License notices in text, found by an exact set-similarity join.

Texts are cut at sentence ends and blank lines. Each line of such a stretch is a
block, together with as many of the words after it as the longest notice has, so
that notices wrapped over several lines are whole in some block. A block meets a
notice template when it holds at least ``threshold`` of the template's distinct words.
Template words are put in order of how many documents hold them, rarest first.
A block that meets a template must then hold one of its first few words, so only
blocks with such a word are joined to templates. A pair is dropped early when the
block has too few template words, or too few from the shared word on.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between words: ASCII other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SENTENCE_END = r"\n[ \t\r]*\n|(?<=[.!?])[ \t\r\n]"

#: Short phrases whose every place is counted.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Wordings of common notices.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2.0": "apache-2",
    "licensed under cc by nc 4.0": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license version 2.0": "mpl-2",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    # The openings of license texts, and the headers that they ask files to carry.
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission to use copy modify and/or distribute this software for any purpose": "isc",
    "everyone is permitted to copy and distribute verbatim copies of this license document": "gpl",
    "redistribute it and/or modify it under the terms of the gnu general public license": "gpl",
    "redistribute it and/or modify it under the terms of the gnu lesser general public license": "lgpl",
    "redistribute it and/or modify it under the terms of the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license v 2.0": "mpl-2",
    # Identifiers in source files.
    "spdx license identifier mit": "mit",
    "spdx license identifier isc": "isc",
    "spdx license identifier apache 2.0": "apache-2",
    "spdx license identifier gpl 2.0": "gpl-2",
    "spdx license identifier gpl 3.0": "gpl-3",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier mpl 2.0": "mpl-2",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier cc by 4.0": "cc-by",
}


#: Words that tell a license from others, by label. Where a wording has them, a block must have them in a row too,
#: however many other words they share.
NAMES = {
    "mit": "mit",
    "apache-2": "apache",
    "cc-by-nc": "nc",
    "gpl-3": "gnu general",
    "gpl-2": "gnu general",
    "gpl": "gnu general",
    "lgpl": "lesser",
    "agpl": "affero",
    "isc": "for any purpose",
    "mpl-2": "mozilla",
    "cc-by": "creative commons",
}


def wording_words(wording: str) -> list[str]:
    return re.findall("[a-z0-9]+", wording)


def telling_words(wording: str, label: str) -> str:
    """The words of a wording that a block must have in a row; empty where the wording has none such."""
    words = wording_words(wording)
    if words[0] == "spdx":
        return " ".join(words[2:4])
    name = NAMES.get(label, "")
    return name if f" {name} " in f" {' '.join(words)} " else ""


def normal_words(text: Column) -> Column:
    """Words of ``text`` joined by single blanks, A-Z not yet lowered; null is empty."""
    return F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), GAPS, " "))


def _count_blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _count_words(text: Column) -> Column:
    """Words in a stretch of normal words that may begin or end with a blank."""
    inner = F.trim(text)
    return F.when(inner == "", 0).otherwise(_count_blanks(inner) + 1).cast("long")


def _phrase_places(words: Column, phrase: str) -> Column:
    """``(n, first, last)`` of a phrase in normal words: how often it stands there and where."""
    pieces = F.split(words, rf"(?i)(?<![^ ]){phrase}(?![^ ])", -1)
    after = F.element_at(pieces, -1)
    last = _count_words(words) - _count_words(after) - len(phrase.split())
    return F.struct(
        (F.size(pieces) - 1).cast("long").alias("n"), _count_words(pieces[0]).alias("first"), last.alias("last")
    )


def phrase_counts(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, found)``: places of the phrases in whole texts."""
    places = F.array(
        *(
            F.struct(_phrase_places(F.col("words"), p).alias("at"), F.lit(label).alias("label"))
            for p, label in phrases.items()
        )
    )
    # Most texts hold no phrase at all; one search tells, and only the others are cut at the phrases.
    any_phrase = F.col("words").rlike(rf"(?i)(?<![^ ])(?:{'|'.join(phrases)})(?![^ ])")
    counted = docs.select("doc_id", F.explode(F.array(normal_words(F.col("text")))).alias("words")).select(
        "doc_id",
        _count_words(F.col("words")).alias("n_words"),
        F.when(any_phrase, F.filter(places, lambda x: x["at"]["n"] > 0)).alias("hits"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        F.coalesce(F.aggregate("hits", F.lit(0).cast("long"), lambda a, x: a + x["at"]["n"]), F.lit(0)).alias("n_base"),
        F.array_min(F.transform("hits", lambda x: x["at"]["first"])).alias("first_word"),
        F.array_max(F.transform("hits", lambda x: x["at"]["last"])).alias("last_word"),
        F.coalesce(F.transform("hits", lambda x: x["label"]), F.array().cast("array<string>")).alias("found"),
    )


def _word_set(text: Column) -> Column:
    return F.split(F.lower(normal_words(text)), " ")


def _blocks(text: Column, reach: int) -> Column:
    """Each line of a text with the ``reach`` words that follow it in its sentence."""

    def joined(sentence: Column) -> Column:
        lines = F.filter(F.split(sentence, "\n"), lambda line: normal_words(line) != "")
        # Every line has a word, so ``reach`` lines hold enough of them.
        after = lambda all_lines, i: F.substring_index(
            normal_words(F.array_join(F.slice(all_lines, i + 2, F.lit(reach)), " ")), " ", reach
        )
        return F.flatten(
            F.transform(F.array(lines), lambda x: F.transform(x, lambda line, i: F.concat_ws(" ", line, after(x, i))))
        )

    return F.flatten(F.transform(F.split(text, SENTENCE_END), joined))


def _strings(values) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def notice_matches(docs: DataFrame, notices: Mapping[str, str] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, label, score)``: the notices that some block of a text holds, with the best containment.

    A block may hold several notices. It must have the words that name a license (``telling_words``);
    of wordings with one name, which differ in the version, those it holds most of count.

    ``notices`` maps wordings to labels and is kept on the driver; it is a short list
    that a person writes.
    """
    spark = docs.sparkSession
    templates = {text: sorted(set(wording_words(text))) for text in notices}
    vocabulary = sorted({w for words in templates.values() for w in words})
    held = docs.select(F.explode(F.array_intersect(_word_set(F.col("text")), _strings(vocabulary))).alias("word"))
    frequency = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row per template word

    rarest_first = lambda w: (frequency.get(w, 0), w)

    rows, prefixes = [], set()
    for text, words in templates.items():
        ordered = sorted(words, key=rarest_first)
        need = math.ceil(threshold * len(ordered) - 1e-9)
        for word in ordered[: len(ordered) - need + 1]:
            rows.append((word, ordered, need, notices[text], telling_words(text, notices[text])))
            prefixes.add(word)
    index = spark.createDataFrame(rows, "word string, template array<string>, need int, label string, name string")

    prefix_words = _strings(sorted(prefixes))
    reach = max((len(wording_words(text)) for text in notices), default=1)
    # A text without a prefix word has no block with one, so it is not cut into blocks.
    some = docs.select("doc_id", "text").where(F.arrays_overlap(_word_set(F.col("text")), prefix_words))
    blocks = (
        some.select("doc_id", F.explode(_blocks(F.col("text"), reach)).alias("block"))
        .select("doc_id", F.explode(F.array(_word_set(F.col("block")))).alias("words"))
        .withColumn("held", F.array_intersect(_strings(sorted(vocabulary, key=rarest_first)), "words"))
        .select("doc_id", "words", "held", F.explode(F.array_intersect("held", prefix_words)).alias("word"))
    )
    shared = F.size(F.array_intersect("template", "held"))
    left = F.size("held") - F.array_position("held", F.col("word")) + 1
    named = F.contains(F.concat_ws(" ", F.lit(""), "words", F.lit("")), F.concat_ws(" ", F.lit(""), "name", F.lit("")))
    return (
        blocks.join(F.broadcast(index), "word")  # a few rows per wording
        .where(F.size("held") >= F.col("need"))
        # The first word that a block shares with a template it meets has all the others after it.
        .where(left >= F.col("need"))
        .select("doc_id", "words", "held", "label", "name", "need", shared.alias("shared"), (shared / F.size("template")).alias("score"))
        .where("shared >= need")
        .where((F.col("name") == "") | named)
        .withColumn("closest", F.max("score").over(Window.partitionBy("doc_id", "held", "name")))
        .where("score = closest OR name = ''")
        .groupBy("doc_id", "label")
        .agg(F.max("score").alias("score"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """One row per document: word count, places of license phrases, labels and score.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Texts are
    taken whole, null as empty. ``first_word`` and ``last_word`` are the smallest and
    largest start of a phrase, counted in words from 0, or null. ``labels`` joins
    those of the phrases and of the notices. ``score`` is 1 where a phrase stands,
    else the best containment of a notice, else 0. Rows that repeat a ``doc_id``
    share the notices found in any of them.
    """
    per_doc = (
        notice_matches(docs, notices, threshold)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("noticed"), F.max("score").alias("best"))
    )
    both = F.array_union("found", F.coalesce("noticed", F.array().cast("array<string>")))
    return (
        phrase_counts(docs, phrases)
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join(F.array_sort(F.array_distinct("found")), ",").alias("base_labels"),
            F.array_join(F.array_sort(both), ",").alias("labels"),
            F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        )
    )
