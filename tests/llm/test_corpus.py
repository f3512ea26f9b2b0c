"""Shards, mixes, licences and learned filters on small made-up tables."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairmill.llm import licences, line_labels, mixing, sharding, toxicity


def test_shards_are_even_gapless_and_grow_into_the_new_one(spark, documents, odd):
    docs = documents([(i, f"text {i}") for i in range(4000)]).union(odd)
    rows = sharding.shard_documents(docs, shards=40).collect()
    assert len(rows) == 4000 + odd.count()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 40)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len(slots) == 40 and max(map(len, slots.values())) < 2 * 4000 / 40
    assert 20 < sum(row.grown_shard == 40 for row in rows) < 250
    assert {(row.size, row.text_crc32) for row in rows if row.doc_id == 17 and row.size != 16} == {(23, crc32(b"text 17"))}
    assert {(row.size, row.text_crc32) for row in rows if row.doc_id == 1} == {(22, crc32(b"text 1")), (16, 0)}


def test_jump_hash_follows_its_definition():
    def plain(key, shards):
        at, landing = -1, 0
        while landing < shards:
            at = landing
            key = (key * 2862933555777941757 + 1) % 2**64
            landing = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    for shards in (1, 2, 40, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [plain(int(key), shards) for key in keys]


def test_targets_are_shared_by_weight_and_stop_at_three_times_the_size(spark):
    sizes = {"a": 100, "b": 5000, "c": 900, None: 40, "é": 3000, "d": 0}
    table = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(table, (5.0, 2.0, 1.0)).collect()}
    order = ["a", "b", "c", "d", "é", None]
    weights = dict(zip(order, (5, 2, 1, 5, 2, 1), strict=True))
    targets, open_sources = {}, set(order)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * level > 3 * sizes[s]}
        if not above:
            break
        targets |= {s: 3 * sizes[s] for s in above}
        open_sources -= above
    targets |= {s: weights[s] * level for s in open_sources}
    assert found == pytest.approx(targets)


def test_mix_emits_what_it_says_and_agrees_with_itself(spark, documents, odd):
    draw = random.Random(5)
    docs = documents([(i, "w " * draw.randrange(1, 60), f"s{min(draw.randrange(12), 5)}") for i in range(100, 3000)])
    rows = mixing.mixed_sizes(docs.union(odd), (5.0, 2.0, 1.0)).collect()
    taken, target = Counter(), {}
    for row in rows:
        assert 0 <= row.copies <= 3
        taken[row.source_size] += row.copies * row["size"]
        target[row.source_size] = row.target
    assert all(abs(taken[s] - target[s]) < 0.12 * target[s] for s in target)
    emitted = mixing.mix(docs.union(odd), (5.0, 2.0, 1.0))
    assert emitted.columns == docs.columns
    assert Counter(row.doc_id for row in emitted.collect()) == +sum(
        (Counter({row.doc_id: row.copies}) for row in rows), Counter())
    assert mixing.mixed_sizes(documents([]), (1.0,)).count() == mixing.mix(documents([]), (1.0,)).count() == 0


def test_licences_need_their_sentences_in_order(spark, documents, odd):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
           "that the following conditions are met:\n1. ")
    parts = [("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
              "following disclaimer."),
             ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
              "the following disclaimer in the documentation and/or other materials provided with the distribution.")]
    texts = {10: ("Intro.\nReleased under the MIT License.\nMore text.", ["MIT"]),
             11: ("a | b | c\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.",
                  ["Apache-2.0", "All-Rights-Reserved"]),
             12: (bsd[:-3] + " ".join(parts), ["BSD-2-Clause"]), 13: (bsd[:-3] + " ".join(parts[::-1]), []),
             14: ("We talked about the MIT License and all rights reserved by them.", [])}
    rows = licences.scan_licences(documents([(k, text) for k, (text, _) in texts.items()]).union(odd)).collect()
    found = {row.doc_id: row.licences for row in rows}
    assert len(rows) == len(texts) + odd.count()
    assert {k: found[k] for k in texts} == {k: names for k, (_, names) in texts.items()}
    assert found[1] == found[2] == found[7] == []
    assert licences.scan_licences(documents([])).count() == 0


@pytest.mark.parametrize(("text", "names"), [
    ("The course materials are provided by MIT.", []), ("Tickets are available by MIT students.", []),
    ("The data set is distributed by ISC.", []), ("This project uses the MIT license.", ["MIT"]),
    ("This software uses the MIT campus network.", []), ("You can use it under the Apache 2 license.", ["Apache-2.0"]),
    ("All rights reserved worldwide.", ["All-Rights-Reserved"]), ("Use of the code is governed by the MIT license.", ["MIT"]),
    ("The files are covered by the Apache License, Version 2.0.", ["Apache-2.0"])])
def test_only_what_is_placed_under_a_licence_has_one(documents, text, names):
    assert licences.scan_licences(documents([(1, text)])).first().licences == names


#: The holder is made up for the tests.
MIT_HEADER = """Copyright (c) 2024 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL_HEADER = """Copyright (C) 2024 Jane Doe
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_licence_headers_are_found_inside_source_comments(spark, documents):
    marks = ["", "# ", " * ", "// ", ";; ", "-- ", "dnl ", "REM ", "C     "]
    rows = [(10 * i + j, "\n".join((mark + line).rstrip() for line in header.split("\n")) + "\n\nint x = 1;\n")
            for i, mark in enumerate(marks) for j, header in enumerate((MIT_HEADER, GPL_HEADER))]
    found = {row.doc_id: row.licences for row in licences.scan_licences(documents(rows)).collect()}
    assert found == {doc_id: [["MIT"], ["GPL-3.0-or-later"]][doc_id % 10] for doc_id, _ in rows}


def test_common_notices_are_found_in_their_usual_wordings(spark, documents):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the "
           "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
           "materials provided with the distribution.\n3. Neither the name of Example Inc. nor the names of its "
           "contributors may be used to endorse or promote products derived from this software without specific prior "
           "written permission.")
    free = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
            "published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
            "version.")
    cases = [
        ("Licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("# Tool\nThis project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use "
         "this file except in compliance with the License.", ["Apache-2.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["MIT", "Apache-2.0"]),
        (free.format("Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"]),
        (free.format("Affero General Public License", "3"), ["AGPL-3.0-or-later"]),
        (free.format("General Public License", "2"), ["GPL-2.0-or-later"]),
        ("The library is free under version 2 of the GPL.", []),
        ("You may share it; it is distributed under version 2 of the GNU General Public License.", ["GPL-2.0-only"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
         "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("This work is in the public domain.", ["Public-Domain"]),
        ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        ("// SPDX-License-Identifier: BSD-3-Clause OR LGPL-3.0-only", ["LGPL-3.0-only", "BSD-3-Clause"]),
        ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", ["BSD"]),
        ("This article is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
         ["CC-BY-SA-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]), ("Licensed under CC0 1.0.", ["CC0-1.0"]),
        ("MIT License\n\n" + MIT_HEADER, ["MIT"]), ("                    GNU GENERAL PUBLIC LICENSE\n"
         "                       Version 3, 29 June 2007\n\n Everyone is permitted to copy", ["GPL-3.0-only"]),
        ("                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\n"
         "   TERMS AND CONDITIONS", ["Apache-2.0"]),
        ("This software is released under the GPL.", ["GPL"]), (bsd, ["BSD-3-Clause"]),
        ("Copyright 2024 Example Inc. All rights reserved.", ["All-Rights-Reserved"]),
        ("It is not licensed under the MIT License.", []), ("Wir fahren mit dem Zug, under the bridge.", []),
        ("The GPL and the Apache License differ in their terms.", []), ("A licence to kill.", []),
    ]
    found = {row.doc_id: row.licences for row in licences.scan_licences(
        documents([(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert {cases[i][0]: names for i, names in found.items()} == dict(cases)


@pytest.mark.parametrize(("text", "names"), [
    ("Licensed under the Apache License. See http://www.apache.org/licenses/LICENSE-2.0 for its terms.", ["Apache-2.0"]),
    ("See http://www.apache.org/licenses/LICENSE-2.0 for its terms. Licensed under the Apache License.", ["Apache"]),
    ("The page http://www.apache.org/licenses/LICENSE-2.0 was slow.", []),
    ("Released under the GPL (https://www.gnu.org/licenses/gpl-3.0.html).", ["GPL-3.0-only"]),
    ("You can redistribute it under the terms of the GNU General Public License. Either version 2 of the License, or (at "
     "your option) any later version.", ["GPL-2.0-or-later"]),
    ("The program is made available under the terms of the Eclipse Public License which is available at "
     "https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
    ("This work is licensed under a Creative Commons license.\n\nTo view a copy of this license, visit "
     "http://creativecommons.org/licenses/by-nc-sa/4.0/.", ["CC-BY-NC-SA-4.0"]),
    ("This work is licensed under a Creative Commons license.", ["CC"]),
    ("Licensed under the MPL. The GPL is at https://www.gnu.org/licenses/gpl-3.0.html.", ["MPL"])])
def test_a_later_sentence_tells_the_version(documents, text, names):
    assert licences.scan_licences(documents([(1, text)])).first().licences == names


def test_rules_agree_with_a_plain_search(spark):
    def plain(found):
        rest, names = list(found), []
        for name, needed in licences.RULES:
            start = 0
            while True:
                places, at = [], start
                for sentence in needed:
                    if sentence not in rest[at:]:
                        break
                    places.append(rest.index(sentence, at))
                    at = places[-1] + 1
                if len(places) < len(needed):
                    break
                names.append(name)
                rest = [x for i, x in enumerate(rest) if i not in places]
                start = at - len(places)
        for i, family in enumerate(rest):
            told = [x.removeprefix("version:") for x in rest[i + 1:] if x.startswith(f"version:{family}-")]
            rest[i] = next((x for x in told if family == "CC" or x[len(family) + 1].isdigit()), family)
        return set(names) | set(rest) & set(licences.SINGLE)

    draw = random.Random(5)
    known = ["mit-grant", "mit-notice", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "GPL", "CC", "CC-BY", "Apache",
             "Apache-2.0", "ISC", "version:GPL-2.0-only", "version:GPL-3.0-or-later", "version:Apache-2.0",
             "version:CC-BY-SA-4.0", "version:CC-BY-3.0"]
    rows = [(draw.choices(known, k=draw.randrange(12)),) for _ in range(3000)]
    found = spark.createDataFrame(rows, "found array<string>").select(
        "found", licences.matched_licences(F.col("found")).alias("names")).collect()
    assert len(found) == 3000
    for row in found:
        assert len(set(row.names)) == len(row.names) and set(row.names) == plain(row.found), row.found


def made_up_words(draw, n):
    return [draw.choice("abcdefgh") + draw.choice("aeiou") + draw.choice("klmnrst") for _ in range(n)]


def test_toxicity_is_learned_from_other_rows(spark, documents, odd):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(100, 1600):
        toxic = int(draw.random() < 0.3)
        words = made_up_words(draw, 60)
        if toxic:
            for _ in range(4):
                words.insert(draw.randrange(60), draw.choice(["nastyword", "vileword", "rudeword"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = documents(rows).union(odd)
    table = spark.createDataFrame(labels + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, table.where("doc_id % 3 <> 1 or doc_id is null"))
    scores = docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == docs.count() and all(0 <= row.s <= 1 for row in scores)
    unseen = [(row.s >= 0.7) == bool(dict(labels)[row.doc_id]) for row in scores
              if row.doc_id in dict(labels) and row.doc_id % 3 == 1]
    assert sum(unseen) / len(unseen) > 0.97
    untaught = toxicity.fit(docs, table.limit(0))
    assert docs.select(toxicity.score(F.col("text"), untaught).alias("s")).distinct().collect()[0].s == 0.5


def test_quality_figures_and_labels(spark, documents, odd):
    draw = random.Random(2)

    def good():
        return "\n".join(" ".join(made_up_words(draw, 15)).capitalize() + "." for _ in range(6))

    def bad():
        return "\n".join(" | ".join(made_up_words(draw, 12)) for _ in range(6))

    rows = [(i, good() if i % 2 else bad()) for i in range(100, 700)]
    docs = documents(rows).union(odd)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100, 500)], "doc_id long, quality int")
    model = line_labels.fit(docs, labels)
    found = docs.select("doc_id", "text", line_labels.quality(F.col("text"), model).alias("q")).select(
        "doc_id", "text", "q.*").collect()
    assert len(found) == docs.count()
    for row in found:
        words = (row.text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)} \
            if len(words) < 500 else range(len(words))
        assert (row.n_words, row.n_repeat_words) == (len(words), len(often))
        assert row.word_chars == sum(len(word.decode()) for word in words)
        assert row.base_failed == (len(words) < 10 or 100 * len(often) > 20 * len(words))
        if row.doc_id is not None and row.doc_id >= 500:
            assert row.kept == bool(row.doc_id % 2)
    text = "x # y\nx # y\n\nx # y\nz"
    assert line_labels.measured(text, line_labels.Field(np.zeros(9), np.zeros((2, 2))))[:4] == (10, 10, 3, 2)
    assert line_labels.fit(docs, labels.limit(0)).value.tolist() == [0.0] * 13


def test_one_long_text_does_not_widen_the_others_in_the_fit():
    texts = ["some words.\nmore | words\nend"] * 1000 + ["a | b | c\n" * 5000]
    tracemalloc.start()
    try:
        field = line_labels.train(texts, np.array([1.0] * 1000 + [0.0]), steps=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.isfinite(field.emission).all() and np.isfinite(field.moves).all()
    # 8,001 lines; 1,001 texts as long as the longest would take 360 MB for the features alone.
    assert peak < 20e6
