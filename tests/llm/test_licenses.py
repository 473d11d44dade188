"""Licence notices against a search for their share of shingles at every place."""

import random
import re

from tidemark.llm.licenses import NOTICES, licence_report, licences

SCHEMA = "doc_id long, text string, licences string, held int"


def found(spark, rows, **options):
    result = licences(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), **options).collect()
    return [(r["doc_id"], sorted({x["licence"] for x in r["licences"]})) for r in result]


def test_every_notice_anywhere_in_a_text(spark):
    random.seed(3)
    filler = lambda n: " ".join(random.choice("abcdefghij") * 4 for _ in range(n))
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = [(i, f"{filler(before)}\n{text.upper()}\n{filler(after)}") for i, (_, text) in enumerate(notices)
            for before, after in ((0, 0), (0, 90), (3, 1), (17, 200), (150, 0), (5000, 37))]
    for i, names in found(spark, rows):
        assert notices[i][0] in names


def test_edited_and_partial_notices(spark):
    text = NOTICES["MIT"][1]
    words = text.split()
    edited = " ".join(words[:20] + ["whatsoever"] + words[21:])
    rows = [(1, edited), (2, " ".join(words[:25])), (3, "the License, Version 2.0, is licensed under Apache"), (4, None), (5, ""), (None, text), (None, text)]
    assert found(spark, rows) == [(1, ["MIT"]), (2, []), (3, []), (4, []), (5, []), (None, ["MIT"]), (None, ["MIT"])]
    assert found(spark, []) == []


def test_related_licences_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.").format
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
           "are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.\n")
    advertising = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
                   "includes software developed by the Example Society.\n")
    name = ("Neither the name of the Example Society nor the names of its contributors may be used to endorse or promote products derived from this "
            "software without specific prior written permission.\n")
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    texts = {gnu("General", 2): ["GPL-2.0"], gnu("General", 3): ["GPL-3.0"], gnu("Lesser General", "2.1"): ["LGPL-2.1"],
             gnu("Lesser General", 3): ["LGPL-3.0"], gnu("Affero General", 3): ["AGPL-3.0"], gnu("General", 4): [],
             gnu("General", 2) + "\n" + gnu("Lesser General", 3): ["GPL-2.0", "LGPL-3.0"],
             "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
             bsd + end: ["BSD-2-Clause"], bsd.replace("1. ", "* ").replace("2. ", "* ") + end: ["BSD-2-Clause"],
             bsd + "3. " + name + end: ["BSD-3-Clause"], bsd + advertising + "4. " + name + end: ["BSD-4-Clause"], bsd[:150]: ["BSD"]}
    assert found(spark, list(enumerate(texts))) == list(enumerate(texts.values()))


def test_common_licences_in_the_words_of_their_users(spark):
    texts = {
        "This file is distributed under the terms of the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not": ["MPL-2.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED": ["ISC"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "The code is available under the MIT license": ["MIT"], "You may use it under the three-clause BSD licence": ["BSD-3-Clause"],
        "made available under the terms of the Eclipse Public License v2.0 which": ["EPL-2.0"],
        "Text is under the Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "see https://creativecommons.org/licenses/by-nc-nd/2.5/ for more": ["CC-BY-NC-ND-2.5"], "under CC BY 4.0": ["CC-BY-4.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "To the extent possible under law, Jo Example has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "under the GNU Lesser General Public License version 2.1": ["LGPL-2.1"], "under the terms of version 2 of the GNU General Public License": ["GPL-2.0"],
        "under LGPL v2.1": ["LGPL-2.1"], "The Mozilla Public License was revised in 2012, under the lead of its author": []}
    assert found(spark, list(enumerate(texts))) == list(enumerate(texts.values()))


def test_given_tables(spark, sf001):
    texts = {r["doc_id"]: " ".join(re.findall(r"[^\W_]+", (r["text"] or "").lower())) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    plain = {name: [" ".join(re.findall(r"[^\W_]+", t.lower())) for t in ts] for name, ts in NOTICES.items()}
    rows = licence_report(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        whole = {name for name, ts in plain.items() if any(f" {t} " in f" {texts[r['doc_id']]} " for t in ts)}
        assert whole <= {x["licence"] for x in r["licences"]}
    assert any(r["licences"] for r in rows)
