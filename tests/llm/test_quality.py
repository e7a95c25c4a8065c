"""Text counts, line labels, the additive model and licences."""

import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import licences, line_quality, quality
from hazardlake.llm.text_counts import count_text

ODD = [None, "", " \n\t", "one", "a b\na b\n\na b", "é# $ü |", "same words " * 30_000]


def naive_repeats(text):
    words = (text or "").split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
    return len({j for i, w in enumerate(windows) if w in found for j in range(i, i + 8)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        text = " ".join(rng.choice("ab") for _ in range(rng.randrange(40)))
        assert count_text(text.encode()).repeat_words == naive_repeats(text)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up good texts, and bad ones of shouted lines."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeiounst") for _ in range(rng.randrange(2, 8)))
    line = lambda: " ".join(word() for _ in range(12)) + "."
    rows = []
    for i in range(240):
        lines = [line() for _ in range(5)]
        rows.append((i, "\n".join(lines if i % 2 else [x.upper().replace(" ", "!! ") for x in lines]), i % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_line_labels_and_counts(spark, corpus):
    model = line_quality.fit_line_model(corpus, corpus.select("doc_id", "quality"))
    found = corpus.select("quality", line_quality.line_quality(F.col("text"), model)).select("quality", "lines.*").collect()
    assert all((r.content_words * 2 >= r.n_words) == r.quality and len(r.line_labels) == 5 for r in found)
    odd = spark.createDataFrame([(t, 1) for t in ODD], "text string, lines int")
    for text, row in zip(ODD, odd.coalesce(1).select(line_quality.line_quality(F.col("text"), model)).collect()):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
        assert row.lines.n_words == len(words)
        assert row.lines.word_chars == sum(map(len, words))
        assert row.lines.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.lines.n_dup_lines == len(lines) - len(set(lines))
        assert row.lines.n_repeat_words == naive_repeats(text)


def test_single_lines_of_another_kind_are_found(corpus):
    rows = sorted(corpus.collect())
    model = line_quality.fit_lines([count_text(r.text.encode()) for r in rows[:160]], [r.quality for r in rows[:160]])
    shouts = [r.text.split("\n")[0] for r in rows[160:] if not r.quality]
    for place, (good, shout) in enumerate(zip([r.text.split("\n") for r in rows[160:] if r.quality], shouts)):
        at = place % (len(good) + 1)
        labels = model.label([count_text("\n".join([*good[:at], shout, *good[at:]]).encode())])[0]
        assert labels.tolist() == [int(i != at) for i in range(len(good) + 1)]


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(1)
    model = line_quality.LineModel(rng.normal(size=(line_quality.FEATURES, 2)), rng.normal(size=(2, 2)))
    texts = [count_text("\n".join("Ab! c"[: k + 1] * (i + 1) for i in range(k)).encode()) for k in (0, 1, 3, 5)]
    for text, labels in zip(texts, model.label(texts)):
        scores = line_quality.line_features(text.lines) @ model.emit
        n = len(scores)

        def total(path):
            return sum(scores[i, y] for i, y in enumerate(path)) + sum(model.follow[a, b] for a, b in zip(path, path[1:]))

        paths = [[p >> i & 1 for i in range(n)] for p in range(2**n)]
        assert total(labels.tolist()) == pytest.approx(max(map(total, paths)))


def test_quality_of_unseen_texts(spark, corpus):
    model = quality.fit_quality_model(corpus.where("doc_id < 160"), corpus)
    rows = corpus.where("doc_id >= 160").select("quality", quality.quality(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in rows]) > 0.97
    odd = spark.createDataFrame([(t, 1) for t in ODD], "text string, quality int")
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality(F.col("text"), model).alias("s")).collect())
    untrained = quality.fit_quality_model(corpus.limit(0), corpus)
    assert corpus.select(quality.quality(F.col("text"), untrained).alias("s")).where("s < 0.5").count() == 0


def test_licences(spark):
    bsd = [s for s, i in licences.SENTENCES.items() if i.startswith("bsd")]
    cases = [
        (None, []), ("", []), ("A text about the MIT License.", []),
        ("Intro.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3. All rights reserved.", ["GPL-3.0", "all rights reserved"]),
        ("Licensed under CC BY-NC 4.0.\nReleased under the MIT License.\nReleased under the MIT License.", ["MIT", "CC-BY-NC-4.0"]),
        (". ".join(bsd) + ".", ["BSD-3-Clause"]), (". ".join(bsd[:3]) + ".", ["BSD-2-Clause"]), (bsd[1], []),
        ("x. " * 50_000 + "All rights reserved", ["all rights reserved"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    docs = docs.withColumn("licences", F.lit(1))
    got = {r.doc_id: r.licences for r in licences.licences(docs).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    assert licences.licences(docs.limit(0)).collect() == []


# Licence texts as they are published, one paragraph a line.
PUBLISHED = {
    "MIT": """Copyright (c) 2020 A. Holder
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "BSD-4-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization.
4. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Copyright 2020 A. Holder
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def check_licences(spark, cases):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.licences(docs).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


@pytest.mark.parametrize("width", [None, 72, 40])
@pytest.mark.parametrize("mark", ["", " * ", "# "])
def test_published_licence_texts(spark, width, mark):
    wrap = lambda line: textwrap.wrap(line, width) if width else [line]
    check_licences(spark, [
        ("\n".join(mark + part for line in text.split("\n") for part in wrap(line)), [name])
        for name, text in PUBLISHED.items()
    ])


def test_licences_in_texts_of_stops_and_line_ends(spark):
    check_licences(spark, [(c * 300_000 + "\nAll rights reserved", ["all rights reserved"]) for c in (".", "\n", ". ", "a ")])


def test_notices_that_cite_licences(spark):
    check_licences(spark, [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", ["CC-BY-NC-SA-3.0"]),
        ("Except where noted, content on this site is licensed under CC BY-SA 2.5.", ["CC-BY-SA-2.5"]),
        ("This is an open access article distributed under the terms of the Creative Commons Attribution License, which permits use.", ["CC-BY"]),
        ("Licensed under the MIT license, see the file LICENSE for details.", ["MIT"]),
        ("Dual licensed under either of Apache License, Version 2.0 or the MIT licence, at your option.", ["MIT", "Apache-2.0"]),
        ("Released under the GPLv2.", ["GPL-2.0"]), ("Released under GNU LGPL version 2.1.", ["LGPL-2.1"]),
        ("Foo is released under version 3 of the GNU General Public License.", ["GPL-3.0"]),
        ("One.\nAll rights reserved.\nTwo is licensed under the 3-clause BSD license.", ["BSD-3-Clause", "all rights reserved"]),
        ("This is not licensed under the MIT License.", []), ("Licensed under mitigating terms.", []),
    ])
