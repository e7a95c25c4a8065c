"""Licence statements recognised sentence by sentence.

What begins at the start of a line or sentence is compared, word by word, with
known sentences of licences and licence notices.  Only words count, so it does
not matter how a text is wrapped, indented or marked as a comment.  The
identifiers found, in the order of the text, are then matched against rules,
each a sequence of identifiers that together mean one licence.  Longer rules
come first and use up what they match, so a part of one licence is not taken
for another.

The work is one pass of built-in functions over each row, without a join or an
exchange: the table of sentences is small and fixed.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences of the GNU family: short name, version, and what the full name adds.
GNU = [
    ("GPL", "2.0", ""),
    ("GPL", "3.0", ""),
    ("LGPL", "2.1", "lesser "),
    ("LGPL", "2.0", "lesser "),
    ("LGPL", "2.0", "library "),
    ("LGPL", "3.0", "lesser "),
    ("AGPL", "3.0", "affero "),
]

#: Known sentences, in normal form, and their identifiers.  "the copyright
#: holder" stands for any name.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files the software to deal in the software without restriction"
    " including without limitation the rights to use copy modify merge publish distribute sublicense"
    " and or sell copies of the software and to permit persons to whom the software is furnished to"
    " do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without"
    " fee is hereby granted provided that the above copyright notice and this permission notice"
    " appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions"
    " and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions"
    " and the following disclaimer in the documentation and or other materials provided with the"
    " distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission": "bsd-name",
    "all advertising materials mentioning features or use of this software must display the following"
    " acknowledgement": "advertising-clause",
    "licensed under the apache license version 2 0 the license": "apache-header",
    "the asf licenses this file to you under the apache license version 2 0 the license": "apache-header",
    "you may not use this file except in compliance with the license": "apache-comply",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-notice",
    "the contents of this file are subject to the mozilla public license version 1 1": "mpl-1.1-notice",
    "all rights reserved": "rights-reserved",
    "this work is in the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
} | {
    f"{begins}you can redistribute it and or modify it under the terms of the gnu {kind}general public license"
    f"{published}version {version.removesuffix('.0').replace('.', ' ')}": f"{name.lower()}-{version.removesuffix('.0')}-notice"
    for begins, published, (name, version, kind) in product(
        ("this program is free software ", "this library is free software ", ""),
        (" as published by the free software foundation either ", " as published by the free software foundation ", " "),
        GNU,
    )
}


def _version(version: str) -> str:
    """Pattern of a version: "version 2.0", "v2", "license 2.0" and so on."""
    whole, _, part = version.partition(".")
    return f"(?:license )?(?:version |v |v)?{whole}" + ("(?: 0)?" if part == "0" else f" {part}")


def _creative_commons() -> dict[str, str]:
    words = {
        "by": "(?:by|attribution)",
        "nc": "(?:nc|non ?commercial)",
        "sa": "(?:sa|share ?alike)",
        "nd": "(?:nd|no ?deriv(?:ative)?s|no derivative works)",
    }
    names = {}
    for terms in (["by", "nc", "sa"], ["by", "nc", "nd"], ["by", "nc"], ["by", "sa"], ["by", "nd"], ["by"]):
        full = f"(?:creative commons|cc) {' '.join(words[term] for term in terms)} "
        name = f"CC-{'-'.join(terms).upper()}"
        for version in ("1.0", "2.5", "2.1", "2.0", "3.0", "4.0"):
            names[f"{name}-{version}"] = f"{full}(?:international )?{_version(version)}"
        names[name] = f"{full}license"
    return names


#: Patterns, in normal form, of the names under which notices cite a licence.
#: The first that fits counts.
CITED = {
    "MIT": "mit",
    "ISC": "isc",
    "Apache-2.0": f"apache (?:software |public )?{_version('2.0')}",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd)",
    "MPL-1.1": f"(?:mozilla public license|mpl) {_version('1.1')}",
    "MPL-2.0": f"(?:mozilla public license|mpl) {_version('2.0')}",
    "CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))",
} | {
    f"{name}-{version}": f"(?:{full} {_version(version)}|{name.lower()}{_version(version)}|{_version(version)} of the {full})"
    for name, version, kind in GNU
    for full in [f"(?:gnu (?:{kind.replace('library', '(?:library|lesser)')}general public license|{name.lower()})|{name.lower()})"]
} | _creative_commons()

#: How notices begin, after a few words that say what is licensed.
NOTICE = (
    "(?:this is an open access article |(?:{word}){{0,12}}?(?:is|are) )?(?:also |dual |hereby )?"
    "(?:licensed|released|distributed|published|made available|available) under"
)
#: What may stand before each name in a notice.
BEFORE_NAME = "(?: (?:the|a|an|terms|conditions|of|either|both|license|and|or|under)){0,8}"

#: Sequences of sentences that mean a licence, the longest first.
RULES = [
    (["bsd-grant", "bsd-source", "bsd-binary", "advertising-clause", "bsd-name"], "BSD-4-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["apache-header", "apache-comply"], "Apache-2.0"),
    (["apache-header"], "Apache-2.0"),
    (["isc-grant"], "ISC"),
    *(([f"{name.lower()}-{version.removesuffix('.0')}-notice"], f"{name}-{version}") for name, version, _ in GNU),
    (["mpl-2-notice"], "MPL-2.0"),
    (["mpl-1.1-notice"], "MPL-1.1"),
    (["unlicense"], "Unlicense"),
    (["public-domain"], "public domain"),
    *(([f"cites-{name}"], name) for name in CITED),
    (["rights-reserved"], "all rights reserved"),
]


_WORD = r"[\p{L}\p{N}]"
_GAP = r"[^\p{L}\p{N}]"
_HOLDER = "the copyright holder"


def _any_of(phrases: Iterable[str]) -> str:
    """Pattern of phrases in normal form, where a longer one is preferred."""
    return f"(?:{'|'.join(sorted(phrases, key=lambda p: (-len(p), p)))})"


def _in_text(pattern: str) -> str:
    """The pattern for lower-case text that is not in normal form."""
    holder = f"{_WORD}++(?: {_WORD}++){{0,15}}?"
    gap = f"(?:{_GAP}++)"
    return pattern.replace(_HOLDER, holder).replace("license", "licen[cs]e").replace(" ", gap)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in its order.  Sentences
    begin at line starts and after stops before white space; what follows the
    known words in a sentence does not matter."""
    names = f"(?:{'|'.join(CITED.values())})(?!{_WORD})"
    # Words of the subject do not run on over the next beginning.
    notice = NOTICE.format(word=rf"{_WORD}++[^\p{{L}}\p{{N}}\n]++")
    known = f"{_any_of(SENTENCES)}|{notice}(?:{BEFORE_NAME} {names}){{1,4}}"
    sentences = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    # Every beginning becomes a line end with a word right after it.
    lines = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit("")))), rf"(?:[.!?:;]\s|\n){_GAP}*+", "\n"
    )
    found = F.regexp_extract_all(lines, F.lit(rf"\n({_in_text(known)})(?!{_WORD})"), F.lit(1))

    def cited(part: Column) -> Column:
        fits = (F.when(F.rlike(part, F.lit(f"^(?:{p})$")), F.lit(f"cites-{name}")) for name, p in CITED.items())
        return F.coalesce(*fits)

    def ids(sentence: Column) -> Column:
        normal = F.replace(F.regexp_replace(sentence, f"{_GAP}+", " "), F.lit("licence"), F.lit("license"))
        normal = F.regexp_replace(normal, "^(neither the name of ).*( nor the names )", f"$1{_HOLDER}$2")
        whole = F.try_element_at(sentences, normal)
        parts = F.regexp_extract_all(normal, F.lit(f"(?<= )({names})"), F.lit(1))
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(parts, cited))

    return F.flatten(F.transform(found, ids))


def licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated in each document.

    Returns one row per document: ``id_col``, ``sentence_ids`` (in order) and
    ``licences`` (names without repeats, in the order of the rules).  Both are
    empty for null and empty texts and where nothing is known.
    """
    found = documents.select(F.col(id_col), sentence_ids(F.col(text_col)).alias("sentence_ids"))
    # Two spaces between identifiers let neighbouring rules match one by one.
    left = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    found = found.withColumn("_left", left)
    names = []
    for ids, name in RULES:
        rule = " " + "  ".join(ids) + " "
        if len(ids) > 1:
            found = found.withColumn("_has", F.contains("_left", F.lit(rule)))
            found = found.withColumn("_left", F.replace("_left", F.lit(rule), F.lit(" ")))
            found = found.withColumnRenamed("_has", f"_rule{len(names)}")
            names.append(F.when(F.col(f"_rule{len(names)}"), F.lit(name)))
        else:
            names.append(F.when(F.contains("_left", F.lit(rule)), F.lit(name)))
    return found.select(
        id_col, "sentence_ids", F.array_distinct(F.array_compact(F.array(*names))).alias("licences")
    )
