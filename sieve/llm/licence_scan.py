"""Licence notices found by a positional index of rare words.

The index holds short notices and names of public licences, and every paragraph of
the whole licence texts in the folder ``licences``. Each is looked up by
its rarest words, those found in the fewest notices (highest IDF). Where such
words stand in a text as far apart as in the notice, its place is known; it
counts once its mandatory phrases are found there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sieve.llm.common import slices, table


class Notice(NamedTuple):
    label: str
    text: str
    #: Phrases that must stand in the notice's place; if none, its rarest one.
    mandatory: tuple[str, ...] = ()


#: Names by which a licence is referred to.
NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

#: Notices as the licences ask for them to be put into files.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the Software), to deal in the Software without "
           "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
           "except in compliance with the License. You may obtain a copy of the License at",
           ("licensed under the apache license", "except in compliance with the license")),
    Notice("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of "
           "the GNU General Public License as published by the Free Software Foundation",
           ("is free software", "gnu general public license")),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of "
           "the GNU Lesser General Public License as published by the Free Software Foundation",
           ("gnu lesser general public license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
           ("redistribution and use in source and binary forms", "following conditions are met")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted", ("for any purpose with or without fee is hereby granted",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License",
           ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
    Notice("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           ("licensed under a creative commons",)),
    Notice("cc", "This work is licensed under the Creative Commons Attribution 4.0 International License",
           ("licensed under the creative commons",)),
    Notice("epl", "This program and the accompanying materials are made available under the terms of the Eclipse "
           "Public License", ("eclipse public license",)),
    Notice("boost", "Distributed under the Boost Software License, Version 1.0", ("boost software license",)),
    Notice("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
           "the software and accompanying documentation covered by this license",
           ("any person or organization obtaining a copy of the software",)),
    Notice("zlib", "In no event will the authors be held liable for any damages arising from the use of this software",
           ("in no event will the authors be held liable for any damages",)),
    Notice("cddl", "The contents of this file are subject to the terms of the Common Development and Distribution "
           "License", ("common development and distribution license",)),
    # Later parts of short licences, which may stand without their beginning.
    Notice("mit", "The above copyright notice and this permission notice shall be included in all copies or "
           "substantial portions of the Software", ("this permission notice shall be included in all copies",)),
    Notice("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
           "and the following disclaimer in the documentation and/or other materials provided with the distribution",
           ("redistributions in binary form must reproduce the above copyright notice",)),
    Notice("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being "
           "the original software", ("altered source versions must be plainly marked as such",)),
)

#: Shorter paragraphs of a licence, such as headings, say too little.
PARAGRAPH_WORDS = 20
#: Words of the phrase that a notice without mandatory phrases is verified by.
KEY_WORDS = 8


@lru_cache(maxsize=1)
def paragraphs() -> tuple[Notice, ...]:
    """The paragraphs of all licence texts, labelled by the first part of the file's
    name. What several licences have in common is a notice of each of them."""
    found = {}
    for file in sorted(files("sieve.llm").joinpath("licences").iterdir(), key=lambda f: f.name):
        label = file.name.split("-")[0]
        for text in re.split(r"\n\s*\n", file.read_text("utf-8")):
            words = words_of(text)
            if len(words) >= PARAGRAPH_WORDS:
                found.setdefault((label, *words), Notice(label, text))
    return tuple(found.values())


#: Bytes of a word map to themselves, capitals to small letters, others to a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split()


class Match(NamedTuple):
    notice: int
    start: int
    score: float


class RareWordIndex:
    """Notices by their ``anchors`` rarest words, with the positions of these."""

    def __init__(self, notices: tuple[Notice, ...], anchors: int = 3) -> None:
        self.notices = notices
        self.words = [words_of(n.text) for n in notices]
        spread = Counter(w for words in self.words for w in set(words))
        self.mandatory = [[words_of(p) for p in n.mandatory] or [_rarest_phrase(w, spread)]
                          for n, w in zip(notices, self.words, strict=True)]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for i, words in enumerate(self.words):
            rarest = sorted(set(words), key=lambda w: (spread[w], words.index(w)))[:anchors]
            self.needed.append(min(2, len(rarest)))
            for at, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((i, at))

    def find(self, words: list[bytes]) -> list[Match]:
        """All places of all notices, by notice and start."""
        if self.postings.keys().isdisjoint(words):
            return []
        votes: dict[int, dict[int, set[bytes]]] = defaultdict(lambda: defaultdict(set))
        for at, word in enumerate(words):
            for notice, place in self.postings.get(word, ()):
                votes[notice][at - place].add(word)
        return [m for notice in sorted(votes) for m in self._places(notice, votes[notice], words)]

    def _places(self, notice: int, votes: dict[int, set[bytes]], words: list[bytes]) -> Iterator[Match]:
        """Join starts that differ by a few added or missing words, then verify."""
        own = self.words[notice]
        slack = len(own) // 8
        starts = sorted(votes)
        i = 0
        while i < len(starts):
            j, found = i, set()
            while j < len(starts) and starts[j] - starts[i] <= slack:
                found |= votes[starts[j]]
                j += 1
            first, i = starts[i], j
            place = words[max(0, first - slack):first + len(own) + 2 * slack]
            if len(found) >= self.needed[notice] and all(_within(p, place) for p in self.mandatory[notice]):
                shared = sum((Counter(own) & Counter(place)).values())
                yield Match(notice, max(0, first), shared / len(own))


def _rarest_phrase(words: list[bytes], spread: Counter[bytes]) -> list[bytes]:
    """The ``KEY_WORDS`` words in a row that are found in the fewest notices."""
    starts = range(max(1, len(words) - KEY_WORDS + 1))
    best = max(starts, key=lambda i: sum(1 / spread[w] for w in set(words[i:i + KEY_WORDS])))
    return words[best:best + KEY_WORDS]


def _within(phrase: list[bytes], words: list[bytes]) -> bool:
    n = len(phrase)
    return any(words[i:i + n] == phrase for i, w in enumerate(words) if w == phrase[0])


SCHEMA = ("n_words long, matches array<struct<label: string, notice: int, named: boolean, start: long,"
          " score: double>>")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] | None = None) -> DataFrame:
    """Find every licence name and notice in whole texts.

    Returns a row per input row: ``id_col``, ``n_words`` and ``matches`` with
    the ``label``, the position of the notice in ``names + notices``, whether it
    is one of ``names``, its first word (from 0) and the share of its words
    found there. Without ``notices``, all those of the module and the paragraphs of
    whole licences are looked for. A null or empty text has no words and no matches. Repeated rows
    are searched alike; other columns are ignored.
    """
    source = docs.select(id_col, text_col)
    schema = f"`{id_col}` {source.schema[0].dataType.simpleString()}, {SCHEMA}"
    index = RareWordIndex((*names, *((*NOTICES, *paragraphs()) if notices is None else notices)))
    n_names = len(names)
    kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.int32()), ("named", pa.bool_()),
                               ("start", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text or "")
                counts.append(len(words))
                found.append([(index.notices[m.notice].label, m.notice, m.notice < n_names, m.start, m.score)
                              for m in index.find(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             [id_col, "n_words", "matches"])

    return source.mapInArrow(run, schema)


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and labels of all ``documents``: how often a name stands in
    the text, its first and last place, and the labels of names and notices."""
    return find_licences(table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_words",
        "cast(size(filter(matches, m -> m.named)) as long) AS n_base",
        "array_min(filter(matches, m -> m.named).start) AS first_word",
        "array_max(filter(matches, m -> m.named).start) AS last_word",
        "array_join(array_sort(array_distinct(filter(matches, m -> m.named).label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score")
