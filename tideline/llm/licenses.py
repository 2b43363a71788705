"""Find licence notices in documents.

Each notice is cut into runs of three words, and winnowing picks some of them as
its fingerprints: the smallest hash of every window. An inverted index leads from
a fingerprint to the places where notices have it. Every run of three words of a
document is looked up; a find fixes a candidate and where it would begin. Then the
notice is aligned with the document's words near that place, within a band that
allows for added, missing and changed words.

A few changed words can break every run of a short notice. It is looked up by single
words instead, one more than may be missing, so that one of them is always there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.symbols import LETTER, LOWER, run_hashes, slices, stretch_hashes, words
from tideline.llm.tables import read, whole_text

# Notices that software and texts under these licences carry.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit": "Released under the MIT License.",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
# Words that tell a short notice from the same sentence about another licence.
TELLING = {
    "apache-2.0": ("apache", "2"),
    "cc-by-4.0": ("attribution", "4"),
    "cc-by-sa-4.0": ("sharealike", "4"),
    "cc-by-nc-4.0": ("nc", "4"),
    "gpl-3.0": ("gnu", "3"),
    "mit": ("mit",),
}
#: Notices of up to this many words are short.
SHORT = 25
RUN = 3
WINDOW = 4
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SCHEMA = "doc_id long, license string, start long, end long, coverage double"


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash in every window, the last one among equals."""
    size = min(window, len(hashes))
    picks = {start + size - 1 - int(hashes[start : start + size][::-1].argmin()) for start in range(len(hashes) - size + 1)}
    return np.array(sorted(picks), dtype=np.int64)


def align(notice: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int, int]:
    """Words matched, and first and last matched word of ``text``.

    The longest common subsequence in which word i of the notice is matched with
    a word of ``text`` between i and i + 2 * ``band``. Of equal ones, the shortest
    stretch of text counts. No match gives (0, 0, -1).
    """
    width = 2 * band + 1
    best = [(0, 0, 0, -1)] * (width + 1)  # matches, minus stretch, first, last
    for i, word in enumerate(notice):
        row = [(0, 0, 0, -1)] * (width + 1)
        for k in range(width):
            j = i + k
            choice = max(best[k + 1], row[k - 1] if k else (0, 0, 0, -1))
            if j < len(text) and text[j] == word:
                matches, _, first, _ = best[k]
                first = first if matches else j
                choice = max(choice, (matches + 1, first - j, first, j))
            row[k] = choice
        best = row
    matches, _, first, last = max(best)
    return matches, first, last


class NoticeIndex:
    """Fingerprints of notices, and the words of each as hashes.

    ``telling`` has the words that a text must have to match the notice at all.
    """

    def __init__(self, notices: Mapping[str, str], coverage: float):
        self.names, self.words, self.telling, entries = list(notices), [], [], []
        for number, text in enumerate(notices.values()):
            tokens = TOKEN.findall(text.encode().lower())
            ends = np.cumsum([len(t) for t in tokens])
            data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
            hashes = stretch_hashes(data, ends - [len(t) for t in tokens], ends)
            self.words.append(hashes)
            needed = TELLING.get(self.names[number], ()) if text == NOTICES.get(self.names[number]) else ()
            self.telling.append(hashes[[tokens.index(word.encode()) for word in needed]])
            if len(tokens) <= SHORT:
                missing = sum(len(tokens) - k >= coverage * len(tokens) for k in range(1, len(tokens)))
                # Long words are rare in other texts.
                longest = sorted(range(len(tokens)), key=lambda place: -len(tokens[place]))[: missing + 1]
                entries += [(int(hashes[place]), number, place) for place in longest]
            else:
                runs = run_hashes(hashes, RUN)
                entries += [(int(runs[place]), number, int(place)) for place in winnow(runs)]
        entries.sort()
        self.keys = np.array([key for key, _, _ in entries], dtype=np.uint64)
        self.places = [entry[1:] for entry in entries]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, notice, and the word at which the notice would begin."""
        for size, runs in ((1, hashes), (RUN, run_hashes(hashes, RUN))):
            for at in np.flatnonzero(self.seen[runs >> np.uint64(44)]):
                row = int(np.searchsorted(bounds, at, side="right")) - 1
                if at + size <= bounds[row + 1]:
                    left, right = (np.searchsorted(self.keys, runs[at], side=side) for side in ("left", "right"))
                    for number, place in self.places[left:right]:
                        yield row, number, int(at) - place


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text).

    Returns one row per place: doc_id, license (the notice's name), start and end
    (characters of the text) and coverage, the share of the notice's words matched
    in order, at least ``coverage``. Places of one notice do not overlap. Of two
    notices at one place, such as a short one within a longer one, both are given.

    Case and punctuation do not count. Null and blank texts have no notices. Rows
    that repeat a doc_id are searched separately. A short notice of ``NOTICES`` also
    needs its words in ``TELLING``, such as the licence's name.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, coverage)
        for batch in batches:
            rows = []
            for first_row, data, offsets in slices(batch["text"]):
                starts, ends, bounds = words(data, offsets, LETTER)
                hashes = stretch_hashes(LOWER[data], starts, ends)
                done: dict[tuple[int, int], int] = {}
                for row, number, begin in sorted(set(index.candidates(hashes, bounds))):
                    notice = index.words[number]
                    band = max(2, len(notice) // 5)
                    low = max(int(bounds[row]), begin - band, done.get((row, number), 0))
                    high = min(int(bounds[row + 1]), begin + len(notice) + band)
                    if begin + len(notice) <= low:
                        continue
                    shift = low - (begin - band)
                    text = np.concatenate([np.zeros(shift, dtype=np.uint64), hashes[low:high]])
                    matches, first, last = align(notice, text, band)
                    told = np.isin(index.telling[number], text[first : last + 1]).all()
                    if matches >= coverage * len(notice) and told:
                        first, last = first + begin - band, last + begin - band
                        done[row, number] = last + 1
                        head = data[offsets[row] : starts[first]].tobytes().decode()
                        body = data[starts[first] : ends[last]].tobytes().decode()
                        rows.append(
                            (
                                batch["doc_id"][first_row + row].as_py(),
                                index.names[number],
                                len(head),
                                len(head) + len(body),
                                matches / len(notice),
                            )
                        )
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "start", "end", "coverage"]
            )

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(scan, SCHEMA)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read(spark, folder, "documents"))
