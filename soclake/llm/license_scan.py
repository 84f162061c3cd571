"""Finding license notices in texts.

Each template's runs of words are thinned by winnowing into a few fingerprints, which an inverted index maps
to the template and the place there. A text's runs are looked up in it; hits that lie on nearly the same
diagonal are one candidate. An alignment within a band around the diagonal then tells how much of the
template the text covers, and where. Of notices that overlap, the best is kept.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from soclake.llm.words import as_bytes, in_blocks, mixed, word_spans


def _gnu_header(kind: str, license: str, version: str) -> str:
    return (f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the {{{license}}} as published by "
            f"the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.")


def _creative_commons(license: str, version: str) -> str:
    return f"This work is licensed under a Creative Commons {{{license} {version[:3]}}}{version[3:]} License."


#: Notices as their licenses word them, one wording a line. Words in braces tell a license from its relatives:
#: a text must have them in a row.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the {Apache License, Version 2}.0.",
    "apache-2.0-header": 'Licensed under the {Apache License, Version 2}.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License.",
    "mit": "Released under the {MIT License}.\nLicensed under the {MIT License}.",
    "mit-permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl-3.0": "This work is licensed under the {GNU General Public License}, {version 3}.",
    "gpl-3.0-header": _gnu_header("program", "GNU General Public License", "3"),
    "cc-by-nc-4.0": "Licensed under {CC BY-NC 4}.0.\n" + _creative_commons("Attribution-NonCommercial", "4.0 International"),
    "cc-by-4.0": _creative_commons("Attribution", "4.0 International") + "\nLicensed under {CC BY 4}.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "{provided that the above copyright notice} and this permission notice appear in all copies.",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2}.0.\nLicensed under the {Mozilla Public License}, {version 2}.0.",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the {Eclipse Public License} {2}.0\n"
    "Licensed under the {Eclipse Public License}, {version 2}.0.",
    "cc0-1.0": "This work is licensed under {CC0 1}.0 Universal.\nLicensed under {CC0 1}.0.\nThis work is marked with {CC0 1}.0 Universal.",
    "unlicense": "This is free and unencumbered software released into the {public domain}.",
    "apache-2.0-or-mit": "Licensed under either of {Apache License, Version 2}.0 or {MIT license} at your option.\n"
    "Licensed under the {MIT License} or the {Apache License, Version 2}.0.",
}
for _name, _license, _version in (
        ("gpl-2.0", "GNU General Public License", "2"), ("lgpl-2.1", "GNU Lesser General Public License", "2.1"), ("lgpl-3.0", "GNU Lesser General Public License", "3"),
        ("lgpl-2.0", "GNU Library General Public License", "2"), ("agpl-3.0", "GNU Affero General Public License", "3")):
    TEMPLATES[_name] = f"This work is licensed under the {{{_license}}}, {{version {_version}}}."
    TEMPLATES[f"{_name}-header"] = _gnu_header("library" if "lgpl" in _name else "program", _license, _version)
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("3.0 Unported", "4.0 International"):
        TEMPLATES.setdefault(f"cc-{_short.lower()}-{_version[:3]}", f"Licensed under {{CC {_short} {_version[:3]}}}.\n{_creative_commons(_long, _version)}")

#: Punctuation separates words, one byte for one, so that places stay the same.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _runs(keys: np.ndarray, width: int) -> np.ndarray:
    """A key for each run of ``width`` words."""
    out = np.zeros(max(len(keys) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        out = mixed(out + np.uint64(k + 1)) + keys[k:k + len(out)]
    return out


def _words(text: str) -> np.ndarray:
    return word_spans([text.encode().translate(_PLAIN)])[0]


class TemplateIndex:
    """The winnowed fingerprints of templates: of every ``window`` runs in a row, the smallest."""

    def __init__(self, templates: dict[str, str], width: int = 3, window: int = 3):
        wordings = [(name, line) for name, text in templates.items() for line in text.splitlines()]
        self.names, self.width = [name for name, _ in wordings], width
        self.words = [_words(line) for _, line in wordings]
        self.needed = [[_words(x).tolist() for x in re.findall(r"\{(.*?)\}", line)] for _, line in wordings]
        places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            runs = _runs(words, width)
            starts = range(max(len(runs) - window + 1, min(len(runs), 1)))
            for at in {s + int(np.argmin(runs[s:s + window])) for s in starts}:
                places.setdefault(int(runs[at]), []).append((number, at))
        self.places = places
        self.keys = np.array(sorted(places), dtype=np.uint64)

    def candidates(self, runs: np.ndarray, band: int) -> list[tuple[int, int]]:
        """(template, text word where it would begin) of the hits in ``runs``, one for each band of diagonals."""
        at = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        hits = {(number, int(i) - place) for i in np.flatnonzero(self.keys[at] == runs) for number, place in self.places[int(runs[i])]}
        found: list[tuple[int, int]] = []
        for number, begin in sorted(hits):
            if not found or found[-1][0] != number or begin - found[-1][1] > band:
                found.append((number, begin))
        return found


def aligned(template: np.ndarray, words: np.ndarray, begin: int, band: int, cost: float) -> tuple[int, int, int]:
    """(matched words, first matched text word, last) of the best alignment of the whole template.

    Word i of the template may match words begin + i - band to begin + i + band of the text. Each text word in
    between that matches nothing takes ``cost`` from the number of matched words.
    """
    def worth(x: tuple[int, int]) -> float:
        return x[0] * (1 + cost) + x[1] * cost

    none = (0, -(1 << 40))
    best: dict[int, tuple[int, int]] = {}  # by text word: (matched words, first) of the best up to and with it
    top = (0.0, 0, 0, 0)
    for i, word in enumerate(template.tolist()):
        row: dict[int, tuple[int, int]] = {}
        left = none
        for j in range(max(begin + i - band, 0), min(begin + i + band + 1, len(words))):
            here = max(best.get(j, none), left, key=worth)
            if words[j] == word:
                matched, first = best.get(j - 1, none)
                ending = max((1, j), (matched + 1, first), key=worth)
                here = max(here, ending, key=worth)
                top = max(top, (worth(ending) - cost * (j + 1), *ending, j))
            row[j] = left = here
        best = row or best
    return top[1:]


def find_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] | None = None,
                  least_coverage: float = 0.8, band: int = 6) -> DataFrame:
    """``key``, license, coverage, start and end for every notice in the texts of ``df``.

    ``coverage`` is the number of matched words over those of the template and those inserted in the text, at
    least ``least_coverage``; ``start`` and ``end`` (exclusive) count characters. Notices don't overlap: the one
    with more matched words wins. Texts without a
    notice, null and empty texts give no row; templates need three words.
    """
    index = TemplateIndex(TEMPLATES if templates is None else templates)
    schema = StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL("license string, coverage double, start long, end long")])

    def notices(text: bytes, words: np.ndarray, runs: np.ndarray, begin: np.ndarray, end: np.ndarray):
        fits = []
        for number, at in index.candidates(runs, band):
            matched, first, last = aligned(index.words[number], words, at, band, least_coverage)
            inserted, span = last + 1 - first - matched, words[first:last + 1].tolist()
            coverage = matched / (len(index.words[number]) + inserted)
            if coverage >= least_coverage and all(any(span[k:k + len(x)] == x for k in range(len(span))) for x in index.needed[number]):
                fits.append((inserted - matched, -coverage, first, last, index.names[number]))
        taken = np.zeros(len(words), dtype=bool)
        for _, coverage, first, last, name in sorted(fits):
            if not taken[first:last + 1].any():
                taken[first:last + 1] = True
                yield name, -coverage, len(text[:begin[first]].decode()), len(text[:end[last]].decode())

    def run(batches):
        for batch in batches:
            rows, found = [], []
            for first, block in in_blocks(as_bytes(batch.column(1))):
                keys, bounds, begin, end = word_spans([t.translate(_PLAIN) for t in block])
                runs = _runs(keys, index.width)
                if not len(runs) or not len(index.keys):
                    continue
                near = np.minimum(np.searchsorted(index.keys, runs), len(index.keys) - 1)
                hit = np.flatnonzero(index.keys[near] == runs)
                for i in np.unique(np.searchsorted(bounds, hit, side="right") - 1):
                    a, b = bounds[i], bounds[i + 1]
                    for notice in dict.fromkeys(notices(block[i], keys[a:b], _runs(keys[a:b], index.width), begin[a:b], end[a:b])):
                        rows.append(first + int(i))
                        found.append(notice)
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, f.type) for c, f in zip(columns, _NOTICE))], names=schema.names)

    return df.select(F.col(key), F.col(text)).mapInArrow(run, schema)


_NOTICE = pa.schema([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
