"""License notices in documents, found by comparing windows of text with templates.

Every text is covered by overlapping windows. A window is twice as long as its step and
the templates it is meant for fit the step, so each notice lies wholly inside some window.
Windows and templates that share one of ``BANDS`` MinHash values are candidates. A window
that holds a whole notice shares at least a quarter of its word runs with the template and
is missed once in 100,000 times; one that holds four fifths of it, once in 5,000. The word
runs of candidates are then compared in full.

Notices of different licenses may differ in one word. So a passage must also hold the words
that set its license apart, and counts only for the fullest of the notices that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.llm import arrays
from zoneweave.llm.arrays import U64
from zoneweave.session import ship_with_udfs

ship_with_udfs(__name__, arrays.__name__)

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 40

#: Usual wordings of license notices, by SPDX identifier, each with the words that set the license apart, if any.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2", "2"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3", "3"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2", "2"),
    (
        # The opening that all BSD licenses share; their full texts below tell them apart.
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "2"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "nc 4"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "4"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "sharealike 4"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1", "lesser 2 1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3", "lesser 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3", "affero 3"),
    (
        "LGPL-2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
        "lesser 2 1",
    ),
    (
        "LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
        "lesser 3",
    ),
    (
        "AGPL-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
        "affero 3",
    ),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "affero 3"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal", "cc0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution", "eclipse v1"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution", "eclipse v2"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at", "eclipse 2"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software",
    ),
)

#: Licenses whose full texts lie in the folder ``licenses``, with the words that set them apart.
FULL_TEXTS = {
    "Apache-2.0": "",
    "BSD-2-Clause": "",
    "BSD-3-Clause": "neither endorse",
    "CC0-1.0": "",
    "GPL-2.0": "",
    "GPL-3.0": "29 june 2007",  # most of the AGPL's text is the same
    "LGPL-2.1": "",
    "LGPL-3.0": "",
    "MPL-2.0": "",
    "Unlicense": "",
}


def all_notices() -> tuple[tuple[str, ...], ...]:
    """The usual notices and the full texts."""
    folder = resources.files(__package__) / "licenses"
    return *NOTICES, *((name, (folder / f"{name}.txt").read_text("utf-8"), words) for name, words in FULL_TEXTS.items())


class Templates(NamedTuple):
    """Templates that fit the same step, with their sets of word runs, decisive words and MinHash values."""

    step: int
    names: list[str]
    runs: list[np.ndarray]
    words: list[int]
    decisive: list[np.ndarray]
    minima: np.ndarray


def _multipliers() -> np.ndarray:
    return arrays.mix(np.arange(1, BANDS + 1, dtype=U64)) | U64(1)


def read_templates(notices: list[tuple[str, ...]]) -> list[Templates]:
    """Templates by the power of two that their number of word runs fits."""
    (found,) = arrays.words(pa.array([notice[1] for notice in notices]), arrays.ALPHANUMERIC, lower=True)
    (marks,) = arrays.words(pa.array([" ".join(notice[2:]) for notice in notices]), arrays.ALPHANUMERIC, lower=True)
    decisive = np.split(marks.hashes, marks.first[1:-1])
    runs, first = arrays.windows(found, SHINGLE_WORDS)
    sets = [np.unique(x) for x in np.split(runs, first[1:-1])]
    steps = [max(2, 1 << (len(x) - 1).bit_length()) for x in sets]
    groups = []
    for step in sorted(set(steps)):
        chosen = [i for i, x in enumerate(steps) if x == step]
        minima = np.array([[((sets[i] * m) >> U64(32)).min() for m in _multipliers()] for i in chosen], np.uint32)
        groups.append(
            Templates(
                step,
                [notices[i][0] for i in chosen],
                [sets[i] for i in chosen],
                np.diff(found.first)[chosen].tolist(),
                [decisive[i] for i in chosen],
                minima,
            )
        )
    return groups


def _candidates(runs: np.ndarray, first: np.ndarray, groups: list[Templates]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each group of templates, the windows that share a MinHash value with one of them: where they start and end."""
    blocks = []
    for group in groups:
        per_row = -(-np.diff(first) // group.step)
        row = np.repeat(np.arange(len(per_row)), per_row)
        starts = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)) * group.step
        joined = np.append(row[1:] == row[:-1], False)
        hits = [np.zeros(1 << 16, bool) for _ in range(BANDS)]
        for band, hit in enumerate(hits):
            hit[group.minima[:, band] & 0xFFFF] = True
        blocks.append((starts, joined, np.minimum(starts + 2 * group.step, first[row + 1]), hits, np.zeros(len(starts), bool)))
    for band, multiplier in enumerate(_multipliers()):
        values = ((runs * multiplier) >> U64(32)).astype(np.uint32)
        for group, (starts, joined, _, hits, chosen) in zip(groups, blocks, strict=True):
            lowest = np.minimum.reduceat(values, starts)
            lowest[:-1] = np.where(joined[:-1], np.minimum(lowest[:-1], lowest[1:]), lowest[:-1])
            likely = np.flatnonzero(hits[band][lowest & np.uint32(0xFFFF)])
            chosen[likely[np.isin(lowest[likely], group.minima[:, band])]] = True
    return [(starts[chosen], ends[chosen]) for starts, _, ends, _, chosen in blocks]


def _scan(groups: list[Templates]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in arrays.words(batch.column(1), arrays.ALPHANUMERIC, lower=True):
                runs, first = arrays.windows(found, SHINGLE_WORDS)
                if not len(runs):
                    continue
                passages: dict[int, list[Passage]] = {}
                for group, (starts, ends) in zip(groups, _candidates(runs, first, groups), strict=True):
                    for passage, decisive in _contained(runs, starts, ends, group):
                        row = int(np.searchsorted(first, passage.places[0], "right")) - 1
                        begin = found.first[row] + passage.places[0] - first[row]
                        end = found.first[row] + passage.places[-1] - first[row] + 2 * SHINGLE_WORDS - 1
                        near = found.hashes[max(found.first[row], begin - SHINGLE_WORDS + 1) : min(end, found.first[row + 1])]
                        if np.isin(decisive, near).all():
                            passages.setdefault(row, []).append(passage)
                matches: dict[tuple[int, str], tuple[float, int, int]] = {}
                for row, several in passages.items():
                    for passage in _fullest(several):
                        best = matches.get((row, passage.license), (0.0, 0, 0))
                        fit = (passage.held / passage.wanted, int(first[row] - passage.places[0]), passage.words)
                        matches[row, passage.license] = max(best, fit)
                if matches:
                    keys = sorted(matches)
                    rows = batch.column(0)[found.rows].take(pa.array([row for row, _ in keys]))
                    values = [matches[key] for key in keys]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows,
                            pa.array([name for _, name in keys]),
                            pa.array([x[0] for x in values]),
                            pa.array([-x[1] for x in values], pa.int64()),
                            pa.array([x[2] for x in values], pa.int64()),
                        ],
                        ["id", "license", "containment", "first_word", "template_words"],
                    )

    return scan


class Passage(NamedTuple):
    """Where a window holds ``held`` of the ``wanted`` word runs of a template."""

    license: str
    held: int
    wanted: int
    words: int
    places: np.ndarray


def _fullest(passages: list[Passage]) -> Iterator[Passage]:
    """Passages without those that lie mostly in a fuller one of another license."""
    kept: list[Passage] = []
    for passage in sorted(passages, key=lambda x: (-x.held, -x.held / x.wanted, x.license, x.places[0])):
        if not any(x.license != passage.license and 2 * np.isin(passage.places, x.places).sum() > len(passage.places) for x in kept):
            kept.append(passage)
            yield passage


def _contained(runs, starts, ends, group: Templates) -> Iterator[tuple[Passage, np.ndarray]]:
    """Windows that hold enough of a template's word runs, each with the template's decisive words."""
    sizes = ends - starts
    window = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[window]
    for name, wanted, words, decisive in zip(group.names, group.runs, group.words, group.decisive, strict=True):
        which = np.minimum(np.searchsorted(wanted, runs[place]), len(wanted) - 1)
        same = wanted[which] == runs[place]
        distinct, at = np.unique(window[same] * len(wanted) + which[same], return_index=True)
        places = place[same][at]
        held = np.bincount(distinct // len(wanted), minlength=len(starts))
        for i in np.flatnonzero(held >= CONTAINMENT * len(wanted)):
            a, b = np.searchsorted(distinct, [i * len(wanted), (i + 1) * len(wanted)])
            yield Passage(name, int(held[i]), len(wanted), words, np.sort(places[a:b])), decisive


def find_license_notices(
    docs: DataFrame, notices: tuple[tuple[str, ...], ...] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and license that its text gives notice of.

    ``containment`` is the share of the template's runs of five words that one passage
    holds, ``first_word`` the place of the first of them, counted from 0, and
    ``template_words`` the template's length. A third entry of a notice names words that its
    passage must hold, and a passage that fits several licenses counts for the fullest.
    Without ``notices`` all known ones are looked for. Of several notices of a license the fullest
    counts, then the earliest. Words are runs of digits, letters and signs beyond ASCII,
    in any case. Null and empty texts have no notices; repeated rows are reported each
    time; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(
        _scan(read_templates(list(notices or all_notices()))), f"id {kind}, license string, containment double, first_word long, template_words long"
    )
    return found.withColumnRenamed("id", id_col)
