"""Finding licence texts and notices in documents, also slightly reworded ones.

Every run of words as long as a template, every line and every text as a whole is compared with
the templates by the Dice coefficient of their word pairs. The word pairs of all templates form a
small index; only where enough of one template's pairs stand close together are runs compared in full.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from petstar.llm.batches import add_columns
from petstar.llm.words import PUNCTUATION, hash_words

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published "
        "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
        "This work is licensed under the GNU {0}, version {1}", "Licensed under the GNU {0}, version {1}")
_CREATIVE_COMMONS = (
    "Licensed under CC {0} 4.0", "This work is licensed under a Creative Commons {1} 4.0 International License",
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "Creative Commons {1} 4.0 International Public License (\"Public License\"). To the extent this Public License may be "
    "interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and "
    "conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from making the "
    "Licensed Material available under these terms and conditions.")

#: Notices as authors put them into files and pages, by SPDX identifier. Close relatives are told apart by having their own.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met", "Licensed under the BSD 3-Clause License"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "GPL-3.0": ("it under the terms of the GNU General Public License as published by the Free Software Foundation",
                *(x.format("General Public License", 3) for x in _GNU)),
    "GPL-2.0": tuple(x.format("General Public License", 2) for x in _GNU),
    "LGPL-3.0": tuple(x.format("Lesser General Public License", 3) for x in _GNU),
    "LGPL-2.1": tuple(x.format("Lesser General Public License", 2.1) for x in _GNU),
    "AGPL-3.0": tuple(x.format("Affero General Public License", 3) for x in _GNU),
    **{f"CC-{short}-4.0": tuple(x.format(short, name) for x in _CREATIVE_COMMONS) for short, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
#: Least Dice coefficient of a match.
LEAST_DICE = 0.8
#: Between the places of two texts, so that no run of words reaches from one into the next.
_APART = 32


@dataclass
class TemplateIndex:
    """Word pairs of all templates, sorted, each with its template and its number there; and the templates' names and sizes."""

    pairs: np.ndarray
    template: np.ndarray
    number: np.ndarray
    names: list[str]
    sizes: np.ndarray


def known_licences() -> dict[str, tuple[str, ...]]:
    """The notices, and the full texts in the folder ``licence_texts``, by SPDX identifier."""
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
             for f in resources.files("petstar.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    return {name: (*NOTICES.get(name, ()), *([texts[name]] if name in texts else [])) for name in sorted({*NOTICES, *texts})}


def template_index(templates: Mapping[str, tuple[str, ...]]) -> TemplateIndex:
    names = [name for name, texts in templates.items() for _ in texts]
    words = hash_words(pa.array([t for texts in templates.values() for t in texts], pa.string()), PUNCTUATION, lower=True)
    pairs, at = words.windows(2)
    found, number = np.unique(np.rec.fromarrays([pairs, words.text_of(at)], names="pair,template"), return_counts=True)
    return TemplateIndex(found.pair.copy(), found.template.copy(), number, names,
                         np.bincount(words.text_of(at), minlength=len(names)))


@dataclass
class _Match:
    """A run of words that is like a template, with the places of the word pairs they have in common."""

    name: str
    dice: float
    places: np.ndarray


def _matches(pairs: np.ndarray, place: np.ndarray, start: np.ndarray, size: np.ndarray, index: TemplateIndex,
             least: float) -> list[_Match]:
    """All runs of word pairs that match a template: runs of its size, and those given by ``start`` and ``size``.

    ``place`` ascends; neighbouring pairs of a text have neighbouring places.
    """
    low = np.searchsorted(index.pairs, pairs, side="left")
    hit = np.flatnonzero(index.pairs[np.minimum(low, len(index.pairs) - 1)] == pairs)
    low = low[hit]
    number = np.searchsorted(index.pairs, pairs[hit], side="right") - low
    entry = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
    order = np.argsort(index.template[entry], kind="stable")
    entry, hit = entry[order], np.repeat(hit, number)[order]
    edge = np.searchsorted(index.template[entry], np.arange(len(index.sizes) + 1))
    # A run that is much longer or shorter than a template cannot reach the coefficient, whatever it holds.
    bound = (2 - least) / least
    found = []
    for t, m in enumerate(index.sizes.tolist()):
        own, kind = place[hit[edge[t]:edge[t + 1]]], entry[edge[t]:edge[t + 1]]
        if m == 0 or len(own) == 0:
            continue
        fitting = (size <= bound * m) & (size * bound >= m)
        starts, sizes = np.append(own, start[fitting]), np.append(np.full(len(own), m), size[fitting])
        first, end = np.searchsorted(own, starts), np.searchsorted(own, starts + sizes)
        likely = np.flatnonzero(2 * (end - first) / (sizes + m) >= least)
        if not len(likely):
            continue
        # A pair counts as often as the template holds it: not if that many earlier ones are in the run.
        by_kind = np.argsort(kind, kind="stable")
        back = np.arange(len(own)) - index.number[kind[by_kind]]
        earlier = np.full(len(own), -1)
        same = (back >= 0) & (kind[by_kind[back]] == kind[by_kind])
        earlier[by_kind[same]] = by_kind[back[same]]
        for a, b, n in zip(first[likely].tolist(), end[likely].tolist(), sizes[likely].tolist()):
            common = own[a:b][earlier[a:b] < a]
            if (dice := 2 * len(common) / (n + m)) >= least:
                found.append(_Match(index.names[t], dice, common))
    return found


def _named(matches: list[_Match]) -> dict[str, float]:
    """Licences of one text with their best coefficients, without those that only resemble a better match in its place."""
    base = min(int(m.places[0]) for m in matches)
    taken = np.full(max(int(m.places[-1]) for m in matches) - base + 1, -1)
    best: dict[str, float] = {}
    numbers = {name: i for i, name in enumerate(sorted({m.name for m in matches}))}
    for m in sorted(matches, key=lambda m: (-len(m.places), -m.dice, m.name)):
        by = taken[m.places - base]
        if 2 * np.count_nonzero((by >= 0) & (by != numbers[m.name])) <= len(by):
            taken[m.places[by < 0] - base] = numbers[m.name]
            best[m.name] = max(m.dice, best.get(m.name, 0.0))
    return best


def find_licences(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """``docs`` (text and any others) with the licences that each text holds or names, wherever they stand in it.

    Adds licences, an array of name and dice (the best of its matches), best first and by name among
    equals. ``templates`` defaults to ``known_licences()``. Words are letters and digits without case; line
    breaks do not matter. Where a passage is like several licences, the one it has most in common with is
    named. A null or empty text has no licences. A column named licences is replaced.
    """
    index = template_index(known_licences() if templates is None else templates)

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        words = hash_words(batch.column("text"), PUNCTUATION, lower=True)
        pairs, at = words.windows(2)
        text = words.text_of(at)
        line = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.start)
        place = at + (text << _APART)
        # Lines are numbered across texts, and a text may begin within one.
        inside = line[at] == line[at + 1]
        _, first, size = np.unique((line[at] + text)[inside], return_index=True, return_counts=True)
        _, text_first, text_size = np.unique(text, return_index=True, return_counts=True)
        found: dict[int, list[_Match]] = {}
        for m in _matches(pairs, place, np.append(place[inside][first], place[text_first]), np.append(size, text_size), index, least):
            found.setdefault(int(m.places[0]) >> _APART, []).append(m)
        best = {i: _named(matches) for i, matches in found.items()}
        rows = [[{"name": n, "dice": d} for n, d in sorted(best.get(i, {}).items(), key=lambda x: (-x[1], x[0]))]
                for i in range(batch.num_rows)]
        return [pa.array(rows, pa.list_(pa.struct([("name", pa.string()), ("dice", pa.float64())])))]

    return add_columns(docs, "licences array<struct<name string, dice double>>", scan)
