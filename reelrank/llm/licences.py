"""Licences found in text by the Dice coefficient over word pairs.

A template's set of neighbouring word pairs is compared with that of every
stretch of a document as long as the template, so a licence is found wherever
it stands, with or without comment marks, line breaks and small edits. Sizes
prune first: a stretch with ``h`` pairs of a template of ``n`` can reach the
threshold ``t`` only if ``h >= t * n / (2 - t)``, and most documents have no
stretch with so many of any template's pairs.

Of overlapping finds the one with the higher coefficient stays, then the
longer. Null or blank texts hold no licence. Repeated rows are scanned each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.words import NON_ALPHANUMERIC, hash_runs, hash_words

MIN_DICE = 0.8

# Notices and short licences as their publishers word them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
        option) any later version.""",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
        option) any later version.""",
    ],
    "LGPL-2.0": [
        "This work is licensed under the GNU Library General Public License, version 2.",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    # A notice that does not say which of the family's texts it means.
    "BSD": ["Licensed under the BSD License."],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. This software is provided by the copyright holders and contributors
        "as is" and any express or implied warranties""",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ],
    "BSD-4-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. All advertising materials mentioning features or use of this software
        must display the following acknowledgement: This product includes software developed by""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "0BSD": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted. The software is provided "as is" and the author disclaims all warranties""",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
        to this software to the public domain worldwide. This software is distributed without any warranty.""",
        """The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his
        or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the
        extent allowed by law.""",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    ],
    "EPL-2.0": [
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ],
    "EPL-1.0": [
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
        which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html""",
    ],
    "BSL-1.0": [
        """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
        http://www.boost.org/LICENSE_1_0.txt)""",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties
        to whom the Software is furnished to do so""",
    ],
    "Zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely""",
    ],
}

# Source files often name their licence in one such line; of an expression, the first name counts.
for _name, _texts in TEMPLATES.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")

_FOUND = "doc_id long, n_words long, licences array<struct<licence:string,dice:double,first_word:int,n_words:int>>"


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word pairs by the place of their first word, 0 where a text ends, and each text's first word."""
    words, first = hash_words(texts, NON_ALPHANUMERIC)
    pairs = np.append(hash_runs(words, 2), np.zeros(min(len(words), 1), np.uint64))
    pairs[first[1:][first[1:] > first[:-1]] - 1] = 0
    return pairs, first


def _finder(templates: dict[str, list[str]], least: float):
    names = [name for name, texts in templates.items() for _ in texts]
    pairs, first = _pairs(pa.array([t for texts in templates.values() for t in texts], pa.string()))
    sets = [np.unique(pairs[lo : hi - 1]) for lo, hi in zip(first[:-1], first[1:])]
    known = np.unique(np.concatenate(sets))
    likely = np.zeros(1 << 16, bool)
    likely[known & np.uint64(0xFFFF)] = True

    def candidates(pairs: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, template, coefficient and words of each stretch that is similar enough."""
        maybe = np.flatnonzero(likely[pairs & np.uint64(0xFFFF)])
        for t, own in enumerate(sets):
            at = maybe[np.isin(pairs[maybe], own)]
            end = np.minimum(at + len(own), first[np.searchsorted(first, at, side="right")] - 1)
            enough = np.searchsorted(at, end) - np.arange(len(at)) >= least * len(own) / (2 - least)
            for lo, hi in zip(at[enough].tolist(), end[enough].tolist()):
                stretch = np.unique(pairs[lo:hi])
                dice = 2 * len(np.intersect1d(stretch, own, assume_unique=True)) / (len(stretch) + len(own))
                if dice >= least:
                    text = int(np.searchsorted(first, lo, side="right")) - 1
                    yield text, t, dice, lo - int(first[text]), hi - lo + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                pairs, first = _pairs(part["text"])
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for text, t, dice, begin, size in sorted(candidates(pairs, first), key=lambda x: (x[0], -x[2], -x[4], x[3], x[1])):
                    if all(begin + size <= x["first_word"] or x["first_word"] + x["n_words"] <= begin for x in found[text]):
                        found[text].append({"licence": names[t], "dice": dice, "first_word": begin, "n_words": size})
                ordered = [sorted(x, key=lambda y: y["first_word"]) for x in found]
                kind = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(first)), pa.array(ordered, pa.list_(kind))], ["doc_id", "n_words", "licences"]
                )

    return find


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its words and the licences it holds, in order."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(_finder(templates, min_dice), _FOUND)
