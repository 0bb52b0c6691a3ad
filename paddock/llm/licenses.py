"""License scan: which license notices a document carries.

Notices are looked up as passages (``paddock.llm.containment``): MinHash bands over
overlapping windows of the text retrieve notice templates, and the exact share of the
template's three-word shingles decides. Templates are the license texts in
``license_texts``, the standard headers of source files and short notices. Notices are often a single sentence, so shingles
are shorter here than for comparing documents. Case and punctuation are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.containment import PassageIndex
from paddock.llm.shingles import shingle_hashes

SHINGLE_WORDS = 3
THRESHOLD = 0.8
NOTICE_WORDS = 500  # longer wordings are the text of a license itself

# Common wordings of license notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "Distributed under the Apache 2.0 License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under Apache 2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "under an MIT License"),
    ("MIT", "under MIT License"),
    ("ISC", "under the ISC License"),
    ("Zlib", "under the zlib License"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-2-Clause", "under the 2-Clause BSD License"),
    ("BSD-3-Clause", "under the 3-Clause BSD License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("BSL-1.0", "under the Boost Software License"),
    ("BSL-1.0", "Boost Software License, version 1.0"),
    ("EUPL-1.2", "under the European Union Public Licence, version 1.2"),
    ("CDDL-1.0", "under the Common Development and Distribution License"),
    ("Artistic-2.0", "under the Artistic License 2.0"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    *[(f"CC-{code}-4.0", f"Creative Commons {name} 4.0") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
]

# The GNU licenses: SPDX name, name in full, short name, versions.
GNU = [("GPL", "GNU General Public License", "GPL", ("1", "2", "3")),
       ("LGPL", "GNU Library General Public License", "LGPL", ("2",)),
       ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
       ("AGPL", "GNU Affero General Public License", "AGPL", ("3",))]


def gnu_notices() -> list[tuple[str, str]]:
    """Standard headers and short notices of every version, with and without later ones."""
    found = []
    for spdx, name, short, versions in GNU:
        for version in versions:
            only, later = (f"{spdx}-{version if '.' in version else version + '.0'}-{end}" for end in ("only", "or-later"))
            header = f"under the terms of the {name} as published by the Free Software Foundation"
            found += [(later, f"{header}; either version {version} of the License, or (at your option) any later version."),
                      (only, f"{header}; version {version} of the License."), (only, f"{header}, version {version}.")]
            for notice in (f"{name} version {version}", f"{name} v{version}", f"version {version} of the {name}",
                           f"under the {short} version {version}", f"under the {short}v{version}"):
                found += [(only, notice), (later, f"{notice} or later"), (later, f"{notice} or any later version")]
    return found


def known_notices() -> list[tuple[str, str]]:
    """(license, wording) of all license texts, standard headers and short notices."""
    texts = sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return NOTICES + gnu_notices() + [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts]

_WORD = re.compile(r"\w+")


def normalise(text: str) -> str:
    """Lower-case words without punctuation, one space between them."""
    return " ".join(_WORD.findall(text.lower()))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, containment) for every license that a document names.

    ``docs`` has ``doc_id`` and ``text``; ``notices`` lists (license, wording), by
    default all known ones. Wordings are taken from the longest match down, and one counts
    only if the document also has what sets it apart from those before: a notice of version
    3 is not also one of version 2. A GNU license text quotes the header that allows later
    versions; only if the document has that header once more, it decides. Null and empty
    texts carry no license and give no row. A repeated document row is reported as often
    as it occurs.
    """
    notices = known_notices() if notices is None else notices
    index = PassageIndex({i: normalise(text) for i, (_, text) in enumerate(notices)},
                         SHINGLE_WORDS, THRESHOLD)
    whole_texts = {name: Counter(shingle_hashes(normalise(text), SHINGLE_WORDS).tolist())
                   for name, text in notices if len(text.split()) > NOTICE_WORDS}
    shared = docs.sparkSession.sparkContext.broadcast((index, [name for name, _ in notices], whole_texts))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, names, whole_texts = shared.value
        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            texts = [normalise(text) for text in batch["text"]]
            rows = []
            for row, matches in groupby(index.search(texts), key=itemgetter(0)):
                best: dict[str, float] = {}
                explained: set[int] = set()
                ranked = sorted(((len(shingles), index.share(notice, shingles), notice, shingles.tolist())
                                 for _, notice, shingles in matches), reverse=True)
                for _, share, notice, shingles in ranked:
                    new = len(set(shingles) - explained)
                    if new and new >= THRESHOLD * len(set(index.shingles[notice].tolist()) - explained):
                        explained.update(shingles)
                        best[names[notice]] = max(share, best.get(names[notice], 0.0))
                for text in {names[notice] for _, _, notice, _ in ranked} & best.keys() & whole_texts.keys():
                    there = Counter(shingle_hashes(texts[row], SHINGLE_WORDS).tolist())
                    for _, share, notice, shingles in ranked:
                        above = sum(there[shingle] > whole_texts[text][shingle] for shingle in shingles)
                        if names[notice] == text.replace("-only", "-or-later") != text and above >= THRESHOLD * len(shingles):
                            best.pop(text, None)
                            best[names[notice]] = share
                rows += [(doc_ids[row], name, share) for name, share in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "containment"]) \
                .astype({"doc_id": "Int64"})

    return (docs.where(F.col("text").isNotNull())
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(scan, "doc_id long, license string, containment double"))


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses named in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
