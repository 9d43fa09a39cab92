"""Recognise software and content licences by their sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-name": "MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES '
        "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    ),
    "apache-released": "Released under the Apache License, Version 2.0.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "gpl2-free": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "gpl-warranty": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"
    ),
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."
    ),
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc0": "Licensed under CC0 1.0.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl2-only": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation."
    ),
    "lgpl21-free": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "lgpl3-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "agpl3-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
}

# Licences and choices of licences that files name in an SPDX tag.
TAGGED = (
    "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "Apache-2.0 OR MIT", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT OR Apache-2.0", "MPL-2.0", "Unlicense",
)
TAGS = {x: "spdx-" + x.lower().replace(".", "-").replace(" ", "-") for x in TAGGED}
SENTENCES |= {tag: f"SPDX-License-Identifier: {x}" for x, tag in TAGS.items()}

# Each rule: the licence (an SPDX identifier or a choice of them), then the sentences that state it, in order.
RULES = [
    ("MIT", "mit-grant", "mit-condition", "mit-warranty"),
    ("MIT", "mit-grant", "mit-condition"),
    ("MIT", "mit-notice"),
    ("MIT", "mit-licensed"),
    ("MIT", "mit-project"),
    ("Apache-2.0", "apache-header"),
    ("Apache-2.0", "apache-notice"),
    ("Apache-2.0", "apache-released"),
    ("GPL-3.0-only", "gpl3-notice"),
    ("GPL-3.0-or-later", "gpl-free", "gpl-warranty"),
    ("GPL-3.0-or-later", "gpl-free"),
    ("GPL-2.0-or-later", "gpl2-free", "gpl-warranty"),
    ("GPL-2.0-or-later", "gpl2-free"),
    ("BSD-3-Clause", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"),
    ("BSD-2-Clause", "bsd-grant", "bsd-source", "bsd-binary"),
    ("ISC", "isc-grant"),
    ("MPL-2.0", "mpl-header"),
    ("Unlicense", "unlicense"),
    ("CC-BY-NC-4.0", "cc-by-nc"),
    ("CC-BY-NC-4.0", "cc-by-nc-long"),
    ("CC-BY-4.0", "cc-by"),
    ("CC-BY-4.0", "cc-by-long"),
    ("CC-BY-SA-4.0", "cc-by-sa"),
    ("CC-BY-SA-4.0", "cc-by-sa-long"),
    ("CC0-1.0", "cc0"),
    ("Apache-2.0", "apache-title"),
    ("GPL-2.0-only", "gpl2-title"),
    ("GPL-2.0-only", "gpl2-only"),
    ("GPL-3.0-only", "gpl3-title"),
    ("LGPL-2.1-only", "lgpl21-title"),
    ("LGPL-2.1-or-later", "lgpl21-free"),
    ("LGPL-3.0-only", "lgpl3-title"),
    ("LGPL-3.0-or-later", "lgpl3-free"),
    ("AGPL-3.0-only", "agpl3-title"),
    ("AGPL-3.0-or-later", "agpl3-free"),
    ("BSL-1.0", "boost-notice"),
    *TAGS.items(),
]


# Known sentences of so many letters can't be meant otherwise, whatever stands before them in the line.
UNMISTAKABLE = 100


def mark_breaks(text: Column) -> Column:
    """Lower-case words parted by one space, or by one line feed where a line or sentence ends."""
    ends = F.regexp_replace(F.lower(text), r"[.!?:;]\s", "\n")
    return F.btrim(F.regexp_replace(F.regexp_replace(ends, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def normalised(sentence: str) -> str:
    """The sentence's lower-case words of letters and digits, parted by spaces."""
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower()).split())


def sentence_pattern() -> str:
    """A pattern of the known sentences in texts from ``mark_breaks``, the longest first."""
    known = sorted({normalised(s) for s in SENTENCES.values()}, key=lambda s: (-len(s), s))
    anywhere, at_start = ("|".join(s.replace(" ", r"[ \n]") for s in known if (len(s) >= UNMISTAKABLE) == long) for long in (True, False))
    return rf"((?:\b(?:{anywhere})|(?<![^\n])(?:{at_start}))(?![^\n]))"


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licences that each text states, and the rules that say so.

    A sentence of ``SENTENCES`` is found by its words, whatever marks, line
    breaks or comment signs stand between them.  It has to begin and end
    where a line or sentence does; long ones may also follow other words, as
    a copyright notice without a full stop.  Each becomes its identifier, and
    ``RULES`` are matched against the identifiers in text order, the longest
    first; other sentences may stand between.  Adds license_rules (an array
    of matches: license and the sentences) and licenses (their distinct
    names, sorted); columns of these names are replaced.  Null and empty
    texts state none.  Each row is read where it lies, with no shuffle.
    """
    known = F.create_map(*[F.lit(x) for name, s in SENTENCES.items() for x in (normalised(s), f"<{name}>")])
    rules = {"".join(f"<{s}>" for s in rule[1:]): rule[0] for rule in RULES}
    pattern = "|".join(sorted(rules, key=lambda r: (-r.count("<"), r)))
    license_of = F.create_map(*[F.lit(x) for r in rules.items() for x in r])

    said = F.regexp_extract_all(mark_breaks(F.coalesce(text_col, F.lit(""))), F.lit(sentence_pattern()), 1)
    names = F.transform(said, lambda s: F.element_at(known, F.translate(s, "\n", " ")))
    matches = F.regexp_extract_all(F.array_join(names, ""), F.lit(f"({pattern})"), 1)
    rows = docs.drop("licenses", "license_rules").withColumn("__matches", matches)
    found = F.transform("__matches", lambda m: F.struct(F.element_at(license_of, m).alias("license"), m.alias("sentences")))
    rows = rows.withColumn("license_rules", found).drop("__matches")
    return rows.withColumn("licenses", F.array_sort(F.array_distinct(F.col("license_rules.license"))))
