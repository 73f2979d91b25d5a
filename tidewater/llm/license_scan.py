"""Recognise licences by their sentences: known sentences get numbers, licences are ordered number sequences."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences of licence notices, lower case, with every run of other characters than
#: letters and digits as one space.
NOTICES = {
    2: "licensed under the apache license version 2 0 the license",
    3: "you may not use this file except in compliance with the license",
    4: "you may obtain a copy of the license at http www apache org licenses license 2 0",
    8: "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    10: "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    11: "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    16: "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    17: "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    18: "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    19: "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    20: "all rights reserved",
    21: "this is free and unencumbered software released into the public domain",
    24: "this source code form is subject to the terms of the mozilla public license v 2 0",
    25: "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    26: "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    27: "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
}
#: The GNU licences: short name, the words before "general", and versions.
GNU = (("GPL", "", ("2.0", "3.0")), ("LGPL", "lesser ", ("2.1", "3.0")), ("AGPL", "affero ", ("3.0",)))
#: Creative Commons terms after "Attribution".
CREATIVE_COMMONS = {"": "", "-SA": " sharealike", "-ND": " noderivatives", "-NC": " noncommercial", "-NC-SA": " noncommercial sharealike", "-NC-ND": " noncommercial noderivatives"}
#: Other licences and the names that statements use for them.
NAMES = {
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0"),
    "MIT": ("mit license",),
    "BSD-2-Clause": ("bsd 2 clause license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "new bsd license"),
    "ISC": ("isc license",),
    "Zlib": ("zlib license",),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0"),
    "EPL-2.0": ("eclipse public license version 2 0", "eclipse public license 2 0"),
    "BSL-1.0": ("boost software license version 1 0", "boost software license 1 0"),
    "Artistic-2.0": ("artistic license 2 0",),
    "CC0-1.0": ("cc0 1 0 universal", "creative commons zero v1 0 universal"),
    "Unlicense": ("unlicense",),
}


def _plain(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", name.lower())


def _stated_names() -> dict[str, str]:
    """Every name by which a statement such as "licensed under the ..." calls a licence, and the licence."""
    names = {name: licence for licence, own in NAMES.items() for name in (*own, _plain(licence))}
    for short, kind, versions in GNU:
        for version in versions:
            own, number = f"{short}-{version}", _plain(version.removesuffix(".0"))
            full = f"gnu {kind}general public license"
            names |= dict.fromkeys((f"{full} version {number}", f"{full} v{number}", f"{full} v{_plain(version)}", f"{short.lower()} v{number}", f"{short.lower()}v{number}", _plain(own)), own)
            for end in ("only", "or later"):
                names[f"{_plain(own)} {end}"] = own if end == "only" else f"{own}-or-later"
    for terms, words in CREATIVE_COMMONS.items():
        own = f"CC-BY{terms}-4.0"
        names |= dict.fromkeys((_plain(own), f"creative commons attribution{words} 4 0 international license", f"creative commons attribution{words} 4 0 international"), own)
    return names


STATED = _stated_names()
#: GNU notices differ in the licence and its version only.
_GNU_NOTICE = (
    "is free software you can redistribute it and or modify it under the terms of the gnu {}general public license as published by "
    "the free software foundation either version {} of the license or at your option any later version"
)
_GNU_NOTICES = {f"{short}-{version}-or-later": _GNU_NOTICE.format(kind, _plain(version.removesuffix(".0"))) for short, kind, versions in GNU for version in versions}
#: All licences that a statement or GNU notice can name; each has a number from 100 on for either.
_LICENCES = sorted({*STATED.values(), *_GNU_NOTICES})
_STATED_ID = {licence: 100 + i for i, licence in enumerate(_LICENCES)}
_GNU_ID = {licence: 200 + i for i, licence in enumerate(_GNU_NOTICES)}
#: Every known sentence and its number. A statement counts by the licence that it names.
SENTENCES = {sentence: number for number, sentence in NOTICES.items()}
SENTENCES |= {notice: _GNU_ID[licence] for licence, notice in _GNU_NOTICES.items()}
SENTENCES |= {name: _STATED_ID[licence] for name, licence in STATED.items()}
#: Licences and the sentences that show them, in this order; other known sentences may stand between.
RULES = (
    ("Apache-2.0", (2, 3, 4)),
    ("MIT", (10, 11)),
    ("BSD-3-Clause", (16, 17, 18, 19)),
    ("BSD-2-Clause", (16, 17, 18)),
    ("MPL-2.0", (24, 25)),
    ("ISC", (26,)),
    ("Zlib", (27,)),
    ("Unlicense", (21,)),
    ("All-rights-reserved", (20,)),
    *((licence, (number, 8)) for licence, number in _GNU_ID.items()),
    *((licence, (number,)) for licence, number in _STATED_ID.items()),
)
#: What stands before the name of a licence in a statement, and before "is" in a GNU notice.
_STATEMENT = r"(?:(?:this|the) [a-z]+ is )?(?:dual )?(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?|spdx license identifier "
_SUBJECT = r"(?:this|the) [a-z]+ "
#: A sentence ends at its mark before white space, at a blank line, and at a line break before
#: a capital or a comment mark, or after a licence identifier. Known sentences may run across such places, as notices are
#: wrapped, set as comments and hold colons.
_END = r"[.!?:;]+\s+|\n\s*\n|\n(?=\s*[\p{Lu}*#/%;<-])|\n(?<=-Identifier:[^\n]{1,80}\n)"
_WORD = r"(?i)licen[cs]e|rights|copyright|permission|redistribut|warranty|public domain|under\s"
#: Stands for the end of a sentence.
_MARK = "\x01"


def _known_sentences() -> str:
    """A pattern for any known sentence between two sentence ends, the longest first."""

    def any_of(sentences: Iterable[str]) -> str:
        return "|".join(sorted(sentences, key=len, reverse=True))

    notices = any_of(own for own in SENTENCES if own not in STATED)
    pattern = f"(?:{_SUBJECT})?({notices})|(?:{_STATEMENT})({any_of(STATED)})".replace(" ", f"[ {_MARK}]+")
    return f"(?:^|{_MARK})[ {_MARK}]*(?:{pattern})(?=[ ]?(?:{_MARK}|$))"


def _sentence_ids(text: Column) -> Column:
    """Numbers of the known sentences of a text, in their order."""
    numbers = F.create_map(*(F.lit(x) for sentence, number in SENTENCES.items() for x in (sentence, number)))
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, _END, _MARK)), f"[^a-z0-9{_MARK}]+", " ")
    # A match has either a notice or the name of a licence.
    found = [F.regexp_extract_all(plain, F.lit(_known_sentences()), F.lit(group)) for group in (1, 2)]
    ids = F.transform(F.zip_with(*found, lambda notice, name: F.concat(notice, name)), lambda sentence: F.try_element_at(numbers, F.regexp_replace(sentence, f"[ {_MARK}]+", " ")))
    # Every known sentence holds one of these words; other texts needn't be normalised.
    return F.when(text.rlike(_WORD), ids)


def _rule_pattern(sentences: tuple[int, ...]) -> str:
    return " " + r" (?:\d+ )*".join(map(str, sentences)) + " "


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that each document states.

    One row per input row: the key, ``sentence_ids`` (known licence sentences in
    text order) and ``licences`` (sorted names of the rules whose sentences occur
    in order). Both are empty for texts without any, null and empty ones included.
    A three-clause text also meets the two-clause rule; only the longer is named.
    Other columns aren't read. An empty table gives an empty result.
    """
    found = docs.select(F.col(key), F.coalesce(_sentence_ids(F.col(text)), F.array().cast("array<int>")).alias("sentence_ids"))
    # Doubled spaces let a rule's sentences stand next to each other.
    line = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    names = F.array_compact(F.array(*(F.when(line.rlike(_rule_pattern(own)), name) for name, own in RULES)))
    names = F.array_sort(F.array_distinct(names))
    longer = F.array_contains(names, "BSD-3-Clause")
    return found.withColumn("licences", F.when(longer, F.array_remove(names, "BSD-2-Clause")).otherwise(names))
