"""Find license notices with templates that mark optional and replaceable wording.

A template is plain wording with two kinds of markup: ``[[words]]`` may be
missing, and ``{{n}}`` stands for up to n words of any kind, such as a name.
All templates are compiled into one automaton over words.  A notice is
accepted only if all wording outside the markup is there, exactly and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that name a license wherever they stand.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Whole texts of short licenses, to their last mandatory word.
MIT = """
permission is hereby granted free of charge to any person obtaining a copy of {{8}} to deal in {{4}} without restriction
including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
and to permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall {{12}} be liable for any claim damages or other liability
whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[[1]] [[a]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[[2]] [[b]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution
[[3]] [[all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes software developed by {{12}}]]
[[3]] [[4]] [[c]] [[neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission]]
[[the name of {{12}} may not be used to endorse or promote products derived from this software without specific prior written permission]]
this software is provided by {{12}} as is and any express or implied warranties including but not limited to the implied warranties of
merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable for any direct indirect incidental special
exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits
or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage
"""
ISC = """
permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies
the software is provided as is and {{12}} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness
in no event shall {{12}} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from
loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software
"""
# Identifiers that source files state behind "SPDX-License-Identifier:", as words.
SPDX = [
    ("agpl-3", "agpl 3 0"),
    ("apache-2", "apache 2 0"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by", "cc by 4 0"),
    ("gpl-2", "gpl 2 0"),
    ("gpl-3", "gpl 3 0"),
    ("isc", "isc"),
    ("lgpl-2", "lgpl 2 0"),
    ("lgpl-2.1", "lgpl 2 1"),
    ("lgpl-3", "lgpl 3 0"),
    ("mit", "mit"),
    ("mpl-2", "mpl 2 0"),
]
_GNU = "general public license [[as published by the free software foundation]] [[either]] version"
# Whole texts, and notices that name a license.
NOTICES = [
    ("agpl-3", f"under the [[terms of the]] gnu affero {_GNU} 3"),
    ("apache-2", "licensed under the apache license [[version]] 2 0"),
    ("bsd", BSD),
    ("bsd", "licensed under the [[terms of the]] [[2 clause]] [[3 clause]] bsd [[2 clause]] [[3 clause]] license"),
    ("cc-by", "licensed under [[a]] [[the]] creative commons attribution [[1 0]] [[2 0]] [[2 5]] [[3 0]] [[4 0]] [[generic]] [[unported]] [[international]] license"),
    ("cc-by", "licensed under [[a]] [[the]] cc by 4 0"),
    ("cc-by-nc", "licensed under [[a]] [[the]] creative commons attribution noncommercial [[{{3}}]] license"),
    ("gpl-2", f"under the [[terms of the]] gnu {_GNU} 2"),
    ("gpl-2", "under the [[terms of the]] [[gnu]] gpl v2"),
    ("gpl-3", f"under the [[terms of the]] gnu {_GNU} 3"),
    ("gpl-3", "under the [[terms of the]] [[gnu]] gpl v3"),
    ("isc", ISC),
    ("isc", "licensed under the [[terms of the]] isc license"),
    ("lgpl-2", f"under the [[terms of the]] gnu library {_GNU} 2"),
    ("lgpl-2.1", f"under the [[terms of the]] gnu lesser {_GNU} 2 1"),
    ("lgpl-3", f"under the [[terms of the]] gnu lesser {_GNU} 3"),
    ("mit", MIT),
    ("mit", "licensed under the [[terms of the]] mit license"),
    ("mpl-2", "subject to the terms of the mozilla public license [[v]] [[version]] 2 0"),
    # A file may name several licenses, joined by "or" or "and".
    *((label, f"spdx license identifier [[{{{{8}}}} or]] [[{{{{8}}}} and]] {name}") for label, name in SPDX),
]

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
ANY = None
FOUND = "n_words long, notices array<struct<label: string, first_word: long, last_word: long, exact: double, phrase: boolean>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass
class TemplateAutomaton:
    """Automaton of all templates; a state is a set of places that the words read so far may have reached."""

    templates: list[tuple[str, str, bool]]
    # Per place: the word that leads on (or ANY), the place it leads to, and places reachable without a word.
    word: list = field(default_factory=list)
    skips: list[list[int]] = field(default_factory=list)
    ends: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        starts = []
        for number, (_, wording, _) in enumerate(self.templates):
            starts.append(len(self.word))
            opened = []
            for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", wording):
                if token == "[[":
                    opened.append(len(self.word))
                elif token == "]]":
                    self.skips[opened.pop()].append(len(self.word))
                elif token.startswith("{{"):
                    first = len(self.word)
                    for _ in range(int(token[2:-2])):
                        self._place(ANY)
                    for place in range(first, len(self.word)):
                        self.skips[place].append(len(self.word))
                else:
                    self._place(token.encode())
            self.ends[self._place(b"")] = number
        self.start = self._closure(starts)
        self.first_words = frozenset(self.word[p] for p in self.start if self.word[p])
        self.moves: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}

    def _place(self, word: bytes | None) -> int:
        self.word.append(word)
        self.skips.append([])
        return len(self.word) - 1

    def _closure(self, places: list[int]) -> frozenset[int]:
        reached, open_places = set(), list(places)
        while open_places:
            place = open_places.pop()
            if place not in reached:
                reached.add(place)
                open_places += self.skips[place]
        return frozenset(reached)

    def _move(self, state: frozenset[int], word: bytes) -> frozenset[int]:
        known = word if any(self.word[p] == word for p in state) else b" "
        if (state, known) not in self.moves:
            self.moves[state, known] = self._closure([p + 1 for p in state if p not in self.ends and self.word[p] in (ANY, known)])
        return self.moves[state, known]

    def accept(self, words: list[bytes]) -> list[dict]:
        """All notices: each template once per place where it begins, with its shortest wording."""
        if self.first_words.isdisjoint(words):
            return []
        found = []
        for begin, word in enumerate(words):
            if word not in self.first_words:
                continue
            state, at, done = self.start, begin, set()
            while state and at < len(words):
                state = self._move(state, words[at])
                at += 1
                for number in sorted({self.ends[p] for p in state if p in self.ends} - done):
                    done.add(number)
                    label, wording, phrase = self.templates[number]
                    free = 0 if "{{" not in wording else at - begin - len(re.sub(r"\[\[.*?\]\]|\{\{\d+\}\}", " ", wording).split())
                    found.append({"label": label, "first_word": begin, "last_word": at - 1, "exact": 1 - max(free, 0) / (at - begin), "phrase": phrase})
        return found


def license_notices(docs: DataFrame, text_col: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``docs`` with ``license``: a struct of ``n_words`` and ``notices``; a column of that name is replaced.

    A notice has its label, first and last word (from 0), ``exact``, the share
    of its words that the template fixes, and whether a phrase found it.  Null
    and empty texts have no words.  All rows stay.
    """
    templates = [(label, wording, True) for label, wording in phrases] + [(label, wording, False) for label, wording in notices]

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TemplateAutomaton(templates)
        for texts in batches:
            rows = [(len(words), automaton.accept(words)) for words in map(words_of, texts)]
            yield pd.DataFrame({"n_words": [n for n, _ in rows], "notices": pd.Series([found for _, found in rows], dtype=object)})

    return docs.withColumn("license", scan.asNondeterministic()(F.col(text_col).cast("binary")))
