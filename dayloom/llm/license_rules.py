"""Signature rules for licences, over texts whose words are lower-cased and separated by
single spaces.

``TITLES`` has a label, a pattern for the licence's name, and one for its short
identifier. Each row makes three rules: an identifier after an SPDX tag, a notice that
grants or states the licence, and the name alone, with the word "license" before its
version or at its end. ``CLAUSES`` holds passages of licence
texts. Earlier rules come before later ones of the same priority.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

TITLES = """
mit-0            | mit no attribution                                          | mit 0
mit              | (?:the )?(?:mit|expat)(?: x11)?                             | mit
apache-1.1       | apache(?: software)?(?: version)?(?: v)? ?1 1               | apache 1 1
apache-2         | apache(?: software)?(?: version)?(?: v)? ?2(?: 0)?          | apache 2 0
agpl-3           | (?:gnu )?(?:affero|agpl)(?: general public)?(?: version)?(?: v)? ?3(?: 0)? | agpl 3 0(?: only| or later)?
agpl             | gnu affero general public                                   | agpl
lgpl-2.1         | (?:gnu )?(?:lesser general public|lgpl)(?: version)?(?: v)? ?2 1 | lgpl 2 1(?: only| or later)?
lgpl-2           | (?:gnu )?library general public(?: version)?(?: v)? ?2(?: 0)? | lgpl 2 0(?: only| or later)?
lgpl-3           | (?:gnu )?(?:lesser general public|lgpl)(?: version)?(?: v)? ?3(?: 0)? | lgpl 3 0(?: only| or later)?
lgpl             | (?:gnu )?lesser general public                              | lgpl
gpl-1            | (?:gnu )?(?:general public|gpl)(?: version)?(?: v)? ?1(?: 0)? | gpl 1 0(?: only| or later)?
gpl-2            | (?:gnu )?(?:general public|gpl)(?: version)?(?: v)? ?2(?: 0)? | gpl 2 0(?: only| or later)?
gpl-3            | (?:gnu )?(?:general public|gpl)(?: version)?(?: v)? ?3(?: 0)? | gpl 3 0(?: only| or later)?
gpl              | (?:gnu general public|gnu gpl)                              | gpl
gfdl             | gnu free documentation                                      | gfdl(?: 1 [123])?(?: only| or later)?
bsd-2            | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) | bsd 2 clause
bsd-3            | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) | bsd 3 clause
bsd-4            | (?:original bsd|bsd 4 clause|4 clause bsd)                  | bsd 4 clause
bsd-0            | (?:zero clause bsd|0bsd|bsd zero clause)                    | 0bsd
bsd              | bsd(?: style)?                                              | bsd
isc              | isc                                                         | isc
mpl-1.1          | mozilla public(?: version)?(?: v)? ?1 1                     | mpl 1 1
mpl-2            | (?:mozilla public|mpl)(?: version)?(?: v)? ?2(?: 0)?        | mpl 2 0
epl-1            | eclipse public(?: version)?(?: v)? ?1(?: 0)?                | epl 1 0
epl-2            | eclipse public(?: version)?(?: v)? ?2(?: 0)?                | epl 2 0
edl-1            | eclipse distribution(?: version)?(?: v)? ?1(?: 0)?          | edl 1 0
cddl-1           | common development and distribution(?: version)?(?: v)? ?1(?: 0)? | cddl 1 0
cddl-1.1         | common development and distribution(?: version)?(?: v)? ?1 1 | cddl 1 1
cpl-1            | common public(?: version)?(?: v)? ?1(?: 0)?                 | cpl 1 0
cpal-1           | common public attribution(?: version)?(?: v)? ?1(?: 0)?     | cpal 1 0
ipl-1            | ibm public(?: version)?(?: v)? ?1(?: 0)?                    | ipl 1 0
eupl-1.1         | european union public(?: version)?(?: v)? ?1 1              | eupl 1 1
eupl-1.2         | european union public(?: version)?(?: v)? ?1 2              | eupl 1 2
artistic-1       | artistic(?: version)?(?: v)? ?1(?: 0)?                      | artistic 1 0
artistic-2       | artistic(?: version)?(?: v)? ?2(?: 0)?                      | artistic 2 0
artistic         | artistic                                                    | artistic
zlib             | (?:zlib|zlib libpng)                                        | zlib
libpng           | (?:libpng|png reference library)                            | libpng(?: 2 0)?
boost-1          | boost software(?: version)?(?: v)? ?1(?: 0)?                | bsl 1 0
unlicense        | the unlicense                                               | unlicense
wtfpl            | do what the \\S+ you want to public                         | wtfpl
python-2         | (?:python software foundation|psf)(?: version)?(?: 2)?      | (?:psf 2 0|python 2 0)
php-3            | php(?: version)?(?: v)? ?3(?: 0| 01)?                       | php 3 0[1]?
ruby             | ruby                                                        | ruby
perl             | (?:same terms as perl|perl 5)                               | artistic 1 0 perl
postgresql       | postgresql                                                  | postgresql
openssl          | openssl                                                     | openssl
openldap         | openldap public                                             | oldap 2 8
w3c              | w3c software(?: notice)?(?: and)?                           | w3c
unicode          | unicode(?: data files)?                                     | unicode (?:3 0|dfs 2016|tou)
ncsa             | (?:university of illinois ncsa|ncsa) open source            | ncsa
ms-pl            | microsoft public                                            | ms pl
ms-rl            | microsoft reciprocal                                        | ms rl
osl-3            | open software(?: version)?(?: v)? ?3(?: 0)?                 | osl 3 0
afl-3            | academic free(?: version)?(?: v)? ?3(?: 0)?                 | afl 3 0
ecl-2            | educational community(?: version)?(?: v)? ?2(?: 0)?         | ecl 2 0
qpl-1            | q public(?: version)?(?: v)? ?1(?: 0)?                      | qpl 1 0
sleepycat        | sleepycat                                                   | sleepycat
vim              | vim                                                         | vim
x11              | x11                                                         | x11
json             | json                                                        | json
beerware         | beer ?ware                                                  | beerware
ofl-1.1          | (?:sil )?open font(?: version)?(?: 1 1)?                    | ofl 1 1
odbl-1           | open (?:data commons open )?database(?: version)?(?: v)? ?(?:1(?: 0)?)? | odbl 1 0
odc-by-1         | open data commons attribution                               | odc by 1 0
pddl-1           | (?:public domain dedication and|pddl)                       | pddl 1 0
sspl-1           | server side public(?: version)?(?: v)? ?(?:1(?: 0)?)?       | sspl 1 0
busl-1.1         | business source(?: version)?(?: 1 1)?                       | busl 1 1
elastic-2        | elastic(?: version)?(?: 2 0)?                               | elastic 2 0
polyform         | polyform (?:noncommercial|shield|strict|small business)     | polyform (?:noncommercial|small business) 1 0 0
commons-clause   | commons clause                                              | commons clause
openrail         | (?:creativeml |bigscience )?open ?rail(?: m| \\+\\+ m)?     | openrail
llama            | llama(?: 2| 3| 3 1)? community                              | llama2
cc-by-nc-sa      | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1234] [05])?(?: international)? | cc by nc sa [1234] [05]
cc-by-nc-nd      | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1234] [05])?(?: international)? | cc by nc nd [1234] [05]
cc-by-nc         | (?:cc by nc|creative commons attribution non ?commercial)(?: [1234] [05])?(?: international)? | cc by nc [1234] [05]
cc-by-sa         | (?:cc by sa|creative commons attribution share ?alike)(?: [1234] [05])?(?: international)? | cc by sa [1234] [05]
cc-by-nd         | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1234] [05])?(?: international)? | cc by nd [1234] [05]
cc-by            | (?:cc by|creative commons attribution)(?: [1234] [05])?(?: international)? | cc by [1234] [05]
cc0              | (?:cc0|creative commons zero)(?: 1 0)?(?: universal)?       | cc0 1 0
"""

#: Label, a word that must occur, and the passage.
CLAUSES = """
mit         | granted     | permission is hereby granted free of charge to any person obtaining a copy
isc         | fee         | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd         | binary      | redistribution and use in source and binary forms with or without modification are permitted
gpl         | gnu         | redistribute it and or modify it under the terms of the gnu general public license
lgpl        | gnu         | redistribute it and or modify it under the terms of the gnu lesser general public license
agpl        | affero      | redistribute it and or modify it under the terms of the gnu affero general public license
apache-2    | apache      | (?:http|https) www apache org licenses license 2 0
gpl         | gnu         | (?:http|https) www gnu org licenses gpl(?: [123] 0)?(?: html| txt)?
lgpl        | gnu         | (?:http|https) www gnu org licenses lgpl(?: [23] [01])?(?: html| txt)?
mit         | opensource  | (?:http|https) opensource org licen[sc]es? mit
bsd-3       | opensource  | (?:http|https) opensource org licen[sc]es? bsd 3 clause
mpl-2       | mozilla     | (?:http|https)(?: www)? mozilla org mpl 2 0
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1234] [05]
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1234] [05]
cc-by-nc    | creativecommons | creativecommons org licenses by nc [1234] [05]
cc-by-sa    | creativecommons | creativecommons org licenses by sa [1234] [05]
cc-by-nd    | creativecommons | creativecommons org licenses by nd [1234] [05]
cc-by       | creativecommons | creativecommons org licenses by [1234] [05]
cc0         | creativecommons | creativecommons org publicdomain zero 1 0
zlib        | misrepresented | the origin of this software must not be misrepresented
boost-1     | machine     | to use reproduce display distribute execute and transmit the software
unlicense   | encumbered  | this is free and unencumbered software released into the public domain
public-domain | domain    | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
wtfpl       | want        | you just do what the \\S+ you want to
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | derechos | todos los derechos reservados
all-rights-reserved | droits | tous droits réservés
all-rights-reserved | rechte | alle rechte vorbehalten
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
no-redistribution | permission | (?:not|never) be (?:reproduced|copied|redistributed) without (?:the )?(?:prior |express |written )*permission
"""

GRANTS = frozenset(
    "licensed licenced released distributed published provided available free offered covered "
    "governed lizenziert publié veröffentlicht publicado licenciado".split())
GRANT = (rf"(?:(?:{'|'.join(sorted(GRANTS))}) (?:under|by|unter|sous|bajo)"
         r"|subject to (?:the )?(?:terms|conditions|provisions)) "
         r"(?:(?:the|a|an|der|la|le|terms|conditions|of|and) )*")
LICENSE_WORDS = frozenset("license licence licensed licenced licenses licences".split())
#: The word and perhaps the licence's initials, as in "license (CDDL) version 1.0".
LICENSE = " licen[sc]e(?: [a-z]{2,4}l)?"
FULL, TAG, NOTICE, NAME = range(4)
#: How sure a detection is, by its rule's priority.
STRENGTH = (1.0, 1.0, 0.9, 0.6)


@dataclass(frozen=True)
class Rule:
    """A signature: it is tried only on texts with one word of each set in ``needs``."""

    label: str
    priority: int
    needs: tuple[frozenset[str], ...]
    pattern: re.Pattern[bytes]
    base: bool = False


def _compiled(words: str) -> re.Pattern[bytes]:
    return re.compile(f" (?:{words})(?= )".encode())


def needed(pattern: str) -> tuple[frozenset[str], ...]:
    """Sets of words of which each match of ``pattern`` has one: its words outside of
    brackets, and for brackets that are not optional one word of each alternative."""
    while (shorter := re.sub(r"\(\?:[^()]*\)[?*]", " ", pattern)) != pattern:
        pattern = shorter

    def sure(words: str) -> list[str]:
        words = re.sub(r"[^ |()]* \?[^ |()]*", " ", words)  # "non ?commercial" may be one word
        return [w for w in words.split() if w.isalnum() and len(w) > 1]

    out = [frozenset([w]) for w in sure(re.sub(r"\(\?:[^()]*\)", " ", pattern))]
    for group in re.findall(r"\(\?:([^()]*)\)", pattern):
        first = [sure(choice)[:1] for choice in group.split("|")]
        if all(first):
            out.append(frozenset(w for choice in first for w in choice))
    return tuple(out)


def rules() -> list[Rule]:
    """All rules, those of fixed phrases first, then by priority and place in the tables."""
    def fields(table: str) -> list[list[str]]:
        return [re.split(r" +\| +", line) for line in table.strip().splitlines()]

    out = [Rule(label, FULL, needed(phrase), _compiled(phrase), True)
           for label, phrase in PHRASES.items()]
    out += [Rule(label, FULL, (frozenset([word]), *needed(passage)), _compiled(passage))
            for label, word, passage in fields(CLAUSES)]
    titles = [[f.strip() for f in row] for row in fields(TITLES)]
    out += [Rule(label, TAG, (frozenset(["spdx"]), *needed(short)),
                 _compiled(f"spdx licen[sc]e identifier {short}")) for label, _, short in titles]
    version = r"(?: licen[sc]e)?(?: (?:version|v) ?[0-9](?: [0-9])?)?"
    out += [Rule(label, NOTICE, (GRANTS | {"subject"}, *needed(title)),
                 _compiled(GRANT + _late_version(title, f"(?:{LICENSE})?") + version))
            for label, title, _ in titles]
    out += [Rule(label, NAME, (LICENSE_WORDS, *needed(title)), _compiled(_name(title)))
            for label, title, _ in titles]
    return out


def _late_version(title: str, license_word: str) -> str:
    """Put ``license_word`` before the version, as in "public license version 3"."""
    return title.replace("(?: version)?", f"{license_word}(?: version)?", 1)


def _name(title: str) -> str:
    """``title`` with the word "license" before its version or after all of it."""
    last = f"{title}(?: unported)?(?: public)? licen[sc]e"
    if "(?: version)?" not in title:
        return last
    return f"{_late_version(title, LICENSE)}(?: licen[sc]e)?|{last}"
