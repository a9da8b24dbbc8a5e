"""Signatures of licences in running text.

Signatures match normalised text: lower-case words with one space between them, so that
"Apache License, Version 2.0" reads ``apache license version 2 0``. Each line of the table
names a label, the word that a text must hold for its signatures to be tried, and the
signatures, from the most to the least specific, divided by semicolons. Place in the line
gives the rank: 1 whole notices, 2 names with a version, 3 mere mentions; ``-`` leaves a
rank out.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    rank: int
    pattern: str


SIGNATURES = r"""
apache-2.0   | apache     | licensed under the apache license version 2 0( the license)? ; apache (software )?license (version |v )?2( 0)? ; apache 2( 0)? licensed?
apache-1.1   | apache     | licensed under the apache (software )?license version 1 1 ; apache (software )?license (version |v )?1 1 ; -
apache-1.0   | apache     | licensed under the apache (software )?license version 1 0 ; apache (software )?license (version |v )?1 0 ; -
mit          | mit        | (released|licensed|distributed|available) under the (terms of the )?mit license ; the mit license( mit)? ; mit licensed?
mit          | hereby     | permission is hereby granted free of charge to any person obtaining a copy of this software ; - ; -
mit          | sublicense | - ; use copy modify merge publish distribute sublicense and or sell copies ; -
mit-0        | attribution| - ; mit no attribution( license)? ; -
x11          | x11        | (released|licensed|distributed) under the x11 license ; x11 license ; -
bsd          | bsd        | (released|licensed|distributed) under (the|a) bsd( style)? license ; bsd( style)? license ; bsd licensed
bsd-3-clause | endorse    | neither the name of [^.]{1,80} may be used to endorse or promote products derived from this software ; - ; -
bsd-3-clause | redistributions | - ; redistributions in binary form must reproduce the above copyright notice ; -
bsd-3-clause | clause     | (released|licensed|distributed) under the (3|three) clause bsd license ; (bsd (3|three) clause|(3|three) clause bsd|new bsd|modified bsd|revised bsd) license ; -
bsd-2-clause | clause     | (released|licensed|distributed) under the (2|two) clause bsd license ; (bsd (2|two) clause|(2|two) clause bsd|simplified bsd|freebsd) license ; -
bsd-4-clause | advertising| all advertising materials mentioning features or use of this software ; - ; -
bsd-4-clause | original   | - ; original bsd license ; -
bsd-0-clause | clause     | - ; (bsd (0|zero) clause|(0|zero) clause bsd) license ; -
isc          | isc        | (released|licensed|distributed) under the isc license ; isc license ; isc licensed
isc          | permission | permission to use copy modify and or distribute this software for any purpose with or without fee ; - ; -
lgpl         | lesser     | under the terms of the gnu lesser general public license ; gnu lesser general public license ; lesser general public license
lgpl-2.0     | library    | under the terms of the gnu library general public license ; gnu library general public license ; library general public license
lgpl         | lgpl       | (released|licensed|distributed) under the (gnu )?lgpl ; (gnu )?lgpl license ; lgpl
agpl         | affero     | under the terms of the gnu affero general public license ; gnu affero general public license ; affero general public license
agpl         | agpl       | (released|licensed|distributed) under the (gnu )?agpl ; (gnu )?agpl license ; agpl
gpl          | gnu        | redistribute it and or modify it under the terms of the gnu general public license ; gnu general public license ; gnu public license
gpl          | gpl        | (released|licensed|distributed) under the (gnu )?gpl ; (gnu )?gpl license ; gpl
gfdl         | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license ; gnu free documentation license ; free documentation license
mpl-2.0      | mozilla    | this source code form is subject to the terms of the mozilla public license v 2 0 ; mozilla public license (version |v )?2( 0)? ; -
mpl-1.1      | mozilla    | the contents of this file are subject to the mozilla public license version 1 1 ; mozilla public license (version |v )?1 1 ; -
mpl          | mozilla    | - ; - ; mozilla public license
epl-2.0      | eclipse    | made available under the terms of the eclipse public license (version |v )?2( 0)? ; eclipse public license (version |v )?2( 0)? ; -
epl-1.0      | eclipse    | made available under the terms of the eclipse public license (version |v )?1( 0)? ; eclipse public license (version |v )?1( 0)? ; -
epl          | eclipse    | - ; eclipse distribution license ; eclipse public license
cddl         | development| subject to the terms of the common development and distribution license ; common development and distribution license ( version)?1 [01] ; common development and distribution license
cpl          | common     | made available under the terms of the common public license ; common public license (version |v )?1 0 ; common public license
eupl         | eupl       | licensed under the eupl ; - ; eupl
eupl         | european   | - ; european union public licen[cs]e ; -
cecill       | cecill     | governed by the cecill [abc]? ?license under french law ; cecill [abc] license ; cecill license
artistic-2.0 | artistic   | under the terms of the artistic license (version |v )?2( 0)? ; artistic license (version |v )?2( 0)? ; -
artistic     | artistic   | under the terms of the artistic license ; the artistic license ; artistic license
perl         | perl       | under the same terms as perl itself ; same license as perl ; -
python       | python     | under the terms of the python software foundation license ; python software foundation license ; -
php          | php        | this source file is subject to version 3 0?1? ?of the php license ; php license (version |v )?3( 01?)? ; php license
ruby         | ruby       | under the terms of the ruby license ; - ; ruby license
zlib         | zlib       | (released|licensed|distributed) under the zlib( libpng)? license ; zlib libpng license ; zlib license
zlib         | misrepresented | the origin of this software must not be misrepresented ; - ; -
bsl-1.0      | boost      | distributed under the boost software license version 1 0 ; boost software license (version |v )?1 0 ; boost software license
unlicense    | unencumbered | this is free and unencumbered software released into the public domain ; - ; -
unlicense    | unlicense  | (released|licensed) under the unlicense ; the unlicense license ; unlicense
wtfpl        | want       | do what the f[a-z]{3} you want to public license ; - ; -
wtfpl        | wtfpl      | (released|licensed) under the wtfpl ; wtfpl license ; wtfpl
openssl      | openssl    | this product includes software developed by the openssl project ; openssl license ; -
openldap     | openldap   | - ; openldap public license (version |v )?2 [0-9] ; openldap public license
postgresql   | postgresql | (released|licensed|distributed) under the postgresql licen[cs]e ; - ; postgresql licen[cs]e
ncsa         | ncsa       | (released|licensed|distributed) under the university of illinois ncsa open source license ; ncsa open source license ; ncsa license
afl          | academic   | licensed under the academic free license (version|v) [123] [0-9] ; academic free license (version |v )?[123] [0-9] ; academic free license
osl          | open       | licensed under the open software license (version|v) [123] [0-9] ; open software license (version |v )?[123] [0-9] ; open software license
ofl          | sil        | this font software is licensed under the sil open font license ; sil open font license (version |v )?1 1 ; sil open font license
odbl         | database   | made available under the open database license ; open database license odbl ; open database license
odc-by       | commons    | open data commons attribution license ; - ; -
pddl         | dedication | open data commons public domain dedication and licen[cs]e ; - ; -
ms-pl        | microsoft  | licensed under the microsoft public license ; microsoft public license ms pl ; microsoft public license
ms-rl        | microsoft  | licensed under the microsoft reciprocal license ; microsoft reciprocal license ms rl ; microsoft reciprocal license
sspl         | server     | under the terms of the server side public license ; server side public license (version |v )?1 ; server side public license
busl         | business   | licensed under the business source license ; business source license (version |v )?1 1 ; business source license
elastic      | elastic    | licensed under the elastic license 2 0 ; elastic license (version |v )?2( 0)? ; elastic license
commons-clause | licensor | the software is provided to you by the licensor under the license as defined below subject to the following condition ; - ; -
commons-clause | clause   | - ; commons clause license condition ; -
cc0          | cc0        | (released|dedicated|licensed) under (the )?cc0 ; cc0 1 0( universal)? ; cc0
cc0          | waived     | has waived all copyright and related or neighboring rights ; - ; -
creative-commons | creative | licensed under a creative commons license ; - ; creative commons license
public-domain | domain    | (released|placed|dedicated) (in|into|to) the public domain ; public domain dedication ; public domain
open-government | government | licensed under the open government licen[cs]e v(ersion)? ?[123]( 0)? ; open government licen[cs]e v(ersion)? ?[123]( 0)? ; open government licen[cs]e
upl          | universal  | licensed under the universal permissive license ; universal permissive license (version |v )?1 0 ; universal permissive license
vim          | vim        | - ; - ; vim license
curl         | curl       | - ; - ; curl license
ijg          | jpeg       | this software is based in part on the work of the independent jpeg group copyright ; independent jpeg group license ; -
w3c          | w3c        | distributed under the w3c software license ; w3c software (notice and )?license ; w3c license
ipl          | ibm        | under the terms of the ibm public license ; ibm public license (version |v )?1 0 ; ibm public license
spl          | sun        | subject to the sun public license ; sun public license (version |v )?1 0 ; sun public license
apsl         | apple      | subject to the apple public source license ; apple public source license (version |v )?[12] [0-9] ; apple public source license
proprietary  | reserved   | copyright [^.]{1,80} all rights reserved ; all rights reserved copyright ; -
proprietary  | confidential | this software is the confidential and proprietary information of [^.]{1,60} license ; proprietary and confidential license ; -
""".strip().splitlines()

#: Families whose versions are told apart: label, keyword, name, versions.
VERSIONED = (
    ("gpl", "gnu", "gnu general public license", ("1.0", "2.0", "3.0")),
    ("lgpl", "lesser", "gnu lesser general public license", ("2.1", "3.0")),
    ("agpl", "affero", "gnu affero general public license", ("1.0", "3.0")),
    ("gfdl", "documentation", "gnu free documentation license", ("1.1", "1.2", "1.3")),
)
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(ative)?s?",
    "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s?",
}

#: Every text that any rule or phrase matches also matches this, before normalisation.
GATE = r"(?i)licen[cs]e|copyright|gpl|wtfpl|eupl|cc0|public[^0-9a-z]+domain|perl[^0-9a-z]+itself|cc[^0-9a-z]+by|creative[^0-9a-z]+commons|endorse|permission|redistributions|sublicense|advertising|misrepresented|openssl"


def rules() -> list[Rule]:
    """All signatures, in the order in which equally good ones win."""
    found = []
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            number = version.replace(".0", "( 0)?").replace(".", " ")
            found.append(Rule(f"{label}-{version}", keyword, 1, f"{name} (as published by the free software foundation )?(either )?(version |v )?{number}"))
            found.append(Rule(f"{label}-{version}-or-later", keyword, 1, f"{name} as published by the free software foundation either version {number}( of the license)? or at your option any later version"))
    for code, name in CREATIVE_COMMONS.items():
        short = code.replace("-", " ")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            found.append(Rule(f"cc-{code}-{version}", "cc", 1, f"cc {short} {number}"))
            found.append(Rule(f"cc-{code}-{version}", "creative", 1, f"creative commons {name} (license )?{number}( international| unported| generic)?( license| licence)"))
        found.append(Rule(f"cc-{code}", "cc", 2, f"cc {short}"))
        found.append(Rule(f"cc-{code}", "creative", 2, f"creative commons {name} licen[cs]e"))
    for line in SIGNATURES:
        label, keyword, patterns = (x.strip() for x in line.split("|", 2))
        for rank, pattern in enumerate(patterns.split(" ; "), 1):
            if pattern.strip() != "-":
                found.append(Rule(label, keyword, rank, pattern.strip()))
    return found
