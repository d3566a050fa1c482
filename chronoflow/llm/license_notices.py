"""License notices as they stand in documents: (license, text).

Licenses have their SPDX identifiers; ``LicenseRef-`` names stand for notices that SPDX has no identifier for.
Licenses with nearly the same words each have the passage that tells them apart.
"""

from __future__ import annotations

import re

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

#: How licenses are called in running text.
NAMED = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0 license", "AGPLv3 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "LicenseRef-Apache": ["Apache License"],
    "LicenseRef-BSD": ["BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0", "Common Development and Distribution License"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL, Version 1.2"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GPL-2.0 license", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GPL-3.0 license", "GPLv3 license"],
    "GFDL-1.1-or-later": ["GNU Free Documentation License"],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPL-2.1 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "GNU LGPL v3", "LGPL-3.0 license"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0 license"],
    "ODbL-1.0": ["Open Database License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License"],
}
PHRASES = ("Licensed under the {}", "Released under the {}", "Distributed under the {}", "Available under the {}", "under the terms of the {}")

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
           "in the documentation and/or other materials provided with the distribution.")
_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                "This product includes software developed by")
_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
          "from this software without specific prior written permission.")
_PROVIDED = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction")
_MIT_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
               "of the Software, and to permit persons to whom the Software is furnished to do so")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

PASSAGES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Artistic-2.0", "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation."),
    ("LicenseRef-BSD", _BSD),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", _NAMES),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("CDDL-1.0", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0"),
    ("LicenseRef-Creative-Commons", "licensed under a Creative Commons License"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
                "accompanies this distribution"),
    ("EPL-1.0", "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\")"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                "available at"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE "
                "(\"AGREEMENT\")"),
    ("ISC", _ISC),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("MIT", _MIT),
    ("MIT", f"{_MIT}{_MIT_RIGHTS}, subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."),
    ("MIT-0", f"{_MIT}{_MIT_RIGHTS}. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("PSF-2.0", "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2"),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and "
                   "without a written agreement is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
                  "as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions"),
    ("LicenseRef-Public-Domain", "released into the public domain"),
    ("LicenseRef-Public-Domain", "dedicated to the public domain"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("LicenseRef-All-Rights-Reserved", "Alle Rechte vorbehalten"),
    ("LicenseRef-All-Rights-Reserved", "Tous droits réservés"),
    ("LicenseRef-All-Rights-Reserved", "Todos los derechos reservados"),
]


def _bsd() -> list[tuple[str, str]]:
    """Whole conditions, with and without numbers."""
    clauses = {"BSD-2-Clause": [_SOURCE, _BINARY], "BSD-3-Clause": [_SOURCE, _BINARY, _NAMES],
               "BSD-4-Clause": [_SOURCE, _BINARY, _ADVERTISING, _NAMES]}
    return [(name, " ".join([_BSD, *(f"{k} {c}" if numbered else c for k, c in enumerate(own, 1)), _PROVIDED]))
            for name, own in clauses.items() for numbered in (False, True)]


def _gnu() -> list[tuple[str, str]]:
    """File headers and titles of the GNU licenses."""
    out = []
    for name, work, title, version, date in [
            ("GPL-1.0", "program", "General", "1", "February 1989"), ("GPL-2.0", "program", "General", "2", "June 1991"),
            ("GPL-3.0", "program", "General", "3", "29 June 2007"), ("LGPL-2.0", "library", "Library General", "2", "June 1991"),
            ("LGPL-2.0", "library", "Lesser General", "2", "June 1991"), ("LGPL-2.1", "library", "Lesser General", "2.1", "February 1999"),
            ("LGPL-3.0", "library", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "program", "Affero General", "3", "19 November 2007")]:
        terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
        out += [(name, f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
                       "any later version."),
                (name, f"{terms} as published by the Free Software Foundation, version {version} of the License."),
                (name, f"{terms} version {version} as published by the Free Software Foundation."),
                (name, f"GNU {title} Public License Version {version}, {date}")]
    for version, date in {"1.1": "March 2000", "1.2": "November 2002", "1.3": "3 November 2008"}.items():
        out += [(f"GFDL-{version}", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                                    f"Documentation License, Version {version} or any later version published by the Free Software Foundation"),
                (f"GFDL-{version}", f"GNU Free Documentation License Version {version}, {date}")]
    return out


def _creative_commons() -> list[tuple[str, str]]:
    out = []
    for code, title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
        for version, kind in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            name, full = f"CC-{code}-{version}", title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
            out += [(name, f"Licensed under CC {code} {version}"), (name, f"CC {code} {version}"),
                    (name, f"This work is licensed under a Creative Commons {full} {version} {kind} License"),
                    (name, f"Creative Commons {full} {version}"), (name, f"creativecommons.org/licenses/{code}/{version}")]
        out.append((f"LicenseRef-CC-{code}", f"Creative Commons {title} License"))
    return out


def notices() -> list[tuple[str, str]]:
    """All notices, each row of words once."""
    found = [*PASSAGES, *_bsd(), *_gnu(), *_creative_commons()]
    found += [(name, phrase.format(called)) for name, names in NAMED.items() for called in names for phrase in PHRASES]
    found += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in found if not n.startswith("LicenseRef-")})]
    found += [("MIT OR Apache-2.0", f"SPDX-License-Identifier: {pair}") for pair in ("MIT OR Apache-2.0", "Apache-2.0 OR MIT")]
    once: dict[tuple[str, ...], tuple[str, str]] = {}
    for name, text in found:
        once.setdefault(tuple(WORD.findall(text.lower())), (name, text))
    return list(once.values())
