"""Licence notices as authors put them into their texts, by SPDX identifier.

Words in ``[[ ]]`` tell a notice from those of related licences and have to be
there; elsewhere a text may differ a little.  ``BSD`` stands for a licence of
that family whose clauses are not given.
"""

from __future__ import annotations


def _gnu(licence: str, version: str) -> list[str]:
    return [f"Licensed under the [[GNU {licence}]] Public License, [[version {version}]].",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU {licence}]] Public "
            f"License as published by the Free Software Foundation, either [[version {version} of]] the License, or (at your option) any "
            "later version."]


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_NO_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse or promote products]] "
                   "derived from this software without specific prior written permission.")


def _bsd(*clauses: str, end: str = "") -> list[str]:
    """The conditions with and without numbers."""
    clauses = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
               "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
               f"disclaimer in the documentation and/or other materials provided with the {'distribution.' if clauses else end}", *clauses)
    return [" ".join([_BSD, *clauses]), " ".join([_BSD, *(f"{i}. {clause}" for i, clause in enumerate(clauses, 1))])]


_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to [[deal in]] the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")

NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the [[Apache License]], Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at",
    ],
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "LGPL-2.0": _gnu("Library General", "2"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "MIT": ["Released under the MIT License.", _MIT],
    "MIT-0": [f"{_MIT}, and to permit persons to whom the Software is furnished to do [[so. The software is]] provided"],
    "BSD": [_BSD],
    "BSD-2-Clause": _bsd(end="[[distribution. This software is]] provided"),
    "BSD-3-Clause": _bsd(_NO_ENDORSEMENT),
    "BSD-4-Clause": _bsd("[[All advertising materials]] mentioning features or use of this software must display the following acknowledgement: "
                         "This product includes software developed by the copyright holder.", _NO_ENDORSEMENT),
    "CC-BY-4.0": ["Licensed under a Creative Commons [[Attribution 4.0]] International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}

NOTICES |= {
    "NCSA": [_MIT.replace("[[deal in]]", "[[deal with]]")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "[[granted, provided that]] the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        '[[granted. The software]] is provided "as is" and the author disclaims all warranties',
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the [[Mozilla Public License]] [[Version 1.1]] (the \"License\"); you may not use this "
        "file except in compliance with the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [[Mozilla Public License]], [[v. 2.0]]."],
    "CDDL-1.0": [
        "The contents of this file are subject to the terms of the [[Common Development and Distribution]] License (the \"License\"). You may "
        "not use this file except in compliance with the License.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "[[waived all copyright]] and related or neighboring rights to",
        "[[dedicated all copyright]] and related and neighboring rights to this software to the public domain",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
    ],
    "PostgreSQL": [
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a "
        "[[written agreement]] is hereby granted, provided that the above copyright notice and this paragraph and the following two "
        "paragraphs appear in all copies.",
    ],
}


def _versions(name: str, version: str) -> list[str]:
    """Ways to write a name with its version; a version that ends in .0 may go without that."""
    return [f"{name} {before}{v}" for v in dict.fromkeys((version, version.removesuffix(".0"))) for before in ("", "v", "v ", "version ")]


def _gnu_names(short: str, licence: str, version: str) -> list[str]:
    names = [f"GNU {licence} Public License", f"{licence} Public License", f"GNU {short}", short]
    number = version.removesuffix(".0")
    return [x for name in names for x in (*_versions(name, version), f"version {number} of the {name}")]


#: What licences are called, by SPDX identifier; a text names its licence by "under the ..." and the like.
NAMES = {
    "Apache-2.0": [*_versions("Apache License", "2.0"), *_versions("Apache", "2.0"), *_versions("Apache Software License", "2.0")],
    "GPL-1.0": _gnu_names("GPL", "General", "1.0"),
    "GPL-2.0": _gnu_names("GPL", "General", "2.0"),
    "GPL-3.0": _gnu_names("GPL", "General", "3.0"),
    "LGPL-2.0": _gnu_names("LGPL", "Library General", "2.0"),
    "LGPL-2.1": _gnu_names("LGPL", "Lesser General", "2.1"),
    "LGPL-3.0": _gnu_names("LGPL", "Lesser General", "3.0"),
    "AGPL-3.0": _gnu_names("AGPL", "Affero General", "3.0"),
    "GFDL-1.2": _versions("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": _versions("GNU Free Documentation License", "1.3"),
    "MIT": ["MIT License", "MIT/Expat License", "Expat License"],
    "MIT-0": ["MIT-0 License", "MIT No Attribution License"],
    "BSD": ["BSD License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "four-clause BSD", "Original BSD License"],
    "ISC": ["ISC License"],
    "NCSA": ["University of Illinois/NCSA Open Source License", "NCSA License"],
    "MPL-1.1": [*_versions("Mozilla Public License", "1.1"), *_versions("MPL", "1.1")],
    "MPL-2.0": [*_versions("Mozilla Public License", "2.0"), *_versions("MPL", "2.0")],
    "EPL-1.0": [*_versions("Eclipse Public License", "1.0"), *_versions("EPL", "1.0")],
    "EPL-2.0": [*_versions("Eclipse Public License", "2.0"), *_versions("EPL", "2.0")],
    "EUPL-1.2": [*_versions("European Union Public Licence", "1.2"), *_versions("EUPL", "1.2")],
    "CDDL-1.0": [*_versions("Common Development and Distribution License", "1.0"), *_versions("CDDL", "1.0")],
    "Artistic-2.0": _versions("Artistic License", "2.0"),
    "BSL-1.0": _versions("Boost Software License", "1.0"),
    "OFL-1.1": [*_versions("SIL Open Font License", "1.1"), *_versions("Open Font License", "1.1")],
    "ODbL-1.0": ["Open Database License", "ODbL"],
    "MS-PL": ["Microsoft Public License", "MS-PL"],
    "PostgreSQL": ["PostgreSQL License"],
    "Python-2.0": ["Python Software Foundation License", "PSF License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License", "WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
}

#: Addresses of licences, which name them wherever they stand.
LINKS: dict[str, list[str]] = {}

for _kind, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", f"Creative Commons {_kind} {_version}", f"Creative Commons {_long} {_version}",
                                           f"Creative Commons {_long.replace('NoDerivatives', 'NoDerivs')} {_version}"]
        LINKS[f"CC-{_kind}-{_version}"] = [f"creativecommons.org/licenses/{_kind}/{_version}"]


def named() -> dict[str, list[str]]:
    """Short notices made of names, addresses and SPDX identifiers; all of their words have to be there."""
    found = {name: [f"{before} {x}" for x in names for before in ("under", "under the", "under a", "terms of the", "terms of")] for name, names in NAMES.items()}
    for name in {**NOTICES, **NAMES}:
        if name not in ("BSD", "all-rights-reserved"):
            found.setdefault(name, []).extend([f"SPDX-License-Identifier: {name}", *LINKS.get(name, ())])
    return {name: [f"[[{text}]]" for text in dict.fromkeys(texts)] for name, texts in found.items()}
