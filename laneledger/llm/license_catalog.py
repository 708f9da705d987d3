"""Common license texts and notices, keyed by SPDX identifier.

Long licenses are represented only by their standard notices. To match their full texts as well,
pass `scan_licenses` a catalog read from the license files.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Standard text of the short licenses and common file headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Each entry is (identifier, optional titles, text parts).
_TEXTS = (
    (
        "MIT",
        ("MIT License", "The MIT License", "The MIT License (MIT)"),
        (_MIT_GRANT, _MIT_CONDITION, _MIT_DISCLAIMER),
    ),
    ("MIT-0", ("MIT No Attribution",), (_MIT_GRANT, _MIT_DISCLAIMER)),
    ("BSD-2-Clause", ("BSD 2-Clause License",), (_BSD_CONDITIONS, _BSD_DISCLAIMER)),
    (
        "BSD-3-Clause",
        ("BSD 3-Clause License",),
        (_BSD_CONDITIONS, _BSD_ENDORSEMENT, _BSD_DISCLAIMER),
    ),
    (
        "ISC",
        ("ISC License", "The ISC License"),
        (_ISC_GRANT, _ISC_CONDITION, _ISC_DISCLAIMER),
    ),
    ("0BSD", ("BSD Zero Clause License",), (_ISC_GRANT, _ISC_DISCLAIMER)),
    ("Apache-2.0", (), (_APACHE_HEADER,)),
    ("Apache-2.0", (), (_APACHE_HEADER, _APACHE_TERMS)),
    ("MPL-2.0", (), (_MOZILLA_HEADER,)),
    (
        "Unlicense",
        (),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    ("LicenseRef-All-Rights-Reserved", (), ("All rights reserved.",)),
)

# One-sentence notices follow the template "<subject> <verb> under <license name>".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": (
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def known_licenses() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) for every built-in license text and notice."""
    for identifier, titles, parts in _TEXTS:
        for title in ("", *titles):
            yield identifier, "\n".join([title, *parts])
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version, work in product(versions, ("program", "library")):
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header
    for identifier, names in _iter_license_names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for subject, verb, name in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, names):
            for variant in (
                name,
                f"the {name}",
                f"the {name} license",
                f"a {name} license",
            ):
                yield identifier, f"{subject} {verb} under {variant}"


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _NAMES.items()
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = (
                f"{family} {version}",
                f"{family}v{short_version}",
                f"{name} v{version}",
            )
            names += (f"{name}, version {short_version}",)
            yield f"{family}-{version}-only", names
            yield f"{family}-{version}-or-later", tuple(
                f"{alias} or later" for alias in names
            )
    for kind, (version, jurisdiction) in product(_CC_KINDS, _CC_VERSIONS.items()):
        terms = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        name = f"Creative Commons {terms} {version}"
        yield f"CC-{kind}-{version}", (
            f"CC {kind} {version}",
            name,
            f"{name} {jurisdiction}",
        )
