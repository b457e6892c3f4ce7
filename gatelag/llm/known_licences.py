"""Well-known licence texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Full texts of the short licences, as officially published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": f"{_ISC_GRANT}{_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_THIRD_CONDITION}\n\n{_BSD_DISCLAIMER}",
}

# Digests of the canonicalised long licence texts. Where a licence has a second digest, it excludes the appendix and
# ends at "END OF TERMS AND CONDITIONS". GNU texts map to "-only" because the text alone grants no later version.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    (
        "Artistic-1.0-Perl",
        "b957a9eaec1e1099a1bd5608d0feda9339117271a9fc102abbc97540c1e790e7",
    ),
    ("CC0-1.0", "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"),
    (
        "GFDL-1.2-only",
        "497318a7e33174a8a27b368536c7fd1c447ae0f9f99f9dfab4a9ebd337d76d8e",
    ),
    (
        "GFDL-1.3-only",
        "23e329ed7f8ea863dc601957c828ce25db63783a6698d6a557bdee885fb77745",
    ),
    (
        "GPL-1.0-only",
        "9461693dd7fc5c1c15cf9244502750cd046a5aef3eae1989751830bf381abe04",
    ),
    (
        "GPL-1.0-only",
        "70afe20ecfc6b57f7c74ba084afc317b0520a992dddcfbe4d1c52ff500627724",
    ),
    (
        "GPL-2.0-only",
        "31768c1152b047155834cc1a0f0c4d145f6cc9b40424876239d28a5496b90d17",
    ),
    (
        "GPL-2.0-only",
        "a3f589f87e5e66c937e0ccc33fefa2e8f07b0e3beb3eee118dd2680851630342",
    ),
    (
        "GPL-3.0-only",
        "dee888173bb239acd58a90101ff8bf9131302652e88ca1f2218166df10efa22a",
    ),
    (
        "GPL-3.0-only",
        "3eee8e3cdf8e14ddf4eed100cc69bcf3adf85dd866a158e32d3bb07da441e4a3",
    ),
    (
        "LGPL-2.0-only",
        "347b1e28c50bb5df496ff18b869bc4bc454fede0f85376078aee6eab5827cf25",
    ),
    (
        "LGPL-2.0-only",
        "5fc27cf29b6c19bfa16d096eb1072c493c53ceb349926f060ec494a92bd04484",
    ),
    (
        "LGPL-2.1-only",
        "021bc7214c93c9da95200fe6aff09c166c0b114883642588754894bb43fd50d6",
    ),
    (
        "LGPL-2.1-only",
        "2c814fc50a59da57a687bd314b285dc10c2a68822f38f88c7bc92c8b61c4fcb2",
    ),
    (
        "LGPL-3.0-only",
        "ba577308abe7da05034be8725727c99439e61772d974631916be1aca9691176f",
    ),
    ("MPL-1.1", "7692f159700e29a4592085849389ac95ea70a75cb74047cbd8281733a934110b"),
    ("MPL-2.0", "66689382d965f80af1044156114ff78f1478fea1aa215c4ea924d9d877068633"),
)

# Standard file headers recommended by the long licences.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# GNU licence names and versions, and the terms that make up each Creative Commons variant.
_GNU_LICENCES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Fragments used to generate one-line notices, such as "This work is licensed under the MIT License".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_ARTICLES = ("", "the", "a")


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    """Yield an ``(identifier, name)`` pair for every known alias of each licence."""
    yield from (
        (name, name)
        for name in (*FULL_TEXTS, "Apache-2.0", "MPL-2.0", "CC0-1.0", "Unlicense")
    )
    yield from (("CC0-1.0", name) for name in ("CC0", "CC0 1.0 Universal"))
    for version_prefix in ("version", "v", ""):
        yield "Apache-2.0", f"Apache License {version_prefix} 2.0"
        yield "MPL-2.0", f"Mozilla Public License {version_prefix} 2.0"
        for short_name, (name, versions) in _GNU_LICENCES.items():
            for alias, version in product(
                (short_name, f"GNU {short_name}", name), versions
            ):
                yield f"{short_name}-{version}-only", f"{alias} {version_prefix} {version}"
                yield f"{short_name}-{version}-only", f"{alias} {version_prefix} {version.removesuffix('.0')}"
    for terms, (version, edition) in product(
        _CREATIVE_COMMONS_VARIANTS, (("3.0", "Unported"), ("4.0", "International"))
    ):
        full_name = f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} {version}"
        for name in (f"CC {terms} {version}", full_name, f"{full_name} {edition}"):
            yield f"CC-{terms}-{version}", name


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield an ``(identifier, text)`` pair for every known licence text, file header and one-line notice."""
    for identifier, text in FULL_TEXTS.items():
        titles = (
            "",
            f"{identifier} License",
            f"The {identifier} License",
            f"The {identifier} License ({identifier})",
        )
        yield from ((identifier, f"{title}\n\n{text}") for title in titles)
    yield from {"Apache-2.0": _APACHE_HEADER, "MPL-2.0": _MOZILLA_HEADER}.items()
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for short_name, (name, versions) in _GNU_LICENCES.items():
        for work, version in product(("program", "library"), versions):
            identifier = f"{short_name}-{version}-or-later"
            yield identifier, _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield identifier, f"SPDX-License-Identifier: {identifier}"
    for identifier, name in _iter_licence_names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        yield identifier, f"License: {name}"
        for subject, verb, article, noun in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, ("", "License")
        ):
            yield identifier, f"{subject} {verb} under {article} {name} {noun}"
