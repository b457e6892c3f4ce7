"""Tests for licence detection across formatting variants. All copyright holders are fictitious."""

import hashlib
import random
import re
import textwrap
from pathlib import Path

import pytest

from gatelag.llm import licences
from gatelag.llm.known_licences import FULL_TEXTS, iter_known_texts
from tests.comparing import rows
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
BULLETED_BSD = (
    BSD.replace("1. ", "* ")
    .replace("2. ", "* ")
    .replace("3. ", "(c) ")
    .replace("HOLDER OR", "OWNER OR")
)
BRITISH_MIT = MIT.replace("sublicense", "sub-licence").replace('"', "“")
LONG_TEXT = generate_text(30_000, 0)
LICENCE_CASES = [
    (MIT, ["MIT"], True),
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Nobody & Sons\r\n\r\n{MIT.upper()}",
        ["MIT"],
        True,
    ),
    (textwrap.indent(textwrap.fill(BRITISH_MIT, 30), " * "), ["MIT"], True),
    (f"# © Nobody\n# All rights reserved.\n\n{BULLETED_BSD}", ["BSD-3-Clause"], True),
    (MIT.replace("free of charge", "for a fee"), [], False),
    (MIT + "\nCopyright holders may revoke this.", [], False),
    (
        f"{LONG_TEXT}\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0",
        ["CC-BY-NC-4.0", "MIT"],
        False,
    ),
    (
        "Intro\n\nLicenced under the\nGNU General Public Licence, version 3.\n\nEnd",
        ["GPL-3.0-only"],
        False,
    ),
    ("// SPDX-License-Identifier: Apache-2.0\nint main() {}", ["Apache-2.0"], False),
    ("Some words.\nAll rights reserved.", ["LicenseRef-All-Rights-Reserved"], False),
    ("This is not released under the MIT License.", [], False),
    (None, [], False),
    ("", [], False),
    ("... \n\n", [], False),
    (
        "Copyright (c) 2031 Nobody Inc. Licensed under the MIT License.\nSome words.",
        ["MIT"],
        False,
    ),
    (
        re.sub("(?i)the copyright holders?", "Nobody,\n * Inc.", BSD),
        ["BSD-3-Clause"],
        True,
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = with_conflicting_columns(
        documents(spark, [text for text, _, _ in LICENCE_CASES])
    )
    results = licences.scan_licences(
        docs.union(docs), licences.built_in_catalogue(spark)
    ).collect()
    assert len(results) == len(LICENCE_CASES)
    return {row.doc_id: row for row in results}


@pytest.mark.parametrize("number", range(len(LICENCE_CASES)))
def test_detects_declared_licences(scanned, number):
    assert (scanned[number].licences, scanned[number].is_licence_text) == LICENCE_CASES[
        number
    ][1:]


def test_digest_is_sha256_of_lowercase_alphanumerics(scanned):
    assert (
        scanned[10].digest
        == hashlib.sha256(b"thisisnotreleasedunderthemitlicense").hexdigest()
    )
    assert {scanned[doc_id].digest for doc_id in (11, 12, 13)} == {
        hashlib.sha256().hexdigest()
    }


def test_each_built_in_text_matches_only_its_own_licence(spark):
    catalogue = licences.built_in_catalogue(spark)
    scanned_df = licences.scan_licences(
        catalogue.withColumnRenamed("licence", "doc_id").dropna(subset="text"),
        catalogue,
    )
    assert all(
        row.licences == [name] for name, row in collect_by_doc_id(scanned_df).items()
    )


def test_reads_catalogue_from_licence_directory(spark, tmp_path):
    for name, text in {
        "Made-Up-1.0.txt": "Do as you\nplease.",
        "Alias": "do as you please",
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    catalogue = licences.read_catalogue(spark, str(tmp_path))
    docs = documents(spark, ["Do as you please!", ""])
    assert rows(licences.scan_licences(docs, catalogue).select("licences")) == [
        (["Alias", "Made-Up-1.0"],),
        ([],),
    ]
    assert rows(
        licences.scan_licences(docs, catalogue.limit(0)).select("licences")
    ) == [([],), ([],)]
    assert licences.scan_licences(docs.limit(0), catalogue).isEmpty()


def test_detects_system_licence_files_with_and_without_appendix(spark):
    licence_dir = Path("/usr/share/common-licenses")
    if not licence_dir.is_dir():
        pytest.skip("this system keeps no licence files")
    spdx_ids = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "MPL-2.0": "MPL-2.0",
    }
    spdx_ids |= {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
    }
    texts = [(licence_dir / filename).read_text() for filename in spdx_ids]
    texts += [
        textwrap.indent(
            "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]), "# "
        )
        for text in texts
    ]
    actual = sorted(
        licences.scan_licences(
            documents(spark, texts), licences.built_in_catalogue(spark)
        ).collect()
    )
    assert [(row.licences, row.is_licence_text) for row in actual] == [
        ([spdx_id], True) for spdx_id in spdx_ids.values()
    ] * 2


def test_matches_brute_force_on_randomly_formatted_texts(spark):
    def normalise(text: str) -> str:
        # Once spaces are removed, "a GPL" would collide with "AGPL".
        return "".join(filter(str.isalnum, text.lower().replace("agpl", "affero")))

    rng = random.Random(0)
    unnumbered_texts = [
        (name, text) for name, text in iter_known_texts() if "\n1. " not in text
    ]
    name_by_key = {normalise(text): name for name, text in unnumbered_texts}

    def random_part() -> str:
        text = rng.choice(
            [
                rng.choice(unnumbered_texts)[1],
                rng.choice(unnumbered_texts[:12])[1],
                generate_text(6, 1),
            ]
        )
        return textwrap.indent(
            rng.choice([text, text.upper()]), rng.choice(["", "// ", "\t* "])
        )

    texts = [
        rng.choice(["\n", "\n\n", " "]).join(random_part() for _ in range(n % 3 + 1))
        for n in range(300)
    ]
    actual = collect_by_doc_id(
        licences.scan_licences(
            documents(spark, texts), licences.built_in_catalogue(spark)
        )
    )
    for doc_id, text in enumerate(texts):
        parts = (
            [text]
            if normalise(text) in name_by_key
            else [*text.split("\n\n"), *text.split("\n")]
        )
        expected = sorted(
            {name_by_key[key] for key in map(normalise, parts) if key in name_by_key}
        )
        assert (actual[doc_id].licences, actual[doc_id].is_licence_text) == (
            expected,
            normalise(text) in name_by_key,
        )
