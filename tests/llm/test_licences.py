"""Tests for licence detection. All copyright holders in this file are fictional."""

import random
from pathlib import Path

import pytest
import regex

from tallyworks.llm import licences
from tallyworks.llm.jobs import document_licences
from tallyworks.llm.licence_rules import (
    ANY_GRANT_PATTERN,
    LEGAL_TERMS,
    RULES,
    SENTENCE_PATTERNS,
    LICENCE_CATEGORIES,
    UNKNOWN_GRANT,
)
from tallyworks.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_runs_in_one_native_stage,
    generate_text,
    read_sample_rows,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows

BSD_2 = """/* Copyright (c) 2019 Ann Other. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor those of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
ONE_LINE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
NOTICES = {
    **ONE_LINE_NOTICES,
    BSD_2: "BSD-2-Clause",
    BSD_2 + NON_ENDORSEMENT_CLAUSE: "BSD-3-Clause",
    f"{MIT_GRANT}\n\n{MIT_NOTICE}": "MIT",
    f"{MIT_NOTICE} {MIT_GRANT}": "",
    f"{MIT_GRANT} But you must pay us first. {MIT_NOTICE}": "",
    GNU_NOTICE_TEMPLATE.format("General Public License", "2"): "GPL-2.0-or-later",
    GNU_NOTICE_TEMPLATE.format(
        "Lesser General Public License", "2.1"
    ): "LGPL-2.1-or-later",
    GNU_NOTICE_TEMPLATE.format(
        "Affero General Public License", "3"
    ): "AGPL-3.0-or-later",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
    "# SPDX-License-Identifier: MIT OR Apache-2.0": "Apache-2.0,MIT",
    "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
    "DISTRIBUTED  UNDER THE GPLv2 LICENCE!!": "GPL-2.0",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.": "CC-BY-NC-ND-4.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "This file is not licensed under the MIT License.": "",
    "It isn't released under the GPL, but released under the ISC license.": "ISC",
    "She studied at MIT and holds a driving license. The Apache lived under the hills.": "",
    "Licensed under the Apache License.": "Apache",
    "Released under the BSD license.": "BSD",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "All rights reserved. Use of this source code is governed by a BSD-style license.": "BSD",
    "SPDX-License-Identifier: BUSL-1.1": "BUSL-1.1",
    "<!-- SPDX-License-Identifier: SSPL-1.0-->": "SSPL-1.0",
    "All rights reserved.\n// SPDX-License-Identifier: MIT": "MIT",
    "This model is distributed under the Acme Community License.": "unknown",
}
SPDX_EXPRESSIONS = {
    "GPL-2.0-only OR MIT": "MIT",
    "MIT AND GPL-2.0+": "GPL-2.0-or-later",
    "GPL-3.0 AND BUSL-1.1 OR Zlib": "Zlib",
    "MPL-2.0 AND (BUSL-1.1 OR (Zlib))": "MPL-2.0",
    "(GPL-2.0 WITH Linux-syscall-note) OR LicenseRef-Acme": "GPL-2.0",
    "MIT AND LicenseRef-Acme": "unknown",
    "AGPL-3.0 AND (MIT OR ISC": "AGPL-3.0",
    "CC0-1.0) or MIT.": "CC0-1.0",
}
# Full licence texts installed on Debian-based systems, keyed by file name.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LICENCES = {
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
}


def reference_tokenize(text: str) -> list[str]:
    tokens = []
    for sentence in regex.split(rf"(?:{licences._SENTENCE_END_PATTERN})\s*", text):
        normalised = sentence.lower()
        if not regex.search(
            "|".join(LEGAL_TERMS).replace(" ", "[^a-z0-9]+"), normalised
        ):
            tokens.append("_")
            continue
        for pattern, replacement in licences._REWRITES:
            normalised = regex.sub(pattern, replacement, normalised)
        matches = {
            name: regex.search(rf"\b(?:{pattern})\b", normalised.strip())
            for name, pattern in SENTENCE_PATTERNS.items()
        }
        names = sorted(
            (name for name in matches if matches[name]),
            key=lambda name: (matches[name].start(), name),
        )
        has_licence_name = any(name.startswith(("Names", "Title")) for name in names)
        if (
            regex.search(rf"\b(?:{ANY_GRANT_PATTERN})\b", normalised)
            and not has_licence_name
        ):
            names.append(UNKNOWN_GRANT)
        tokens += names or ["_"]
    return tokens


def find_match_end(pattern: list[str], tokens: list[str], start: int) -> int | None:
    if not pattern:
        return start
    if pattern[0] == "...":
        next_title_pos = next(
            (pos for pos in range(start, len(tokens)) if ":" in tokens[pos]),
            len(tokens),
        )
        next_positions = range(start, next_title_pos + 1)
    else:
        next_positions = [start + 1] * (
            tokens[start : start + 1] == [pattern[0].removesuffix("?")]
        ) + [start] * pattern[0].endswith("?")
    return next(
        filter(
            None, (find_match_end(pattern[1:], tokens, pos) for pos in next_positions)
        ),
        None,
    )


def reference_scan(text: str) -> tuple[str, list[str]]:
    tokens = reference_tokenize(text)
    matched_rules = []
    for rule in RULES if set(tokens) != {"_"} else ():
        for start in range(len(tokens) if not (rule.fallback and matched_rules) else 0):
            if end := find_match_end(rule.sentences.split(), tokens, start):
                tokens[start:end] = ["_"] * (end - start)
                matched_rules.append(rule)
    most_restrictive = (
        max(
            matched_rules, key=lambda rule: LICENCE_CATEGORIES.index(rule.terms)
        ).licence
        if matched_rules
        else "none"
    )
    return most_restrictive, list(dict.fromkeys(rule.licence for rule in matched_rules))


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(), reason="this system has no folder of licence texts"
)
def test_ignores_cross_references_in_full_licence_texts(table):
    texts = {
        licence: (SYSTEM_LICENCE_DIR / name).read_text(encoding="utf-8")
        for name, licence in FULL_TEXT_LICENCES.items()
    }
    texts["GPL-3.0,LGPL-2.1,MIT"] = (
        f"{texts['LGPL-2.1']}\nReleased under the MIT License.\n{texts['GPL-3.0']}"
    )
    texts["GPL-3.0,GPL-2.0"] = (
        texts["GPL-3.0"].partition("How to Apply These")[0] + texts["GPL-2.0"]
    )
    result_df = scan_licences(table("expected string, text string", texts.items()))
    assert {
        row.expected: ",".join(row.licences) for row in result_df.collect()
    } == dict(zip(texts, texts))
    assert [",".join(reference_scan(text)[1]) for text in texts.values()] == list(texts)


def test_spdx_resolves_to_most_permissive_alternative_and_most_restrictive_conjunct(
    table,
):
    docs_df = table(
        "tag string, text string",
        [
            (tag, f"/* SPDX-License-Identifier: {tag} */\nint x;")
            for tag in SPDX_EXPRESSIONS
        ],
    )
    assert (
        dict(rows(scan_licences(docs_df).select("tag", "licence"))) == SPDX_EXPRESSIONS
    )


def test_random_notice_combinations_match_reference(table):
    fragments = [
        *(notice for notice in NOTICES if "SPDX" not in notice),
        NON_ENDORSEMENT_CLAUSE,
        MIT_GRANT,
        MIT_NOTICE,
        generate_text(1, 20),
    ]
    texts = [
        "\n\n".join(random.Random(seed).choices(fragments, k=4)) for seed in range(150)
    ]
    result_df = scan_licences(table(TEXT_SCHEMA, enumerate(texts))).select(
        "doc_id", "licence", "licences"
    )
    assert rows(result_df) == [
        (doc_id, *reference_scan(text)) for doc_id, text in enumerate(texts)
    ]


def test_detects_notices_embedded_in_text(table):
    docs = [
        (doc_id, f"{generate_text(doc_id, 30)}\n{notice}\n\n{generate_text(1, 30)}")
        for doc_id, notice in enumerate(NOTICES)
    ]
    actual = rows(scan_licences(table(TEXT_SCHEMA, docs)).select("doc_id", "licences"))
    assert (
        dict(zip(NOTICES, (",".join(licence_ids) for _, licence_ids in actual)))
        == NOTICES
    )


def test_multiword_legal_terms_match_with_any_separator(table):
    notices = {
        "This work is dedicated to the public{}domain.": "Public-Domain",
        "CC{}BY-NC 4.0": "CC-BY-NC-4.0",
        "Creative{}Commons Attribution-ShareAlike": "CC-BY-SA",
    }
    # The notices are synthetic. Each separator splits the notice's only legal term.
    separators = [
        " ",
        "-",
        "\n",
        "\r\n",
        "\n * ",
        "\n# ",
        "  ",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\N{NON-BREAKING HYPHEN}",
    ]
    cases = {
        notice.format(separator): licence
        for notice, licence in notices.items()
        for separator in separators
    }
    assert (
        dict(
            rows(
                scan_licences(table("text string", zip(cases))).select(
                    "text", "licence"
                )
            )
        )
        == cases
    )


def test_most_restrictive_licence_takes_precedence(table):
    text = (
        f"Released under the MIT License. {generate_text(1, 60_000)} Figures are licensed under CC BY-NC 4.0. "
        * 2
    )
    row = scan_licences(table(TEXT_SCHEMA, [(1, text)])).first()
    assert (row.licence, row.terms, row.licences) == (
        "CC-BY-NC-4.0",
        "non_commercial",
        ["CC-BY-NC-4.0", "MIT"],
    )
    assert (
        row.sentence_ids
        == "NamesMit _ NamesCcByNc Version4 NamesMit _ NamesCcByNc Version4"
    )


def test_edge_case_rows_have_no_licence(table):
    docs_df = table(
        TEXT_SCHEMA + ", licence int, terms int",
        [(None, text, 1, 2) for text in EDGE_CASE_TEXTS * 2],
    )
    assert (
        rows(scan_licences(docs_df).select("licence", "terms", "licences"))
        == [("none", "none", [])] * docs_df.count()
    )
    assert scan_licences(table(TEXT_SCHEMA)).count() == 0


def test_rules_reference_only_defined_sentence_patterns():
    referenced_names = {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_names <= {*SENTENCE_PATTERNS, UNKNOWN_GRANT, "..."}


def test_sample_report_detects_notices_in_one_native_stage(spark, capsys):
    report_df = document_licences(spark, get_data_dir(SAMPLE_DATASET))
    assert_runs_in_one_native_stage(report_df, capsys)
    detected = dict(rows(report_df.select("doc_id", "licence")))
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        declared = {
            licence for notice, licence in ONE_LINE_NOTICES.items() if notice in text
        }
        assert detected[doc_id] == reference_scan(text)[0] and (
            detected[doc_id] in declared or not declared
        )
