from crewledger.llm import licences
from crewledger.llm.licences import scan_licences
from crewledger.llm.queries import document_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support.results import as_multiset

# The copyright holders are fictional; the clauses are abridged from the public licence texts.
COPYRIGHT_LINE = "Copyright (c) 2020 Example Inc. and others. All rights reserved."
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:"
BSD_SOURCE = "1. Redistributions of source code must retain the above copyright notice."
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_NAME = (
    "3. No name may be used to endorse or promote products derived from this software."
)
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software."
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies."
GNU_NOTICE = (
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published\n"
    "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
ISC_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies."
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
VERBATIM = (
    "Copyright (C) 2007 Example Foundation, Inc.\nEveryone is permitted to copy and distribute verbatim copies\n"
    "of this license document, but changing it is not allowed."
)
APACHE_GRANT = "Each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable"
APACHE_TEXT = [
    "Apache License\nVersion 2.0, January 2004",
    '1. Definitions. "License" shall mean the terms below.',
    f"{APACHE_GRANT} copyright license to reproduce the Work.",
    f"{APACHE_GRANT} (except as stated in this section) patent license to make the Work.",
]
FULL_TEXTS = {
    "Apache-2.0": APACHE_TEXT,
    "LGPL-3.0-only": [
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        VERBATIM,
    ],
    "LGPL-2.1-only": [
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1",
        VERBATIM,
        "How to apply",
        GNU_NOTICE,
    ],
    "GFDL-1.3-only": [
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008",
        VERBATIM,
    ],
    "MPL-1.1": [
        "MOZILLA PUBLIC LICENSE\nVersion 1.1",
        "The Initial Developer hereby grants You a world-wide, royalty-free, non-exclusive license.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1.",
        "Portions are Copyright (C) ____. All Rights Reserved.",
    ],
    "EPL-2.0": [
        "Eclipse Public License - v 2.0",
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE.",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of it.",
        "The copyright notices in the Software and this entire statement must be included in all copies.",
    ],
    "PSF-2.0": [
        "1. This LICENSE AGREEMENT is between the Python Software Foundation and the Individual.",
        "2. PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license, provided that "
        '"Copyright (c) 2001 Example; All Rights Reserved" is retained.',
    ],
    "ISC": [f"{ISC_GRANT} is granted, {ISC_NOTICE}", AS_IS],
    "0BSD": [f"{ISC_GRANT} is granted.", AS_IS],
}

CASES = {
    "\n * ".join([COPYRIGHT_LINE, BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_NAME]): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    "\n * ".join([COPYRIGHT_LINE, BSD_GRANT, BSD_SOURCE, BSD_BINARY]): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    "\n * ".join([BSD_GRANT, BSD_BINARY, BSD_SOURCE]): ([], "none"),
    f"{MIT_GRANT}\n#\n{MIT_NOTICE}": (["MIT"], "permissive"),
    f"{MIT_GRANT} Then it rained all day. {MIT_NOTICE}": ([], "none"),
    GNU_NOTICE: (["LGPL-2.1-or-later"], "copyleft"),
    "Distributed under the GPLv2.": (["GPL-2.0-only"], "copyleft"),
    "It is covered under the GNU General Public Licence.": (["GPL"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Title: notes\nLicense: CC0": (["CC0-1.0"], "public_domain"),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE\nArt shared under CC BY-NC-ND 3.0": (
        ["CC-BY-NC-ND-3.0", "MIT"],
        "non_commercial",
    ),
    f"{COPYRIGHT_LINE}\nLicensed under the Apache License, Version 2.0 (the 'License').": (
        ["Apache-2.0"],
        "permissive",
    ),
    COPYRIGHT_LINE: (["All-Rights-Reserved"], "proprietary"),
    "This work is not licensed under the GPL, and it isn't released under the MIT License.": (
        [],
        "none",
    ),
    "We studied at MIT. The MIT License is short. Dogs are licensed under the town's rules.": (
        [],
        "none",
    ),
}

BARE_GRANTS = {
    "Released under MIT.": (["MIT"], "permissive"),
    "This code is distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under the BSD 3-Clause terms.": (["BSD-3-Clause"], "permissive"),
    "This file is subject to the terms of the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Use is governed\n * by EPL-2.0.": (["EPL-2.0"], "copyleft"),
    "Published under GFDL 1.3.": (["GFDL-1.3-only"], "copyleft"),
    "Shared under CC_BY_NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    f"{COPYRIGHT_LINE} Offered under ISC or Zlib.": (["ISC", "Zlib"], "permissive"),
    f"{MIT_GRANT} It is provided as is.": (["MIT-0"], "permissive"),
    "Not released under MIT.": ([], "none"),
    "Seats are available under the trees.": ([], "none"),
}


def test_detects_grants_without_licence_keyword(spark):
    scanned = (
        scan_licences(make_docs_df(spark, enumerate(BARE_GRANTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: (row.licences, row.category) for text, row in zip(BARE_GRANTS, scanned)
    } == BARE_GRANTS
    assert scanned[-1].sentences == []


def test_prefilter_does_not_change_results(spark, monkeypatch):
    docs = make_docs_df(
        spark,
        enumerate(
            [
                *CASES,
                *BARE_GRANTS,
                *map("\n\n".join, FULL_TEXTS.values()),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    with_prefilter = sorted(scan_licences(docs).collect())
    monkeypatch.setattr(licences, "ANY_KNOWN", "")
    assert sorted(scan_licences(docs).collect()) == with_prefilter


def test_detects_licences_from_sentence_sequences(spark):
    scanned = (
        scan_licences(make_docs_df(spark, enumerate(CASES))).orderBy("doc_id").collect()
    )
    assert {
        text: (row.licences, row.category) for text, row in zip(CASES, scanned)
    } == CASES
    assert scanned[1].sentences == [
        "copyright",
        "all_rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert scanned[-1].sentences == ["other", "unknown", "unknown"]


def test_full_text_match_requires_ordered_clauses_and_ignores_sample_notices(spark):
    texts = [*FULL_TEXTS.values(), APACHE_TEXT[:1], APACHE_TEXT[::-1]]
    scanned = (
        scan_licences(make_docs_df(spark, enumerate(map("\n\n".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in scanned] == [
        *([licence_id] for licence_id in FULL_TEXTS),
        [],
        [],
    ]
    assert all((row.category == "none") == (not row.licences) for row in scanned)


def test_notice_allows_any_number_of_copyright_holders(spark):
    holders = "Copyright 2020 Example. " * 20_000
    texts = [
        f"{COPYRIGHT_LINE} {holders}{MIT_GRANT} {MIT_NOTICE}",
        f"{COPYRIGHT_LINE} {COPYRIGHT_LINE} {COPYRIGHT_LINE} {MIT_GRANT} {MIT_NOTICE}",
    ]
    assert [
        row.licences
        for row in scan_licences(make_docs_df(spark, enumerate(texts))).collect()
    ] == [["MIT"], ["MIT"]]


def test_repeated_clause_prefixes_do_not_cause_catastrophic_backtracking(spark):
    clause_prefixes = [
        "All rights reserved. ",
        "no part be copied without ",
        "in no event shall ",
    ]
    complete_clause = (
        "No part of this book may be copied in any form without written permission."
    )
    texts = [
        *(f"rights {prefix * 40_000}" for prefix in clause_prefixes),
        complete_clause,
    ]
    scanned = (
        scan_licences(make_docs_df(spark, enumerate(texts), 4))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.category for row in scanned] == [
        "proprietary",
        "none",
        "none",
        "proprietary",
    ]


def test_scans_edge_case_duplicate_and_long_rows_in_full(spark):
    notice = "Released under the MIT License."
    licensed_rows = [
        (20, notice),
        (20, notice),
        (None, f"{prose(1, 100_000)} {notice}"),
        (21, "Go on. " * 50_000 + notice),
    ]
    docs = with_clashing_columns(
        make_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows]),
        "licences",
        "sentences",
    )
    expected = [
        *((doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
        *((doc_id, ["MIT"]) for doc_id, _ in licensed_rows),
    ]
    assert as_multiset(scan_licences(docs).select("doc_id", "licences")) == as_multiset(
        expected
    )
    assert scan_licences(make_docs_df(spark, [])).collect() == []


def test_job_detects_all_sample_licences_without_false_positives(spark, samples):
    licence_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "MIT License": "MIT",
    }
    texts = sample_texts(samples, "sf0.01")
    expected = {
        doc_id: [
            licence_id
            for phrase, licence_id in licence_by_phrase.items()
            if phrase in text
        ]
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            document_licences(spark, str(samples / "sf0.01"))
            .select("doc_id", "licences")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
