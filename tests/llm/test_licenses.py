"""Test license scanning: single notices, clause order, and text that must not match."""

import pytest

from tabloom.errors import InputError
from tabloom.llm.license_rules import LicenseRule
from tabloom.llm.licenses import Catalogue, scan_licenses
from tests.llm.texts import make_random_text

# The copyright holders in these notices are fictional.
BSD_LICENSE_PARTS = [
    "Copyright (c) 2020 Example Inc. All rights reserved.\n *",
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n * copyright notice.",
    "3. Neither the name of Example nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this"
    " software, subject to the following conditions:\n#\n# The above copyright notice and this"
    " permission notice shall be included in all copies."
)
GPL_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU General\nPublic License as"
    " published by the Free Software Foundation; either version 2 of the License."
)


def make_block_comment(*lines):
    return "/*\n * " + "\n * ".join(lines) + "\n */"


CASES = [
    (make_block_comment(*BSD_LICENSE_PARTS), ["BSD-3-Clause"], "permissive"),
    (make_block_comment(*BSD_LICENSE_PARTS[:4]), ["BSD-2-Clause"], "permissive"),
    (
        make_block_comment(
            BSD_LICENSE_PARTS[1], BSD_LICENSE_PARTS[3], BSD_LICENSE_PARTS[2]
        ),
        [],
        "none",
    ),
    (
        make_block_comment(
            BSD_LICENSE_PARTS[1],
            BSD_LICENSE_PARTS[2],
            "You owe us a beer.",
            BSD_LICENSE_PARTS[3],
        ),
        [],
        "none",
    ),
    (MIT, ["MIT"], "permissive"),
    (GPL_NOTICE, ["GPL-2.0"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!", ["MIT"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], "restricted"),
    (
        "Licensed under a Creative Commons Attribution 4.0 licence",
        ["CC-BY"],
        "permissive",
    ),
    ("Available under CC BY-NC-SA.", ["CC-BY-NC-SA"], "restricted"),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("© 2021 Example. All rights reserved.", ["LicenseRef-Proprietary"], "proprietary"),
    (
        f"Released under CC0. {make_random_text(1, 30_000)}.\nAll rights reserved.",
        ["CC0-1.0", "LicenseRef-Proprietary"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("She studied at MIT and has a driving licence.", [], "none"),
    ("The course was provided under MIT supervision.", [], "none"),
]


def test_detects_license_notices(corpus):
    rows = sorted(scan_licenses(corpus(text for text, _, _ in CASES)).collect())
    assert [(row.licenses, row.category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert [match.id for match in rows[2].evidence] == [
        "bsd-grant",
        "bsd-binary",
        "bsd-source",
    ]


def test_supports_custom_catalogue(corpus):
    sentences = {"keep": "keep this notice", "beer": "buy me a beer"}
    catalogue = Catalogue(
        sentences,
        [LicenseRule("Beerware", "permissive", "keep beer")],
        ["notice", "beer"],
    )
    docs = corpus(
        ["Keep this notice. Buy me a beer!", "Buy me a beer! Keep this notice."]
    )
    rows = sorted(scan_licenses(docs, catalogue).collect())
    assert [row.licenses for row in rows] == [["Beerware"], []]
    with pytest.raises(InputError, match="wine"):
        Catalogue(sentences, [LicenseRule("Wineware", "permissive", "keep wine")])


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udf_or_shuffle(
    odd_docs, folder
):
    report = scan_licenses((folder / "docs").write_table(odd_docs))
    assert [row[1:] for row in report.collect()] == [
        (False, [], "none", [])
    ] * odd_docs.count()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert scan_licenses(odd_docs.limit(0)).collect() == []
