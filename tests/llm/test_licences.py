from pyspark.sql import functions as F

from aula.llm.licences import RULES, SENTENCES, find_licences

MIT = """Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
NAMES = "* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"


def test_texts_and_notices(spark):
    cases = [
        (MIT, ["MIT"], False),
        (BSD, ["BSD-2-Clause"], False),
        (BSD + NAMES, ["BSD-3-Clause"], False),
        (BSD + NAMES + "x\n" + BSD + "Released under the MIT License.", ["BSD-3-Clause", "BSD-2-Clause", "MIT"], False),
        ("no mark before it\nReleased under the MIT License.\nmore text", ["MIT"], False),
        ("Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"], False),
        (NAMES + BSD, ["BSD-2-Clause"], True),
        ("Licensed under the terms of our own shop.", [], True),
        ("He lost his driving license.", [], False),
        ("words " * 50_000 + "\n// SPDX-License-Identifier: MIT\n", ["MIT"], False),
        ("", [], False),
        (None, [], False),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)] + [(0, MIT), (None, None)], "doc_id long, text string")
    got = find_licences(docs.withColumns({"said": F.lit(1), "licences": F.lit(2)})).collect()
    assert len(got) == len(cases) + 2
    for row in got:
        if row.doc_id is not None:
            assert (row.licences, row.unknown) == cases[row.doc_id][1:], cases[row.doc_id][0]
    assert find_licences(docs.limit(0)).count() == 0


def test_rules_name_known_sentences():
    assert {name for _, ids in RULES for name in ids} == {*SENTENCES, "Apache-2.0"}


def test_ordinary_notices_and_comment_headers(spark):
    gnu = "This {0} is free software; you can redistribute it and/or modify it\nunder the terms of the GNU {1}General Public\nLicense as published by the Free Software Foundation; either\nversion {2} of the License, or (at your option) any later version.\n"
    cases = {
        "This software is released under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license.": ["Apache-2.0", "MIT"],
        "The code is distributed under the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy was lost, write to us.": ["MPL-2.0"],
        "Our data is available under CC0.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under the GPLv3.": ["GPL-3.0-only"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "This work is licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "".join(f"# {x}\n" for x in MIT.splitlines()): ["MIT"],
        "/*\n" + "".join(f" * {x}\n" for x in (BSD + NAMES).replace("* ", "").splitlines()) + " */": ["BSD-3-Clause"],
        "".join(f"// {x}\n" for x in gnu.format("program", "", 3).splitlines()): ["GPL-3.0-or-later"],
        "".join(f"# {x}\n" for x in gnu.format("library", "Lesser ", 2.1).splitlines()): ["LGPL-2.1-or-later"],
        "".join(f"# {x}\n" for x in gnu.format("program", "Affero ", 3).splitlines()): ["AGPL-3.0-or-later"],
        "Distributed under GPL 3.0 or later.": ["GPL-3.0-or-later"],
        "The results are available to MIT.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {list(cases)[r.doc_id]: (r.licences, r.unknown) for r in find_licences(docs).collect()}
    assert [(text, got[text]) for text, names in cases.items() if got[text] != (names, False)] == []


def test_statements_denials_and_terms_without_a_name(spark):
    many = ", ".join(f"the Package {i} of some length" for i in range(60))
    google = NAMES.replace("the copyright holder", "Google Inc.")
    cases = [
        (BSD + google, ["BSD-3-Clause"], False),
        ((BSD + google).upper().replace(" ", "\n"), ["BSD-3-Clause"], False),
        (MIT.replace("\n", "  "), ["MIT"], False),
        ("distributed under the\nGPLv3.", ["GPL-3.0-only"], False),
        ("This is not released under the MIT License.", [], False),
        ("It isn't available under GPL 3, but see below. Released under CC0.", ["CC0-1.0"], False),
        ("We compared the MIT License with the Apache License 2.0.", [], False),
        (f"Licensed under the following terms: for {many}. Licensed under {many} and the MIT License.", ["MIT"], None),
        ("Released under the GNU General Public License.", [], True),
        ("Released under the Apache License.", [], True),
        ("Licensed under the MIT License or the Acme Public License.", ["MIT"], True),
        ("Copyright 2020 Some One. All rights reserved.", [], False),
        ("Distributed under GPL version 2 or later and the MIT license.", ["GPL-2.0-or-later", "MIT"], False),
        (BSD[:200], [], True),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: (r.licences, r.unknown) for r in find_licences(docs).collect()}
    wrong = [(text[:90], got[i]) for i, (text, names, other) in enumerate(cases) if got[i][0] != names or other not in (None, got[i][1])]
    assert wrong == []
