import textwrap

import pytest

from hortiflow.llm import licenses
from tests.llm.rows import odd_texts

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
    "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
    "Released under the MIT License.": ["MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "A driving licence is needed.": [],
    "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.": ["Apache-2.0", "MIT"],
}


def test_notices(spark):
    texts = odd_texts() + [f"Some prose.\n\n\n\n{n}\nMore prose." for n in NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [sorted(x["license"] for x in r["licenses"]) for r in sorted(licenses.find_licenses(docs).collect())]
    assert found == [[]] * len(odd_texts()) + list(NOTICES.values())


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_each_template_finds_itself(name):
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.25)
    assert [x["license"] for x in scanner.scan(licenses.TEMPLATES[name])][:1] == [name.split(" ")[0]]


HOLDER = "Copyright (c) 2019 The Example Authors. All rights reserved."
STANDARD = {
    "GPL-3.0": """This file is part of Example.

Example is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

Example is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "ISC": f"{HOLDER}\n\n{licenses.TEMPLATES['ISC 2']}",
    "0BSD": f"{HOLDER}\n\n{licenses.PERMISSION}.\n\n{licenses.DISCLAIMER.upper()}",
    "BSD-2-Clause": f"{HOLDER}\n\n{licenses.REDISTRIBUTION.replace('Redistributions of', '1. Redistributions of').replace('Redistributions in', '2. Redistributions in')}"
                    f"\n\n{licenses.NO_LIABILITY.upper()}",
    "BSD-3-Clause": f"{HOLDER}\n\n{licenses.REDISTRIBUTION}\n\n3. {licenses.NO_ENDORSEMENT.replace('the copyright holder', 'Example Inc.')}\n\n{licenses.NO_LIABILITY.upper()}",
    "Apache-2.0": f"{HOLDER}\n\n{licenses.TEMPLATES['Apache-2.0 2']}",
    "MPL-2.0": licenses.TEMPLATES["MPL-2.0 2"],
    "LGPL-2.1": licenses.TEMPLATES["LGPL-2.1 2"],
    "MIT": "SPDX-License-Identifier: MIT",
}


@pytest.mark.parametrize("name", STANDARD)
@pytest.mark.parametrize("width,mark", [(72, "# "), (40, " * "), (10_000, "")])
def test_wrapped_notices_between_other_text(name, width, mark):
    paragraphs = [textwrap.wrap(" ".join(p.split()), width) for p in STANDARD[name].split("\n\n")]
    notice = f"\n{mark}\n".join("\n".join(mark + line for line in p) for p in paragraphs)
    prose = "The harvest of the year was good, and the people of the village were glad of it.\n" * 5
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.25)
    assert [x["license"] for x in scanner.scan(f"{prose}{notice}\n{prose}")] == [name]


def test_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "text string")).collect() == []
