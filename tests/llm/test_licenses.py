"""License scan: base phrases against a plain search, labels on written examples."""

import re

import regex

from feedscope.llm import licenses

TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.", None, "", "no statement here",
    "mit license mit license MIT-License; summit license mit licenses", "The Apache\nLicense and the general  public license",
    "SPDX-License-Identifier: BSD-3-Clause", "GNU Lesser General Public License v2.1", "mİt license Kit license",
    "MIT License " * 3000,
]
LABELS = ["apache,apache-2.0", "mit", "cc-by-nc-4.0", "gpl,gpl-3.0", "", "", "", "mit", "apache,gpl", "bsd-3-clause",
          "gpl,lgpl-2.1", "", "mit"]


# A sentence for every label.
SENTENCES = """
0bsd: Released under the Zero-Clause BSD license. | afl-2.0: Academic Free License version 2.0 | afl-2.1: Academic Free License v2.1
afl-3.0: Licensed under the Academic Free License version 3.0 | agpl: The server is AGPL software. | agpl-3.0: licensed under AGPLv3
apache: It has an Apache License. | apache-1.0: Apache License 1.0 | apache-1.1: The Apache Software License, Version 1.1
apache-2.0: Available under the Apache 2.0 License. | artistic: the Artistic License | artistic-1.0: Artistic License 1.0
artistic-2.0: the Artistic License 2.0 | beerware: THE BEER-WARE LICENSE (Revision 42) | bsd: The code has a BSD License.
bsd-2-clause: under the Simplified BSD License | bsd-3-clause: a 3-clause BSD license | bsd-4-clause: the original BSD license
bsl-1.0: Distributed under the Boost Software License, Version 1.0. | busl-1.1: Business Source License 1.1
cc: under a Creative Commons license | cc-by: Photo: CC BY | cc-by-1.0: CC BY 1.0 | cc-by-2.0: CC-BY-2.0 | cc-by-2.5: CC BY 2.5
cc-by-3.0: Creative Commons Attribution 3.0 Unported License | cc-by-4.0: Creative Commons Attribution 4.0 International License
cc-by-nc: shared as CC BY-NC | cc-by-nc-3.0: CC BY-NC 3.0 | cc-by-nc-4.0: CC BY-NC 4.0 | cc-by-nc-nd: the CC BY-NC-ND license
cc-by-nc-nd-3.0: CC BY-NC-ND 3.0 | cc-by-nc-nd-4.0: CC BY-NC-ND 4.0 | cc-by-nc-sa: Creative Commons Attribution-NonCommercial-ShareAlike License
cc-by-nc-sa-3.0: CC BY-NC-SA 3.0 | cc-by-nc-sa-4.0: CC BY-NC-SA 4.0 | cc-by-nd: CC BY-ND | cc-by-nd-4.0: CC BY-ND 4.0
cc-by-sa: Text: CC BY-SA | cc-by-sa-2.0: CC BY-SA 2.0 | cc-by-sa-2.5: CC BY-SA 2.5 | cc-by-sa-4.0: CC BY-SA 4.0
cc-by-sa-3.0: Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License | cc0-1.0: dedicated with CC0 1.0 Universal
cddl: dual CDDL and others | cddl-1.0: CDDL 1.0 | cddl-1.1: CDDL v1.1 | cecill-2.1: CeCILL Free Software License Agreement version 2.1
cpl-1.0: Common Public License Version 1.0 | ecl-2.0: Educational Community License, Version 2.0 | elastic-2.0: Elastic License 2.0
epl: the Eclipse Public License | epl-1.0: Eclipse Public License v1.0 | epl-2.0: released under EPL 2.0 | eupl-1.1: European Union Public Licence v1.1
eupl-1.2: EUPL-1.2 | gfdl: the GFDL | gfdl-1.2: GNU Free Documentation License, Version 1.2 | gfdl-1.3: GNU Free Documentation License, Version 1.3
gpl: The plugin is GPL. | gpl-1.0: GNU General Public License version 1 | gpl-2.0: version 2 of the GNU General Public License
gpl-3.0: licensed under GPLv3 | isc: Released under ISC. | lgpl: This library is LGPL. | lgpl-2.0: GNU Library General Public License
lgpl-2.1: LGPL-2.1 | lgpl-3.0: GNU LGPL version 3 | lppl-1.3c: LaTeX Project Public License, version 1.3c | mit: Released under MIT.
mit-0: MIT No Attribution License | mpl: subject to the Mozilla Public License | mpl-1.0: Mozilla Public License 1.0 | mpl-1.1: MPL 1.1
mpl-2.0: Mozilla Public License, v. 2.0 | ms-pl: Microsoft Public License (Ms-PL) | ms-rl: Microsoft Reciprocal License
mulan-2.0: licensed under Mulan PSL v2 | ncsa: University of Illinois/NCSA Open Source License | odbl-1.0: the Open Database License
odc-by-1.0: Open Data Commons Attribution License v1.0 | ofl-1.1: the SIL Open Font License, Version 1.1 | openssl: the OpenSSL License
osl-2.1: Open Software License 2.1 | osl-3.0: Open Software License version 3.0 | pddl-1.0: Public Domain Dedication and License
php-3.0: PHP License 3.0 | php-3.01: version of the PHP License v3.01 | postgresql: the PostgreSQL License | psf-2.0: PSF License Agreement
python-2.0: Python Software Foundation License Version 2 | ruby: the Ruby License | sspl-1.0: Server Side Public License, version 1
unlicense: This is free and unencumbered software released into the public domain. | upl-1.0: Universal Permissive License v1.0
vim: the Vim License | w3c: W3C Software Notice and License | wtfpl: Do What The Fuck You Want To Public License | zlib: the zlib/libpng License
zpl-2.0: Zope Public License 2.0 | zpl-2.1: Zope Public License (ZPL) or Zope Public License Version 2.1
"""


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def scan(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return {r.doc_id: r for r in licenses.license_scan(spark, str(tmp_path)).collect()}


def test_examples(spark, tmp_path):
    got = scan(spark, tmp_path, list(enumerate(TEXTS)))
    assert [tuple(got[i])[1:6] for i in range(len(TEXTS))] == [plain(t) for t in TEXTS]
    assert [got[i].labels for i in range(len(TEXTS))] == LABELS
    assert all((r.score > 0) == bool(r.labels) and r.score <= 1 for r in got.values())


def test_every_label_is_found_in_its_sentence(spark, tmp_path):
    pairs = [p.strip().split(": ", 1) for p in SENTENCES.strip().replace("\n", " | ").split(" | ")]
    assert {label for label, _ in pairs} == {r["label"] for r in licenses.signature_rules()}
    got = scan(spark, tmp_path, [(i, text) for i, (_, text) in enumerate(pairs)])
    assert [(label, text, got[i].labels) for i, (label, text) in enumerate(pairs) if label not in got[i].labels.split(",")] == []


def test_license_expressions_and_package_manifests(spark, tmp_path):
    wanted = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}": {"mit", "apache-2.0"},
        "SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib OR EPL-2.0": {"gpl-2.0", "zlib", "epl-2.0"},
        "SPDX-License-Identifier: LGPL-2.1-or-later AND BSD-3-Clause": {"lgpl-2.1", "bsd-3-clause"},
        "SPDX-License-Identifier: MIT\n# Ruby and Python examples, or Vim": {"mit"},
        '{"name": "x", "license": "EPL-2.0"}': {"epl-2.0"},
        "They serve isc or mit students": set(),
    }
    got = scan(spark, tmp_path, list(enumerate(wanted)))
    assert [set(filter(None, got[i].labels.split(","))) for i in range(len(wanted))] == list(wanted.values())


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([("MIT License", 1, 2), ("MIT License", 1, 2)], "text string, words int, found int")
    assert [(r.doc.words, len(r.found)) for r in licenses.scan_licenses(docs).collect()] == [(1, 2)] * 2
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_hundreds_of_rules_have_valid_keywords():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and all(regex.compile(r["pattern"]) for r in rules)


def test_whole_table(spark, small_dir):
    want = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:6] for r in licenses.license_scan(spark, small_dir).collect()}
    assert got == want and any(n for _, n, *_ in want.values())
