import random

from rdfloom.llm.license_scan import LicenseIndex, licenses, word_hashes
from rdfloom.llm.license_texts import NOTICES
from tests.llm.odd_rows import SCHEMA, odd_documents, sentence


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(0)
    grant = NOTICES["MIT-grant"].split(" ")
    reworded = " ".join(w for i, w in enumerate(grant) if i % 9) + " extra"
    rows, expected = [], []
    for i, (name, notice) in enumerate([*NOTICES.items(), ("MIT-grant", reworded), (None, " ".join(grant[:20]))]):
        rows.append((i, f"{sentence(rng, 50)} {notice.upper() if i % 2 else notice} {sentence(rng, 30)}", "en", "s", 0))
        expected.append((i, name))
    found = spark.createDataFrame(rows, SCHEMA)
    for r in found.select("doc_id", licenses(found.text, NOTICES).alias("l")).collect():
        name = expected[r.doc_id][1]
        assert (name in [m.license for m in r.l]) if name else not r.l
        for m in r.l:
            assert 0.7 <= m.coverage <= 1 and m.last_word >= m.first_word
            if m.license == name and m.coverage == 1:
                assert m.first_word == 50


def test_odd_texts_have_no_notices(spark):
    df = spark.createDataFrame(odd_documents(), SCHEMA)
    assert df.select(licenses(df.text, NOTICES).alias("l")).where("size(l) > 0").count() == 0
    assert df.select(licenses(df.text, {}).alias("l")).where("size(l) > 0").count() == 0


def test_licences_and_versions_are_told_apart():
    index = LicenseIndex(NOTICES)
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = {
        gnu.format("General", 2): ["GPL-2.0-header"], gnu.format("General", 3): ["GPL-3.0-header"],
        gnu.format("Affero General", 3): ["AGPL-3.0-header"], gnu.format("Lesser General", 2.1): ["LGPL-2.1-header"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "This work is licensed under a Creative Commons Attribution-Share Alike 3.0 United States License.": ["CC-BY-SA-3.0-old"],
        "Available under the BSD 3-Clause License": ["BSD-3-Clause"], "It is released under the ISC license": ["ISC"],
        "Licensed under the Apache License, Version 2.0 or the MIT License": ["Apache-2.0", "MIT"],
        "Licensed under the Apache License, Version 1.1": [], "Read all of the terms under the Public License": [],
    }
    texts = [f"Some words before. {text} And after it." for text in cases]
    assert [[m["license"] for m in index.find(words)] for words in word_hashes(texts)] == list(cases.values())
