"""Licence recognition on licence texts and on sentences put into prose."""

import re

import pytest

from snaplake.llm import jobs, license_scan

MIT = '''# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.'''
BSD = '''Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this
  list of conditions and the following disclaimer in the documentation and/or
  other materials provided with the distribution.
'''
NAMES = '''* Neither the name of the copyright holder nor the names of its contributors may
  be used to endorse or promote products derived from this software without
  specific prior written permission.'''


@pytest.mark.parametrize("text, licences", [
    (MIT, ["MIT"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + NAMES, ["BSD-3-Clause"]),
    (NAMES + "\n" + BSD, ["BSD-2-Clause"]),
    *[(BSD + NAMES.replace("the copyright holder", name), ["BSD-3-Clause"]) for name in (
        "Example Inc.", "Example, Inc. nor Sons", "the University of Somewhere,\n  Dept. of Letters", "<ORGANIZATION>")],
    (BSD + NAMES.replace("the copyright holder", "Example Inc.").replace(" ", "\n"), ["BSD-3-Clause"]),
    (BSD + "Neither the name of Example Inc. nor its logo.\nReleased under the MIT License.", ["BSD-2-Clause", "MIT"]),
    ("Text before.\nReleased under the MIT License.\nText after", ["MIT"]),
    ("THIS WORK IS LICENSED UNDER THE\nGNU GENERAL PUBLIC LICENSE, VERSION 3.", ["GPL-3.0-only"]),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in "
     "compliance with the License. Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
    ("The MIT License is short. A licence to fish. Mit.", []),
    ("", []),
])
def test_licences_of_texts(text, licences):
    found = license_scan.find_licenses(text)
    assert [name for name, _, _ in found] == licences
    assert all(0 <= start < end <= len(text) for _, start, end in found)


def test_every_known_sentence_counts_in_some_rule():
    assert {name for _, rule in license_scan.RULES for name in rule} == set(license_scan.SENTENCES)


@pytest.mark.parametrize("opening", ["under", "Licensed under", "Released under", "This work is distributed under", "Published\nunder",
                                     "Available under", "The data set is made available under", "Provided under"])
def test_every_rule_is_found_without_other_words(opening):
    for licence, rule in license_scan.RULES:
        for sentence in license_scan.SENTENCES[rule[0]]:
            text = "\n".join([sentence, *(license_scan.SENTENCES[name][0] for name in rule[1:])])
            text = re.sub("^under", opening, text)
            for written in (text, text.replace(" ", "\n")):
                assert [name for name, _, _ in license_scan.find_licenses(written + ".")] == [licence], written


def test_named_licences_in_a_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    named = re.compile(r"(?:Licensed|licensed|Released) under (?:the MIT L|the Apache L|the GNU G|CC )")
    rows = {r.doc_id: r for r in jobs.find_licenses(spark, f"{data_root}/sf0.01").collect()}
    assert len(rows) == len(docs)
    for d in docs:
        assert rows[d.doc_id].n_licenses == len(named.findall(d.text or "")), d.text[:300]


def test_licences_of_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 1), (1, "", 1), (2, "word " * 200_000 + ".\nReleased under the MIT License.", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses int")
    assert [len(r.licenses) for r in license_scan.scan_licenses(docs).collect()] == [0, 0, 0, 1]
    assert license_scan.scan_licenses(docs.where("false")).collect() == []
