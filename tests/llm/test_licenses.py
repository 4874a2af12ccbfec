"""Licence statements in running text, and the notices that tell similar licences apart."""

import pytest

from canopy.llm import licenses

GNU = "is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version 3 of the License, or (at your option) any later version."


@pytest.mark.parametrize(
    "text, found",
    [
        ("This file, like the rest, is released under the MIT License. See LICENSE.", {"MIT"}),
        ("we wrote this in spring and it is released under the MIT License so that all may share it and nobody has to ask", {"MIT"}),
        ("notes from last year licensed under the Apache\nLicense Version 2.0 and others released under the MIT License since May", {"Apache-2.0", "MIT"}),
        ("It works. Licensed under the Apache License, Version 2.0. See below.", {"Apache-2.0"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", {"BSD-2-Clause"}),
        ("* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products\n* derived from this software without specific prior written permission.", {"BSD-3-Clause"}),
        ("# This program " + GNU.format("Affero General Public License"), {"AGPL-3.0"}),
        ("# This library " + GNU.format("Lesser General Public License"), {"LGPL-3.0"}),
        ("# This program " + GNU.format("General Public License"), {"GPL-3.0"}),
        ("The public license office released a list. " * 5000, set()),
        ("", set()),
        (None, set()),
    ],
)
def test_statements(spark, text, found):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, license string")
    assert {r["license"] for r in licenses.find_licenses(docs).collect()} == found
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_repeated_statements_are_counted(spark):
    line = "Released under the MIT License."
    docs = spark.createDataFrame([(1, f"{line}\n{line}"), (1, line)], "doc_id long, text string")
    assert [(r["passage"], r["occurrences"]) for r in licenses.find_licenses(docs).collect() if r["passage"] == line] == [(line, 3)]


def test_no_statement_can_match_without_a_sign():
    for license, pairs, signs, fewest, _ in licenses._known(licenses.templates(), licenses.LEAST_DICE):
        silent = len([p for p in pairs if p not in signs])
        assert silent < fewest, license
        assert 2 * silent / (silent + len(pairs)) < licenses.LEAST_DICE, license
