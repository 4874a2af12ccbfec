"""Find licence statements in texts by Dice's coefficient over word bigrams.

Every run of words, wherever it begins and ends, is compared after
normalisation with a set of licence templates. A run can only reach the wanted
coefficient if it holds most of the template's bigrams, so it holds one of any
few of them. Texts are searched for these few, and only runs around them are
compared. All of it is done with Spark's own functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: Licences by SPDX identifier, as statements name them.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
}
STATEMENTS = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "This software is released under the {}")
#: Longer notices that licences ask to be kept.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    # Both BSD licences share these conditions, and only the longer one adds the clause on endorsement.
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}
#: A word with what follows it up to the next, and what stands between words.
_TOKEN, _BETWEEN = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*", r"[^\p{L}\p{N}]+"


def templates() -> list[tuple[str, str]]:
    """Licence identifier and text of every template."""
    return [(key, text.format(name)) for key, name in NAMES.items() for text in STATEMENTS] + list(NOTICES.items())


def bigrams(text: str) -> list[str]:
    """The pairs of neighbouring words in a template, in lower case."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(pair) for pair in zip(words, words[1:])]


def _known(texts: list[tuple[str, str]], least: float) -> list[tuple[str, list[str], list[str], int, int]]:
    """Each template's licence, bigrams and signs, and the fewest of its bigrams and the most of all in a run that matches.

    A run without any of the signs lacks too many bigrams to match.
    """
    rows = []
    for license, text in texts:
        pairs = bigrams(text)
        if not pairs:
            raise ValueError(f"a template needs two words or more: {text!r}")
        own = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
        fewest = math.ceil(len(own) * least / (2 - least) - 1e-9)
        rows.append((license, own, own[: len(own) - fewest + 1], fewest, math.floor(len(pairs) * (2 - least) / least + 1e-9)))
    return rows


def _near_signs(docs: DataFrame, signs: list[str], reach: int) -> DataFrame:
    """One row per place of a sign in a text: the words and bigrams up to ``reach`` before and after it, and its place among them."""
    text = F.col("text").cast("string")
    split = docs.select("doc_id", text.alias("text"), F.split(F.lower(F.trim(F.regexp_replace(text, _BETWEEN, " "))), " ").alias("words"))
    pair = lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    signed = lambda word, i: F.when(word.isin(sorted({sign.split(" ")[0] for sign in signs})) & pair(word, i).isin(signs), i + 1)
    # Equal rows of documents stay apart by their number.
    places = split.select(F.monotonically_increasing_id().alias("text_no"), "doc_id", "text", "words", F.filter(F.transform("words", signed), F.isnotnull).alias("places"))
    tokens = F.when(F.size("places") > 0, F.regexp_extract_all("text", F.lit(_TOKEN), F.lit(0)))
    places = places.select("text_no", "doc_id", "words", "places", tokens.alias("tokens"))
    start = lambda at: F.greatest(at - reach, F.lit(1))
    around = lambda name, at: F.slice(name, start(at), at + reach + 1 - start(at) + 1)
    near = F.transform("places", lambda at: F.struct(start(at).alias("start"), (at - start(at) + 1).alias("at"), around("words", at).alias("words"), around("tokens", at).alias("tokens")))
    each = places.select("text_no", "doc_id", F.explode(near).alias("near")).select("text_no", "doc_id", "near.*")
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1), lambda a, b: F.concat_ws(" ", a, b))
    return each.select("text_no", "doc_id", "start", "at", "tokens", pairs.alias("pairs"))


def _best_run(least: float) -> Column:
    """The closest run whose first sign stands at ``at``, as an array that is empty if none reaches ``least``."""
    pair = lambda i: F.get("pairs", i - 1)
    held = lambda first, last: F.filter(F.sequence(first, last), lambda i: F.array_contains("template", pair(i)))
    earlier = F.filter(F.sequence(F.lit(0), F.col("at") - 1), lambda i: (i == 0) | F.array_contains("signs", pair(i)))
    starts = held(F.greatest(F.array_max(earlier) + 1, F.col("at") - F.col("most") + 1), F.col("at"))
    ends = held(F.col("at"), F.least(F.size("pairs"), F.col("at") + F.col("most") - 1))

    def run(first: Column, last: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", first, last - first + 1))
        dice = 2 * F.size(F.array_intersect(own, "template")) / (F.size(own) + F.size("template"))
        return F.struct(dice.alias("dice"), (last - first + 1).alias("size"), (-first).alias("back"))

    runs = F.transform(starts, lambda first: F.transform(F.filter(ends, lambda last: last - first < F.col("most")), lambda last: run(first, last)))
    return F.filter(F.array(F.array_max(F.flatten(runs))), lambda best: best["dice"] >= least)


def find_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """One row per document and passage that matches a template: doc_id, passage, license and dice.

    A passage is any run of words, across lines and within them, that has at
    most (2 - ``least``) / ``least`` times as many bigrams as the template. Of
    passages that overlap, the one with the highest coefficient stands, then
    the longest, then that of the last identifier in the alphabet. A passage
    that a document repeats is reported once, with its number of
    ``occurrences``. Texts that are null or hold no match give no row.
    """
    known = _known(templates() if texts is None else texts, least)
    reach = max(most for *_, most in known)
    signs = sorted({sign for _, _, own, _, _ in known for sign in own})
    table = docs.sparkSession.createDataFrame(known, "license string, template array<string>, signs array<string>, fewest int, most int")
    near = _near_signs(docs, signs, reach).withColumn("sign", F.get("pairs", F.col("at") - 1))
    enough = F.size(F.array_intersect("pairs", "template")) >= F.col("fewest")
    both = near.join(F.broadcast(table.withColumn("sign", F.explode("signs"))), "sign").where(enough)
    found = both.select("text_no", "doc_id", "start", "tokens", "license", F.explode(_best_run(least)).alias("best"))
    passage = F.array_join(F.slice("tokens", -F.col("best.back"), F.col("best.size") + 1), "")
    first = F.col("start") - F.col("best.back")
    runs = found.select("text_no", "doc_id", first.alias("first"), (first + F.col("best.size")).alias("last"), F.regexp_replace(passage, r"\s[^\p{L}\p{N}]*$", "").alias("passage"), "best.dice", "license")
    runs = runs.groupBy("text_no", "doc_id", "first", "last", "passage").agg(F.max(F.struct("dice", "license")).alias("best")).select("*", "best.*")
    rank = F.struct("dice", (F.col("last") - F.col("first")).alias("size"), "license", (-F.col("first")).alias("back"), "last")
    around = Window.partitionBy("text_no").orderBy("first").rangeBetween(-reach, reach)
    ranked = runs.withColumn("rank", rank).withColumn("others", F.collect_list("rank").over(around))
    beaten = F.exists("others", lambda other: (other > F.col("rank")) & (-other["back"] <= F.col("last")) & (other["last"] >= F.col("first")))
    return ranked.where(~beaten).groupBy("doc_id", "passage", "license", "dice").agg(F.count("*").alias("occurrences"))
