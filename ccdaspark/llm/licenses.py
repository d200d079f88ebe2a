"""License scans: stretches of texts against license notices and full license terms, by Dice coefficient over word pairs."""

from __future__ import annotations

import math
import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.llm.words import SPACE

LEAST_DICE = 0.8

# Notices as projects print them, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
)
# Licenses whose full terms are in the folder license_texts.
FULL_TEXTS = ("0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC",
              "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense")
# Marks that stand alone before the lines of a comment, once punctuation is gone.
COMMENT_MARKS = ("", "/", "//", "///", "-", "--", "%", "%%", "|", "rem", "dnl")


def full_text(name: str) -> str:
    """The terms of a license of FULL_TEXTS."""
    return pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode("utf-8")


TEMPLATES = NOTICES + tuple((name, full_text(name)) for name in FULL_TEXTS)


def plain(text: Column) -> Column:
    """`text` in lower case and without punctuation marks; null becomes empty."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), ".,;:!?()[]{}<>\"'`*#\u201c\u201d\u2018\u2019", "")


def words_of(text: Column) -> Column:
    """Words of `text` between white space, without comment marks."""
    return F.filter(F.split(text, SPACE), lambda w: ~w.isin(*COMMENT_MARKS))


def word_pairs(words: Column) -> Column:
    """A hash of each word with the next one; the last word has none."""
    return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda b, i: F.xxhash64(F.get(words, i), b))


def template_pairs(docs: DataFrame, templates) -> list[tuple[str, int, list[int]]]:
    """License, number of words and the distinct pairs of each template, made by the same expressions as those of the texts."""
    notices = docs.sparkSession.createDataFrame(list(templates), "license string, notice string")
    words = notices.select("license", words_of(plain(F.col("notice"))).alias("words"))
    return [tuple(r) for r in words.select("license", F.size("words"), F.array_distinct(word_pairs(F.col("words")))).collect()]


def listed(pairs) -> str:
    return ", ".join(f"{p}L" for p in sorted(pairs))


def stretches(license: str, n_words: int, pairs: list[int], least_dice: float) -> Column:
    """The stretches of a text close to one template, from `_hits`: the places and hashes of pairs that any template has.

    A stretch with `shared` distinct pairs of the template's n and `others` other places has a Dice coefficient of
    2 * shared / (shared + others + n). Taking in a neighbouring pair of the template never lowers it, so
    only stretches from the start of one run of such pairs to the end of another are compared. At least `need` pairs
    must be shared, and a stretch has at most `reach` places.
    """
    n = len(pairs)
    need = max(1, math.ceil(least_dice * n / (2 - least_dice) - 1e-9))
    reach = math.ceil(n_words * (2 - least_dice) / least_dice)
    dice = lambda shared: f"2D * {shared} / ({shared} + s.others + {n})"
    return F.expr(f"""
        if(size(_hits) < {need}, array(), flatten(transform(
          filter(array(filter(_hits, h -> h.pair IN ({listed(pairs)}))),
                 own -> size(own) >= {need} AND size(array_distinct(own.pair)) >= {need}),
          own -> flatten(transform(
            array(arrays_zip(
              filter(sequence(0, size(own) - 1), k -> k = 0 OR get(own, k - 1).at < get(own, k).at - 1),
              filter(sequence(0, size(own) - 1), k -> k = size(own) - 1 OR get(own, k + 1).at > get(own, k).at + 1))),
            runs -> flatten(transform(
              filter(transform(runs, (run, r) -> struct(run.`0` AS k, r AS r)),
                     a -> get(own, a.k + {need - 1}).at - get(own, a.k).at < {reach}),
              a -> filter(transform(
                filter(transform(
                  slice(runs, a.r + 1, {reach}),
                  run -> struct(get(own, a.k).at AS low, get(own, run.`1`).at AS high, run.`1` - a.k + 1 AS hits,
                                get(own, run.`1`).at - get(own, a.k).at - run.`1` + a.k AS others)),
                  s -> s.high - s.low < {reach} AND {dice(f"least(s.hits, {n})")} >= {least_dice}D),
                s -> transform(array(size(array_distinct(slice(own.pair, a.k + 1, s.hits)))), shared -> struct(
                  {least_dice}D * (shared + s.others + {n}) - 2 * shared AS minus_gain, '{license}' AS license,
                  s.low AS low, s.high + 1 AS high, {dice("shared")} AS dice))[0]),
                found -> found.dice >= {least_dice}D))))))))""")


def scan_licenses(docs: DataFrame, templates=TEMPLATES, least_dice: float = LEAST_DICE) -> DataFrame:
    """Add `licenses`: (line, license, dice) for each stretch of words close to a notice or to full terms.

    `line`, from 1, is where the stretch begins; it may span lines, start within one, and be marked as a comment.
    Of stretches that share words, the one that exceeds `least_dice` by the most pairs counts, so full terms win
    over a notice within them; ties go to the first license by name. Stretches have at most (2 - least_dice) / least_dice
    times the words of the template. Null and empty texts have no licenses; a column of that name is replaced.
    """
    known = template_pairs(docs, templates)
    any_pair = listed({p for _, _, pairs in known for p in pairs})
    hits = F.expr(f"filter(transform(_pairs, (pair, at) -> struct(at, pair)), h -> h.pair IN ({any_pair}))")
    close = F.array_sort(F.concat(*[stretches(*template, least_dice) for template in known if template[2]]))
    apart = lambda a, b: (a["high"] < b["low"]) | (b["high"] < a["low"])
    chosen = F.aggregate("_close", F.slice("_close", 1, 0), lambda taken, s: F.when(
        F.forall(taken, lambda t: apart(t, s)), F.concat(taken, F.array(s))).otherwise(taken))
    sizes = F.transform(F.split(plain(F.col("text")), "\n"), lambda t: F.size(words_of(t)))

    def line(place: Column) -> Column:
        """The line of the word at `place`, from 1."""
        state = lambda left, line: F.struct(left.alias("left"), line.alias("line"))
        return F.aggregate(sizes, state(place, F.lit(1)), lambda s, n: F.when(
            s["left"] >= n, state(s["left"] - n, s["line"] + 1)).otherwise(state(F.lit(-1), s["line"])), lambda s: s["line"])

    found = F.array_sort(F.transform(chosen, lambda s: F.struct(
        line(s["low"]).alias("line"), s["license"].alias("license"), s["dice"].alias("dice"))))
    return (docs.drop("licenses").withColumn("_words", words_of(plain(F.col("text"))))
            .withColumn("_pairs", word_pairs(F.col("_words"))).withColumn("_hits", hits).withColumn("_close", close)
            .withColumn("licenses", found).drop("_words", "_pairs", "_hits", "_close"))
