"""Finding licence notices in documents by diagonal voting.

All notices are cut into runs of three words.  Every such run of a document
that a notice also has votes for a diagonal: its place in the document less
its place in the notice.  A notice quoted word for word puts all votes on
one diagonal; words added or left out move the rest to a neighbouring one.
So neighbouring diagonals are merged, and a span counts if enough of the
notice lies in it, with words that tell it from similar notices of other
licences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintaka.llm.durable import written

GRAM = 3
#: Words that may be added or left out between two parts of one notice.
MAX_SHIFT = 8
#: Share of a notice's runs that a span must hold.
MIN_COVER = 0.5

#: Short mentions, each with its label; they count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening passages of well-known public licence notices, each with its label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This work is licensed under the GNU Lesser General Public License, version 3": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "This work is licensed under the GNU Affero General Public License, version 3": "agpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "Permission to use, copy, modify, and distribute this software for any purpose without fee is hereby granted": "hpnd",
    "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without "
    "fee is hereby granted": "hpnd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution 4": "cc-by",
    "This work is licensed under a Creative Commons Attribution 3": "cc-by",
    "This work is licensed under a Creative Commons Attribution 2": "cc-by",
    "This work is licensed under a Creative Commons Attribution License": "cc-by",
    "This work is licensed under a Creative Commons Attribution International": "cc-by",
    "This work is licensed under a Creative Commons Attribution NoDerivatives": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution NoDerivs": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution NonCommercial": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution Non Commercial": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution ShareAlike": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution Share Alike": "cc-by-sa",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def template_runs(phrases: Mapping[str, str], notices: Mapping[str, str]) -> list[tuple[str, int, int, str, bool, int, bool]]:
    """(run, its place, template number, label, whether word for word, runs in all, whether telling) of every template.

    A run is telling if no similar notice of another label has it.
    """
    templates = []
    for text, label, exact in [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()]:
        words = _template_words(text)
        if len(words) < GRAM:
            raise ValueError(f"a template needs {GRAM} words or more: {text!r}")
        templates.append(([" ".join(words[i : i + GRAM]) for i in range(len(words) - GRAM + 1)], label, exact))
    out = []
    for number, (runs, label, exact) in enumerate(templates):
        similar = [
            set(r) for r, other, phrase in templates
            if other != label and not phrase and len(set(runs) & set(r)) >= MIN_COVER * len(set(runs))
        ]
        telling = set(runs).difference(*similar) or set(runs)
        out += [(run, i, number, label, exact, len(runs), run in telling) for i, run in enumerate(runs)]
    return out


def _known_runs(text: Column, known: Column) -> Column:
    """Struct of a text's word count and its (place, run) for all runs whose hash is ``known``."""

    def scan(words: Column) -> Column:
        run = lambda i: [F.get(words, i + k) for k in range(GRAM)]
        places = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.array().cast("array<int>"))
        hits = F.filter(places, lambda i: known(F.xxhash64(*run(i))))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.transform(hits, lambda i: F.struct(i.alias("place"), F.concat_ws(" ", *run(i)).alias("run"))).alias("runs"),
        )

    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), SEPARATORS), lambda w: w != "")
    return _let(words, scan)


def licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Licence mentions of every row, with the id column first.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    on the phrases, word for word; ``labels`` with those of notices too;
    ``score``, the largest share found of any template.  Word places count
    from 0 and are null without a phrase; label lists are then empty strings.
    A null text is empty; repeated rows each get their row.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        template_runs(phrases, notices), "run string, at int, template int, label string, exact boolean, runs int, telling boolean"
    )
    words = F.split("run", " ")
    hashes = [r[0] for r in templates.select(F.xxhash64(*(words[k] for k in range(GRAM)))).distinct().collect()]
    scanned = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            _known_runs(F.col(text_col), lambda h: h.isin(hashes)).alias("found"),
        ).select("id", "row", "found.*"),
        "licences",
    )
    votes = (
        scanned.select("row", F.explode("runs").alias("hit"))
        .select("row", "hit.*")
        .join(templates, "run")
        .groupBy("row", "template", "label", "exact", "runs", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(
            F.collect_set("at").alias("at"),
            F.min("place").alias("start"),
            F.max("place").alias("end"),
            F.max("telling").alias("telling"),
        )
    )
    whole = votes.where(F.col("exact") & (F.size("at") == F.col("runs")))
    base = whole.groupBy("row").agg(
        F.count(F.lit(1)).alias("n_base"),
        F.min("diagonal").cast("long").alias("first_word"),
        F.max("diagonal").cast("long").alias("last_word"),
        F.collect_set("label").alias("base_labels"),
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    spans = (
        votes.where("not exact")
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "runs", "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("covered"),
            (F.max("end") - F.min("start") + 1).alias("length"),
            F.max("telling").alias("telling"),
        )
        .withColumn("cover", F.col("covered") / F.col("runs"))
        .where(F.col("telling") & (F.col("cover") >= MIN_COVER) & (F.col("length") <= 2 * F.col("runs")))
    )
    more = spans.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("cover").alias("cover"))
    listed = lambda *sets: F.array_join(
        F.array_sort(F.array_distinct(F.concat(*(F.coalesce(s, F.array().cast("array<string>")) for s in sets)))), ","
    )
    return scanned.select("id", "row", "n_words").join(base, "row", "left").join(more, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        listed(F.col("base_labels")).alias("base_labels"),
        listed(F.col("base_labels"), F.col("more")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
