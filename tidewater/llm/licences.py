"""Scanning documents for paragraphs that state a licence.

A licence statement is short and may stand anywhere in a paragraph, so each word
that licences commonly use is read with the words around it. A multinomial
logistic regression over the n-grams of such a passage tells which licence family
it states, another licence (``unknown``), or none. A family counts only if its
probability passes a limit, set on wordings that the model has not seen so that
licences of no listed family rarely get a family's name, and if the passage is
like one of the family's templates. Comparison gives most weight to the words
that few families share.

The model learns from statements and mentions that are put together from the
lists below, amid words of a bounded number of documents. Case, punctuation, line
ends and comment signs don't matter.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import let
from tidewater.sources.tables import read_table

# Templates: the names that statements use for each family.
NAMES: dict[str, tuple[str, ...]] = {
    "mit": ("mit license", "mit", "expat license", "x11 license"),
    "apache-2.0": ("apache license version 2.0", "apache license 2.0", "apache license", "apache 2.0", "apache software license"),
    "gpl": ("gnu general public license", "gnu general public license version 3", "gpl", "gpl v3", "gplv2", "gplv3", "gpl 2.0", "gpl 3.0", "gnu gpl"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "lgpl", "lgpl v3", "lgplv2.1", "lgplv3", "lgpl 2.1", "gnu lgpl"),
    "agpl": ("gnu affero general public license", "agpl", "agpl v3", "agplv3", "agpl 3.0", "gnu agpl"),
    "bsd": ("bsd license", "bsd", "bsd 3 clause", "bsd 2 clause", "bsd 3 clause license", "new bsd license", "simplified bsd license", "3 clause bsd license"),
    "isc": ("isc license", "isc"),
    "mpl-2.0": ("mozilla public license", "mozilla public license v 2.0", "mozilla public license version 2.0", "mpl 2.0", "mpl"),
    "epl": ("eclipse public license", "eclipse public license v 2.0", "epl 2.0", "epl"),
    "boost": ("boost software license", "boost software license version 1.0", "bsl 1.0"),
    "zlib": ("zlib license", "zlib", "zlib libpng license"),
    "artistic": ("artistic license", "artistic license 2.0"),
    "unlicense": ("unlicense",),
    "wtfpl": ("wtfpl",),
    "gfdl": ("gnu free documentation license", "gfdl"),
    "cc0": ("cc0", "cc0 1.0", "creative commons zero", "cc0 1.0 universal"),
    "cc-by": ("cc by", "cc by 4.0", "cc by 3.0", "creative commons attribution", "creative commons attribution 4.0", "creative commons attribution 4.0 international license"),
    "cc-by-sa": ("cc by sa", "cc by sa 4.0", "cc by sa 3.0", "creative commons attribution sharealike", "creative commons attribution share alike 4.0"),
    "cc-by-nd": ("cc by nd", "cc by nd 4.0", "creative commons attribution noderivatives", "creative commons attribution no derivatives 4.0"),
    "cc-by-nc": ("cc by nc", "cc by nc 4.0", "cc by nc sa 4.0", "cc by nc nd 4.0", "creative commons attribution noncommercial", "creative commons attribution non commercial 4.0"),
    "public-domain": ("public domain",),
}
# Templates: words that only a family's own notice has.
NOTICES: dict[str, tuple[str, ...]] = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee",),
    "boost": ("permission is hereby granted free of charge to any person or organization obtaining a copy",),
    "zlib": ("permission is granted to anyone to use this software for any purpose including commercial applications",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "all-rights-reserved": ("all rights reserved", "all rights are reserved"),
}
# Licences of no listed family. The model learns from the first half; its limit is set with the second.
OTHERS = (
    "european union public license", "open database license", "odbl", "python software foundation license", "academic free license", "cddl",
    "sil open font license", "server side public license", "elastic license", "php license", "vim license", "cecill license",
    "eupl", "microsoft public license", "ms pl", "common development and distribution license", "business source license", "postgresql license",
    "open software license", "ofl 1.1", "sspl", "ncsa license", "psf license", "open government license",
)

# How licences are stated and how they are only mentioned.
STATED = (
    "NAME", "license NAME", "spdx license identifier NAME", "NAME licensed", "released under the NAME", "released under NAME", "licensed under the NAME",
    "licensed under NAME", "this work is licensed under a NAME", "this project is licensed under the terms of the NAME", "is NAME licensed",
    "distributed under the NAME", "this file is distributed under the terms of the NAME version 2 or later", "published under the NAME",
    "text is available under NAME", "available under the NAME", "made available under the terms of the NAME", "provided under the NAME", "shared under the NAME",
    "this source code form is subject to the terms of the NAME", "use of this source code is governed by a NAME", "covered by the NAME", "dual licensed under NAME",
    "shared by the writers under the NAME", "photo licensed under NAME", "redistribute it and or modify it under the terms of the NAME as published by the free software foundation",
    "licensed under the NAME the license you may not use this file except in compliance", "you can use this under the NAME", "the license is NAME",
    "you should have received a copy of the NAME along with this program", "see the NAME for more details", "the code is NAME", "is under the NAME",
)
STATED_DOMAIN = (
    "released into the NAME", "dedicated to the NAME", "placed in the NAME", "this work is in the NAME", "this file is in the NAME", "has released this text into the NAME",
    "the authors have put this in the NAME", "the authors have released their work into the NAME", "was released to the NAME", "is in the NAME", "NAME",
)
MENTIONED = (
    "the NAME is a short text", "they wrote about the NAME", "the history of the NAME", "wrote at length about the history of the NAME", "a talk on the NAME and others",
    "why did they choose the NAME", "compared with the NAME", "the NAME was written by lawyers", "many people have read the NAME", "a court discussed the NAME",
    "it is not compatible with the NAME", "questions about the NAME", "what does the NAME say", "the difference between the NAME and", "an article on the NAME",
    "critics of the NAME", "the first version of the NAME appeared", "before the NAME there was", "unlike the NAME", "the NAME in general", "what NAME means",
    "this essay explains why NAME is an outdated phrase", "the phrase NAME is old", "the words NAME were printed on", "why NAME matters", "works enter the NAME after seventy years",
    "explains the NAME", "this book describes the NAME", "the meaning of NAME", "he asked whether NAME applies", "the term NAME has no legal force", "debate about NAME",
)
PLAIN = (
    "my driving license was renewed", "a fishing license costs ten", "the license fee went up", "his license was taken away", "she has a license to teach", "poetic license",
    "the shop lost its license to sell", "a table was reserved for them", "seats are reserved for guests", "he is a reserved man", "we asked for permission to enter",
    "permission was refused", "without permission of the owner", "the domain of the function", "a domain name", "his domain was large", "the cat is under the table",
    "under the bridge", "under the new rule", "it was sold under another name", "the town came under attack", "in terms of cost", "the terms of the contract", "on good terms",
    "copies were distributed under the door", "the money is available under certain conditions", "released under pressure", "published under a false name", "covered by snow",
    "house of commons", "redistribution of land", "the redistribution of wealth", "the license plate was covered", "the general public was in the library", "send it cc to me",
)

# Words around which passages are read, and what any text that has one and states a licence contains.
ANCHOR = r"^(?:.*licens.*|reserved|permission|redistribution|unencumbered|domain|under|spdx|[al]?gpl.*|bsd|cc0?|commons|wtfpl|gfdl)$"
PIECES = ("licen", "reserved", "permission", "redistribution", "unencumbered", "domain", "spdx", "gpl", "bsd", "cc0", "cc by", "cc-by", "commons", "wtfpl", "gfdl")
VERBS = ("released", "distributed", "available", "published", "provided", "covered", "shared", "offered")
BEFORE, AFTER, NEAR = 8, 14, 5

NONE, UNKNOWN = "none", "unknown"
FAMILIES = sorted({*NAMES, *NOTICES})
CLASSES = [NONE, UNKNOWN, *FAMILIES]
BACKGROUND_ROWS = 500
TERMS = 1 << 13
# The share of unseen licences of no listed family that may pass for a listed one, and the least likeness to a template.
MISNAMED = 0.01
LIKENESS = 0.7


def _normal(text: Column) -> Column:
    """Lower-case words and numbers with one space between them, whatever else stood there."""
    spaced = F.btrim(F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}.]|\.(?!\p{N}))+", " "))
    return F.regexp_replace(spaced, "licence", "license")


def _may_state(text: Column) -> Column:
    """Whether a text has a word that licence statements use; few texts do, and only those are read closely."""
    has = lambda t, pieces: reduce(Column.__or__, [F.contains(t, F.lit(p)) for p in pieces])
    return let(F.lower(text), lambda t: has(t, PIECES) | (F.contains(t, F.lit("under")) & has(t, VERBS)))


def _grams(words: Column, longest: int) -> Column:
    """Runs of one to ``longest`` words."""
    run = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.array_join(F.slice(words, i, F.lit(n)), " "))
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(F.size(words) >= n, run(n)).otherwise(none) for n in range(1, longest + 1)])


def _passages(rows: DataFrame, within: Column | None = None) -> DataFrame:
    """For each anchor word in ``_words``: ``_passage``, the words around it, and ``_grams``, with those close to it marked."""
    places = F.filter(F.sequence(F.lit(1), F.size("_words")), lambda i: F.get("_words", i - 1).rlike(ANCHOR))
    rows = rows.withColumn("_at", F.explode(places))
    if within is not None:
        rows = rows.where(within)
    around = lambda before, after: F.slice("_words", F.greatest(F.col("_at") - before, F.lit(1)), F.least(F.col("_at") - 1, F.lit(before)) + after + 1)
    rows = rows.withColumn("_passage", around(BEFORE, AFTER)).withColumn("_near", around(NEAR, NEAR))
    close = F.transform(_grams(F.col("_near"), 3), lambda g: F.concat(F.lit("~"), g))
    return rows.withColumn("_grams", F.concat(_grams(F.col("_passage"), 2), close)).drop("_words", "_near")


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` for each paragraph, with ``paragraph_no``, the line it begins on, and ``paragraph``; blank lines part paragraphs."""
    lines = lambda text: F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    blank = r"[ \t\r\x0b\x0c]*"
    parts = docs.withColumn("_parts", F.split("text", rf"\n{blank}\n"))
    parts = parts.select(*docs.columns, "_parts", F.posexplode("_parts").alias("_at", "paragraph")).where(F.btrim("paragraph", F.lit(" \t\r\n\x0b\x0c")) != "")
    # Two line ends part neighbours; a further one is left at the head of the next.
    before = F.aggregate(F.slice("_parts", F.lit(1), F.col("_at")), F.lit(1), lambda n, part: n + lines(part) + 2)
    return parts.select(*docs.columns, (before + F.col("paragraph").rlike(rf"\A{blank}\n").cast("int")).alias("paragraph_no"), "paragraph")


def examples(words: list[str], others: tuple[str, ...], seed: int, mixed: float) -> list[tuple[str, str, int, int]]:
    """Labelled wordings ``(label, text, first word, last word)``, each amid other words; ``mixed`` is the share that another statement follows."""
    draw = random.Random(seed)
    some = lambda most: [draw.choice(words) for _ in range(draw.randint(0, most))]
    invented = lambda: " ".join([*(draw.choice(words) for _ in range(draw.randint(1, 2))), draw.choice(["license", "public license", "license 2.0", "1.1", ""])]).strip()
    fill = lambda frame, name: frame.replace("NAME", name)
    made: list[tuple[str, str]] = []
    for family, names in NAMES.items():
        frames = STATED_DOMAIN if family == "public-domain" else STATED
        for frame in frames:
            made += [(family, fill(frame, name)) for name in (names if len(names) < 3 else draw.sample(names, 3)) for _ in range(-(-6 // len(names)) if len(names) < 3 else 1)]
        made += [(NONE, fill(frame, draw.choice(names))) for frame in MENTIONED]
    for family, notices in NOTICES.items():
        made += [(family, notice) for notice in notices for _ in range(40)]
    for frame in MENTIONED:
        made += [(NONE, fill(frame, name)) for name in ("all rights reserved", "public domain", draw.choice(others), invented()) for _ in range(3)]
    for frame in STATED[1:]:
        made += [(UNKNOWN, fill(frame, name)) for name in (*others, *(invented() for _ in range(12)))]
    made += [(NONE, text) for text in PLAIN for _ in range(20)]
    stated = [text for label, text in made if label != NONE]
    rows = []
    for label, text in made:
        before, after = some(BEFORE), some(AFTER)
        if label != NONE and draw.random() < mixed:
            after = [*some(4), *draw.choice(stated).split()]
        rows.append((label, " ".join([*before, text, *after]), len(before) + 1, len(before) + len(text.split())))
    return rows


def train(docs: DataFrame, background_rows: int = BACKGROUND_ROWS) -> tuple[PipelineModel, float]:
    """Fit the classifier and set the limit for naming a family; words of up to ``background_rows`` documents stand around the examples."""
    spark = docs.sparkSession
    plain = docs.where(~_may_state(F.col("text"))).select(F.array_distinct(F.split(_normal(F.col("text")), " ")).alias("words"))
    words = sorted({w for row in plain.take(background_rows) for w in row.words if w}) or ["and"]

    def table(others: tuple[str, ...], seed: int, mixed: float) -> DataFrame:
        rows = spark.createDataFrame(examples(words, others, seed, mixed), "class string, text string, first int, last int").coalesce(1)
        label = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("class")) - 1
        rows = rows.select("class", label.cast("double").alias("label"), "first", "last", F.split("text", " ").alias("_words"))
        return _passages(rows, F.col("_at").between(F.col("first"), F.col("last"))).select("class", "label", "_grams")

    half = len(OTHERS) // 2
    known = table(OTHERS[:half], 29, 0.15).persist()
    terms = CountVectorizer(inputCol="_grams", outputCol="features", vocabSize=TERMS, minDF=5, binary=True).fit(known)
    classifier = LogisticRegression(family="multinomial", regParam=3e-4, maxIter=40).fit(terms.transform(known))
    known.unpersist()
    model = PipelineModel([terms, classifier])
    unseen = _judged(model, table(OTHERS[half:], 31, 0.0).where(F.col("class") == UNKNOWN))
    limit = unseen.agg(F.percentile("_best.p", F.lit(1 - MISNAMED))).first()[0]
    return model, min(max(limit, 0.3), 0.9)


def _judged(model: PipelineModel, passages: DataFrame) -> DataFrame:
    """Add ``_none``, the probability that a passage states no licence, and ``_best``, the likeliest family with its probability among licences."""
    scored = model.transform(passages).withColumn("_p", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")
    chance = lambda i: F.get("_p", F.lit(i))
    licence = F.greatest(1 - chance(0), F.lit(1e-9))
    best = F.greatest(*[F.struct((chance(CLASSES.index(f)) / licence).alias("p"), F.lit(f).alias("family")) for f in FAMILIES])
    return scored.select("*", chance(0).alias("_none"), best.alias("_best")).drop("_p")


def template_table(spark: SparkSession) -> DataFrame:
    """``family, templates``: the n-grams of each template with their weights, which sum to 1; n-grams of many families weigh little."""
    grams = lambda t: {" ".join(t[i : i + n]) for n in (1, 2) for i in range(len(t) - n + 1)}
    texts = {f: [grams(t.split()) for t in (*NAMES.get(f, ()), *NOTICES.get(f, ()))] for f in FAMILIES}
    families = Counter(g for templates in texts.values() for g in set().union(*templates))
    weight = lambda g: math.log((len(FAMILIES) + 1) / families[g])
    rows = [(f, [[(g, weight(g) / sum(map(weight, t))) for g in sorted(t)] for t in templates]) for f, templates in texts.items()]
    return spark.createDataFrame(rows, "family string, templates array<array<struct<gram:string,weight:double>>>")


def _likeness(templates: Column, grams: Column) -> Column:
    """The greatest share of a template that a passage holds."""
    held = lambda t: F.aggregate(t, F.lit(0.0), lambda sum_, g: sum_ + F.when(F.array_contains(grams, g["gram"]), g["weight"]).otherwise(0.0))
    return F.array_max(F.transform(templates, held))


def find_licences(docs: DataFrame, background_rows: int = BACKGROUND_ROWS) -> DataFrame:
    """Licence paragraphs of documents ``(doc_id, text, ...)``.

    Returns ``doc_id, paragraph_no, family, certainty, wording``, once for each
    family that a paragraph states: ``paragraph_no`` is the line on which the
    paragraph begins, certainty the classifier's and wording the words around the
    statement. A paragraph that states a licence, but none of a listed family, has
    one row with the family ``unknown``. NULL, empty and blank texts have no
    paragraphs; equal rows give equal findings each.
    """
    model, limit = train(docs, background_rows)
    candidates = docs.select("doc_id", "text").where(_may_state(F.col("text"))).withColumn("_row", F.monotonically_increasing_id())
    paragraphs = paragraphs_of(candidates).where(_may_state(F.col("paragraph")))
    words = paragraphs.select("_row", "doc_id", "paragraph_no", F.split(_normal(F.col("paragraph")), " ").alias("_words"))
    stated = _judged(model, _passages(words)).where("_none < 0.5").withColumn("family", F.col("_best.family"))
    compared = stated.join(F.broadcast(template_table(docs.sparkSession)), "family")
    sure = (F.col("_best.p") >= limit) & (_likeness(F.col("templates"), F.col("_grams")) >= LIKENESS)
    found = compared.select(
        "_row", "doc_id", "paragraph_no", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.struct(((1 - F.col("_none")) * F.when(sure, F.col("_best.p")).otherwise(1.0)).alias("certainty"), F.array_join("_passage", " ").alias("wording")).alias("_best"),
    )
    best = found.groupBy("_row", "doc_id", "paragraph_no").agg(*[F.max(F.when(F.col("family") == f, F.col("_best"))).alias(f) for f in CLASSES[1:]])
    # Words around a named licence may look like a further, unknown one.
    listed = F.filter(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f"`{f}`").alias("best")) for f in FAMILIES]), lambda x: x["best"].isNotNull())
    other = F.array(F.struct(F.lit(UNKNOWN).alias("family"), F.col(UNKNOWN).alias("best")))
    rows = best.select("doc_id", "paragraph_no", F.explode(F.when(F.size(listed) > 0, listed).otherwise(other)).alias("_found"))
    return rows.select("doc_id", "paragraph_no", "_found.family", "_found.best.certainty", "_found.best.wording")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of ``documents`` that states a licence, with its family."""
    return find_licences(read_table(spark, tables_dir, "documents"))
