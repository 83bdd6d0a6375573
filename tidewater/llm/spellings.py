"""Groups rare spellings of a word with its common one.

Two words are near if they differ by one inserted, deleted or replaced code
point. They are found by asymmetric chunks: the shorter word of a pair gives its
two halves, the other one the grams that stand in those places, or one further on
where the edit may have shifted them. One edit leaves one of the halves as it was.
As many words share a half, the half with the edit is halved once more: one of
its quarters is unchanged too and is part of the chunk. A join on these chunks
finds every near pair, and an exact comparison in the join drops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

QUARTERS = 4


def _chunks(word: Column, length: Column, shift: int) -> Column:
    """For each quarter of words of ``length``, a hash of what an edit in it leaves, ``shift`` being how much longer ``word`` is."""
    half = F.floor(length / 2).cast("int")
    ends = [F.lit(0), F.floor(length / 4).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    left = lambda i: F.substring(word, F.lit(1), ends[i])
    right = lambda i: F.substring(word, ends[i + 1] + (1 + shift), length)
    return F.array(*[F.xxhash64(length, F.lit(i), left(i), right(i)) for i in range(QUARTERS)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, n, near, near_n`` of ``words (word, n)`` that differ by one edit, each in both directions.

    Words are distinct, not NULL and have four code points or more.
    """
    length = F.length("word")
    short = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_chunks(F.col("word"), length, 0)).alias("chunk"))
    grams = F.concat(_chunks(F.col("word"), length, 0), _chunks(F.col("word"), length - 1, 1))
    long = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(grams).alias("chunk"))
    # Of two words of one length, the lesser is the shorter one.
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = short.join(long, (short["chunk"] == long["chunk"]) & ordered & (F.levenshtein("a", "b", 1) == 1))
    pairs = stored(pairs.select("a", "a_n", "b", "b_n").distinct(), "near-words")
    return pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word, root`` for ``forms (word, form)``: the last word on the way from form to form.

    Each step doubles the length of way that is known. A form is ten times as
    frequent as its word, so ways have no more steps than ``most`` has digits.
    """
    known = 1
    while known < len(str(most)):
        further = forms.select(F.col("word").alias("form"), F.col("form").alias("_next"))
        forms = stored(forms.join(further, "form", "left").select("word", F.coalesce("_next", "form").alias("form")), "spelling-roots")
        known *= 2
    return forms.withColumnRenamed("form", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each word of ``words (word, n)``: ``word, n, n_near, form, form_n, root``.

    ``n_near`` counts its near words. ``form`` is the most frequent of them (ties:
    the first in code-point order) if it is ten times as frequent as the word or
    more, else NULL. ``root`` is the last word reached by going on from form to
    form, the word itself if it has none. Words are distinct and have four code
    points or more, and ``n`` is 1 or more; rows with a NULL word are left out.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).where("word IS NOT NULL"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    found = words.join(near, "word", "left")
    form_n = F.when(-F.col("_best.n") >= 10 * F.col("n"), -F.col("_best.n"))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(form_n.isNotNull(), F.col("_best.near")).alias("form"), form_n.alias("form_n"))
    found = stored(found, "spelling-forms")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"), most)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
