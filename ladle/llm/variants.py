"""Spelling variants: words one letter apart, each led back to the spelling that is far more common."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.llm.batches import quoted, slices, strings_of, text_buffers
from ladle.llm.storage import stored
from ladle.llm.words import marked_runs, range_hashes

_LATIN = 0xC3  # first UTF-8 byte of the letters U+00C0 to U+00FF, and of no others
PARTS = 8


def _letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, and how often each occurs."""
    data, offsets = text_buffers(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    latin = data == _LATIN
    letters = (data >= 97) & (data <= 122) | latin
    letters[1:] |= latin[:-1]
    starts, ends = marked_runs(letters, offsets)
    _, first, counts = np.unique(range_hashes(data, starts, ends), return_index=True, return_counts=True)
    return strings_of(data, starts[first], ends[first]), counts


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each ``word`` of the texts and its number of occurrences ``n``.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are put in lower case. Null and empty texts have
    none. Words are counted within each batch first, so a frequent word reaches the shuffle as a few rows.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch, 0):
                words, counts = _letter_runs(part.column(0))
                yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], ["word", "n"])

    found = docs.select(quoted(text).cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letter_parts(words: DataFrame, parts: int) -> list[str]:
    """Deal the letters of the alphabet into ``parts`` about equally frequent in the words.

    Only the alphabet comes to the driver: some ninety letters for words of :func:`count_words`.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    dealt, load = [""] * parts, [0] * parts
    for row in letters.orderBy(F.desc("count"), "letter").collect():
        least = load.index(min(load))
        dealt[least] += row.letter
        load[least] += row["count"]
    return dealt


def _close_bags(bags: DataFrame, parts: list[str]) -> DataFrame:
    """Pairs ``a`` < ``b`` of letter bags whose binary vectors differ in one or two places.

    A bag is a binary vector with a place for each letter and repeat. Two places lie in at most two of the parts, so such bags
    agree on what is left without some pair of parts: that, and the pair, is the signature to join on.
    """
    left_out = [a + b for a, b in combinations(parts, 2)]
    signatures = F.array(*[F.struct(F.lit(i).alias("pair"), F.translate("bag", out, "").alias("rest"))
                           for i, out in enumerate(left_out)])
    signed = bags.select("bag", F.explode(signatures).alias("s")).select("bag", "s.*")
    a, b = signed.withColumnRenamed("bag", "a"), signed.withColumnRenamed("bag", "b")
    size = F.abs(F.length("a") - F.length("b"))
    # One or two letters to take out or put in lead from the one sorted bag to the other.
    near = (F.col("a") < F.col("b")) & (size <= 1) & (F.levenshtein("a", "b", 2) >= 0)
    return a.join(b, ["pair", "rest"]).where(near).select("a", "b").distinct()


def _halves(word: Column, half: Column) -> Column:
    """The first and the last ``half`` letters; words one letter apart share one of them for half of the shorter word."""
    return F.array(F.concat(F.lit("<"), F.left(word, half)), F.concat(F.lit(">"), F.right(word, half)))


def _near_words(words: DataFrame, parts: int) -> DataFrame:
    """Every word with each word one inserted, deleted or replaced letter away (``other``) and that one's count."""
    bags = stored(words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("bag")), "letter-bags")
    pairs = _close_bags(bags.select("bag").distinct(), _letter_parts(words, parts))
    half = F.floor(F.least(F.length("a"), F.length("b")) / 2).cast("int")
    left = pairs.join(bags.withColumnRenamed("bag", "a"), "a").select(
        "b", F.col("word").alias("left"), F.col("n").alias("left n"), F.explode(_halves(F.col("word"), half)).alias("half"))
    size = F.length("word")
    both = F.array_union(_halves(F.col("word"), F.floor(size / 2).cast("int")), _halves(F.col("word"), F.floor((size - 1) / 2).cast("int")))
    right = bags.select(F.col("bag").alias("b"), F.col("word").alias("right"), F.col("n").alias("right n"), F.explode(both).alias("half"))
    found = left.join(right, ["b", "half"]).where(F.levenshtein("left", "right", 1) == 1).select(
        "left", "left n", "right", "right n").distinct()
    ends = [F.struct(F.col(x).alias("word"), F.col(y).alias("other"), F.col(f"{y} n").alias("other_n"))
            for x, y in (("left", "right"), ("right", "left"))]
    return found.select(F.explode(F.array(*ends)).alias("e")).select("e.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one (``root``), twice as far with each step."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                             F.col("further").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(words: DataFrame, times: int = 5, parts: int = PARTS) -> DataFrame:
    """Lead each word back to a spelling one letter away that is at least ``times`` as frequent.

    ``words`` holds each ``word`` once, not null, with its count ``n``. Returns ``word``, ``form`` (the most frequent word near it, the
    smallest by code points among equals, if frequent enough, else null), ``root`` (the end of the chain of forms; the word
    itself without one), ``n``, ``n_near`` (how many words are near) and ``form_n``. Near words are one inserted, deleted or replaced
    letter apart. No words give no rows.

    Candidates come from exact signatures of letter bags (:func:`_close_bags`), so no near word is missed. Words with the same
    letters share a bag and are joined by half of their letters, so a large bag doesn't meet another one whole.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    near = _near_words(words, parts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "near-words")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
