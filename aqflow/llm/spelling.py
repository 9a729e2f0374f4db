"""Groups spelling variants: words one edit away from a word that is much more common.

Signatures find the pairs.  A word's letters are a multiset, so a binary vector with one place for
each occurrence of each letter; one edit changes at most two of its places.  The letters are dealt
to a few parts, and a signature is the multiset without two of the parts: whichever parts an edit
touches, one signature stays the same in both words.  As an edit also leaves the first or the last
three letters alone, each signature comes with either.  Words are joined on equal signatures, and
the join keeps a pair only if exactly one edit lies between its words.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from aqflow.session import shared_dir

# Runs of letters that count as words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Parts the letters are dealt to; more parts make more but rarer signatures.
PARTS = 4
# Letters at either end that go with a signature; a word has at least twice as many.
ENDS = 3
# A word counts with this many letters and occurrences at least.
MIN_LETTERS = 6
MIN_COUNT = 5
# How many times as common the other spelling is.
TIMES = 5


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of letters in ``text``, with A-Z turned into a-z.  A null text has none."""
    capitals = "".join(map(chr, range(65, 91)))
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).select("doc_id", F.translate("word", capitals, capitals.lower()).alias("word"))


def _letter_parts(words: DataFrame, parts: int) -> list[str]:
    """The letters of all words, dealt so that the parts are about equally common."""
    # One row for each letter that occurs.
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").groupBy("letter").count().collect()
    dealt, sizes = [""] * parts, [0] * parts
    for letter, n in sorted(counts, key=lambda r: (-r[1], r[0])):
        i = sizes.index(min(sizes))
        dealt[i] += letter
        sizes[i] += n
    return dealt


def _signatures(word: Column, parts: list[str]) -> Column:
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    keys = []
    for i, pair in enumerate(combinations(parts, 2)):
        rest = F.translate(letters, "".join(pair), "")
        keys += [F.xxhash64(F.lit(2 * i), F.left(word, F.lit(ENDS)), rest), F.xxhash64(F.lit(2 * i + 1), F.right(word, F.lit(ENDS)), rest)]
    return F.array(*keys)


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``(word, n, near, near_n)``: both directions of all pairs of ``words(word, n)`` that one edit turns into each other.

    An edit inserts, deletes or replaces one letter.  Words are distinct and have ``2 * ENDS`` letters or more.
    """
    signed = words.select("word", "n", F.explode(_signatures(F.col("word"), _letter_parts(words, parts))).alias("key"))
    a, b = signed.alias("a"), signed.alias("b")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word")) & one_edit)
             .select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct())
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain in ``forms(word, form)``.

    Every round doubles the steps taken.  A form is ``TIMES`` as common as its word, so chains are short and never close.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(occurrences: DataFrame, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Every word of ``occurrences(word)`` with its more common spelling, if it has one.

    Words need ``MIN_LETTERS`` letters and ``min_count`` occurrences; null words are left out.  Returns
    ``word``; ``form``, the most common word one edit away (of equally common ones the first in code-point
    order) if it is at least ``times`` as common, else null; ``root``, the last word reached by following
    forms, the word itself without one; ``n``, its occurrences; ``n_near``, how many words lie one edit
    away; and ``form_n``.
    """
    shared_dir(occurrences.sparkSession)
    words = (occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .where((F.col("n") >= min_count) & (F.char_length("word") >= MIN_LETTERS)).checkpoint())
    near = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = near.select("word", "n_near", F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
