"""Document fingerprints from the words that tell documents apart (I-Match).

A lexicon keeps the words whose document frequency lies within a band: words in
most documents say little, and very rare ones are often typing errors. A
fingerprint has one hash for each of several randomised subsets of the lexicon.

Each subset is the end of a chain: a random half of the words, a half of these,
and so on. A text is hashed on the smallest lexicon of the chain that still
holds one of its words. So long and short texts alike depend on one or a few
words in each subset, and an edited text keeps many of its hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipment_analytics.llm.groups import stored

#: Hashes in a fingerprint, each of 8 hexadecimal digits.
SUBSETS = 24
#: A text with fewer words of the lexicon is known by all its words.
_LEAST_TERMS = 8
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), _SEPARATORS)), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def build_lexicon(documents: DataFrame, least: float = 0.001, most: float = 0.05) -> DataFrame:
    """Hashed ``term`` of every word in a share of ``documents(text)`` from ``least`` to ``most``.

    A word in up to ten documents is never too common. The lexicon has at most
    ``1 / least`` times as many words as a document has distinct words on
    average, however many documents there are.
    """
    share = F.col("documents") / F.lit(max(1, documents.count()))
    counted = documents.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    return stored(counted.filter((share >= least) & ((share <= most) | (F.col("documents") <= 10))).select("term"), "lexicon")


def _hashes(terms: str) -> Column:
    """One hash for each subset. Random ranks halve the lexicon wherever their highest bit falls by one place."""
    return F.expr(f"""
        transform(sequence(1, {SUBSETS}), subset ->
          transform(array(transform({terms}, term -> xxhash64(term, subset) & {2**63 - 1})), ranks ->
            transform(array(array_min(ranks)), lowest ->
              xxhash64(array_sort(filter(ranks, rank -> (rank ^ lowest) < lowest))))[0])[0])
    """)


def fingerprint_texts(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` with a ``fingerprint`` in place of ``text``.

    Equal texts get equal fingerprints, and a null text counts as empty. A text
    with few or no words of the lexicon, such as one of a large family of
    copies, is known by all its words, and one without words by itself. Every
    row comes back, repeated ones too; an input column ``fingerprint`` is
    replaced. Input already partitioned by ``doc_id`` is not shuffled again.
    """
    text = F.coalesce("text", F.lit(""))
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("text", "fingerprint")])
    texts = documents.select(F.col("doc_id").alias("__doc"), F.xxhash64(text).alias("__text"), rest.alias("__row"), _terms(text).alias("__terms"))
    words = texts.select("__doc", "__text", "__row", F.posexplode_outer("__terms").alias("__at", "term"))
    # The other columns stay on the first word of a text only.
    words = words.select("__doc", "__text", "term", F.when(F.coalesce("__at", F.lit(0)) == 0, F.col("__row")).alias("__row"))
    known = words.join(F.broadcast(lexicon.select("term", F.lit(True).alias("__known"))), "term", "left")
    grouped = known.groupBy("__doc", "__text").agg(
        F.collect_set(F.when(F.col("__known"), F.col("term"))).alias("inside"),
        F.collect_set(F.when(F.col("__known").isNull(), F.col("term"))).alias("outside"),
        F.collect_list("__row").alias("rows"),
    )
    every = F.concat("inside", "outside")
    terms = F.when(F.size("inside") >= _LEAST_TERMS, F.col("inside")).when(F.size(every) > 0, every).otherwise(F.array("__text"))
    pieces = F.transform("hashes", lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0"))
    printed = grouped.select("rows", terms.alias("terms")).select("rows", _hashes("terms").alias("hashes"))
    return printed.select(F.lower(F.array_join(pieces, "")).alias("fingerprint"), F.explode("rows").alias("row")).select("row.*", "fingerprint")


def likeness(left: Column, right: Column) -> Column:
    """The share of subsets, from 0 to 1, on which two fingerprints agree."""
    same = [(F.substring(left, 8 * i + 1, 8) == F.substring(right, 8 * i + 1, 8)).cast("int") for i in range(SUBSETS)]
    return sum(same[1:], same[0]) / F.lit(float(SUBSETS))
