"""Short fingerprints of documents, whose likeness estimates that of the texts.

A text is the set of its five-word shingles. Each shingle is hashed once and falls
into one of ``BINS`` bins by the top bits of its hash; a bin keeps its smallest
hash, of which only the lowest eight bits are stored. A bin without a shingle takes
the value of the first filled bin in a random order of its own, so that alike texts
fill their empty bins alike. The share of equal bins, less those that are equal by
chance, estimates the Jaccard similarity of the two sets.

All of this is built from Spark's own functions over the words of one row.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.tables import SPACES, read, whole_text

SHINGLE = 5
BINS = 256
#: Bits of a bin's hash that are kept, and below the bin's number in a full hash.
KEPT_BITS = 8
HASH_BITS = 56
#: Documents of neighbouring ids that are handled together, and the most such groups.
BUCKET_ROWS = 1_000
MOST_BUCKETS = 1 << 20
#: Points at which the distribution of the ids is measured.
QUANTILES = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column) -> Column:
    """A hash of every run of five words; fewer words are one run."""
    words = F.transform(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), SPACES), lambda word: F.xxhash64(word))
    return _let(
        words,
        lambda all_words: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(all_words) - SHINGLE, F.lit(0))),
            lambda at: F.xxhash64(*(F.get(all_words, at + k) for k in range(SHINGLE))),
        ),
    )


def _lowest_of_bins(hashes: Column) -> Column:
    """The kept bits of each bin's smallest hash, null for a bin without any.

    Every bin also gets the largest hash that it can hold, as a mark; where the mark
    comes first, the bin is empty.
    """
    last = (1 << HASH_BITS) - 1
    marks = F.array(*(F.lit(((number - BINS // 2) << HASH_BITS) | last) for number in range(BINS)))
    lowest = _let(
        F.sort_array(F.concat(hashes, marks)),
        lambda found: F.filter(
            found,
            lambda value, at: (at == 0) | (F.shiftright(value, HASH_BITS) != F.shiftright(F.get(found, at - 1), HASH_BITS)),
        ),
    )
    kept = (1 << KEPT_BITS) - 1
    return F.transform(
        lowest,
        lambda value: F.when(value.bitwiseAND(F.lit(last)) != last, value.bitwiseAND(F.lit(kept)).cast("int")),
    )


def _densified(bins: Column) -> Column:
    """Give each empty bin the value of the first filled one in its own order of bins.

    The order of bin i is start(i) + n * step(i), n = 1, 2 ... With an odd step it
    reaches every bin, so at most ``BINS`` rounds fill all; most texts need a few.
    """
    order = random.Random(BINS)
    starts = F.array(*(F.lit(order.randrange(BINS)) for _ in range(BINS)))
    steps = F.array(*(F.lit(order.randrange(1, BINS, 2)) for _ in range(BINS)))

    def state(now: Column) -> Column:
        return F.struct(now.alias("bins"), F.exists(now, F.isnull).alias("open"))

    def filled(first: Column) -> Column:
        def fill(so_far: Column, turn: Column) -> Column:
            def value(current: Column, i: Column) -> Column:
                place = (F.get(starts, i) + turn * F.get(steps, i)).bitwiseAND(F.lit(BINS - 1))
                return F.coalesce(current, F.get(first, place))

            return F.when(so_far["open"], _let(F.transform(so_far["bins"], value), state)).otherwise(so_far)

        return F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), state(first), fill, lambda last: last["bins"])

    return _let(bins, filled)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text that isn't null: one number from 0 to 255 per bin.

    White space separates words, which are compared unchanged. Blank texts are one
    empty word, and alike.
    """
    return _densified(_lowest_of_bins(shingle_hashes(text)))


def packed(bins: Column) -> Column:
    """A fingerprint as text, two hexadecimal digits per bin."""
    return F.array_join(F.transform(bins, lambda value: F.substring(F.hex(value + (1 << KEPT_BITS)), 2, 2)), "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprints' texts, from 0 to 1.

    Different hashes agree in their kept bits once in 256 cases; that share is taken out.
    """
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / BINS
    by_chance = 1 / (1 << KEPT_BITS)
    return F.greatest((equal - by_chance) / (1 - by_chance), F.lit(0.0))


def _bucket(docs: DataFrame, key: Column) -> Column:
    """Ranges of ``key`` with about ``BUCKET_ROWS`` rows each, numbered in order.

    A key's rank is estimated on a line between the quantiles around it.
    """
    points = F.percentile_approx(key, [n / QUANTILES for n in range(QUANTILES + 1)], 10_000)
    rows, points = docs.agg(F.count("*"), points).first()
    bounds = sorted(set(points or []))
    size = max(BUCKET_ROWS, rows // MOST_BUCKETS)
    share = rows / max(1, len(bounds) - 1) / size
    bucket = F.lit(0.0)
    if len(bounds) > 1:
        below = F.size(F.filter(F.array(*map(F.lit, bounds[1:-1])), lambda bound: bound <= key))
        low = F.get(F.array(*map(F.lit, bounds[:-1])), below).cast("double")
        high = F.get(F.array(*map(F.lit, bounds[1:])), below).cast("double")
        within = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (key.cast("double") - low) / (high - low)))
        bucket = (below + within) * share
    return F.floor(bucket).cast("long")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in buckets, each with one more row for what follows its last.

    Documents follow each other by descending doc_id, rows without one come last, and
    after the last comes the first. Adds bucket, ``guest`` (1 for the row that belongs to another
    bucket, else 0), ``key`` and ``tie``, by which the rows of a bucket are ordered.
    """
    docs = docs.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    docs = docs.withColumn("bucket", _bucket(docs, F.col("key")))
    heads = docs.groupBy("bucket").agg(F.max("key").alias("head"))
    onwards = Window.orderBy(F.desc("bucket"))
    whole = onwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = F.coalesce(F.lead("head").over(onwards), F.first("head").over(whole))
    guests = heads.select(follows.alias("key"), F.col("bucket").alias("host"))
    places = F.array(F.struct("bucket", F.lit(0).alias("guest")), F.struct(F.col("host").alias("bucket"), F.lit(1).alias("guest")))
    return (
        docs.join(F.broadcast(guests), "key", "left")
        .withColumn("place", F.explode(F.filter(places, lambda place: place["bucket"].isNotNull())))
        .select("doc_id", "text", "place.*", "key", F.xxhash64("text").alias("tie"))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of an edited version.

    The edited text has the last half of its characters replaced by as many from the
    start of the next document, by descending doc_id (after the last, the first).

    Returns one row per row of ``docs``: doc_id, n_chars, edited (the edited text),
    fingerprint and edited_fingerprint, near_edited and near_next, the likeness to the
    edited text and to the next document.

    Null texts count as empty. Of rows with the same doc_id, the order is fixed by a
    hash of their text. A single document follows itself. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    onwards = Window.partitionBy("bucket").orderBy("guest", F.desc("key"), "tie")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)
    )
    return (
        with_next(docs)
        .withColumn("next_text", F.lead("text").over(onwards))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("bins", fingerprint(F.col("text")))
        .withColumn("next_bins", F.lead("bins").over(onwards))
        .where("guest = 0")
        .withColumn("edited_bins", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            "edited",
            packed(F.col("bins")).alias("fingerprint"),
            packed(F.col("edited_bins")).alias("edited_fingerprint"),
            likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
            likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and how like it an edited text and the next document are."""
    found = fingerprint_documents(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
