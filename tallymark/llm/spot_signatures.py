"""Fingerprinting documents by spot signatures, in built-in functions only.

Common words such as articles mark running text, and are rare in menus, tables and banners. A
signature is such an anchor with the chain of content words that follows it, and a document's
fingerprint is the set of its signatures (Theobald et al., "SpotSigs: Robust and Efficient Near
Duplicate Detection in Large Web Collections", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm import set_linking
from tallymark.llm.frames import (
    deduplicate_by_doc_id,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from tallymark.operators.graphs import star_components

# English, German, French and Spanish articles and auxiliary verbs.
ANCHORS = """
    the a an is are was were be can will have has do
    der die das ein eine ist sind
    le la les un une est
    el los las una es
""".split()
# The other function words of those languages, which a chain passes over.
FUNCTION_WORDS = """
    of and or to in on at by for from with as it that this
    und von zu mit im auf für den dem des als sich nicht
    de du et en au dans par pour avec que qui pas
    y del con por para se
""".split()
CHAIN_LENGTH = 3
SIGNATURE_BITS = 48


def spot_signatures(text: Column) -> Column:
    """The distinct signatures of a whole text, as a sorted array of 48-bit numbers.

    Case and punctuation do not count. The start of a text is an anchor too, and chains are shorter
    at its end. If a text has no anchor word, a chain starts at every content word. A text without
    words, where null counts as empty, is its own single signature. So the array is never empty.
    """
    text = F.coalesce(text, F.lit(""))

    def is_common(word: Column) -> Column:
        return word.isin(*ANCHORS, *FUNCTION_WORDS, "")

    def signatures(words: Column, content: Column) -> Column:
        def chain(anchor: Column, first: Column) -> Column:
            return _signature(
                anchor, *(F.get(content, first + n) for n in range(CHAIN_LENGTH))
            )

        def at_anchor(place: Column, earlier_common_words: Column) -> Column:
            word = F.get(words, place)
            return F.when(word.isin(ANCHORS), chain(word, place - earlier_common_words))

        def completed(anchored: Column) -> Column:
            unanchored = F.transform(content, lambda _, place: chain(F.lit(""), place))
            return (
                F.when(
                    F.size(anchored) > 0,
                    F.array_append(anchored, chain(F.lit(""), F.lit(0))),
                )
                .when(F.size(content) > 0, unanchored)
                .otherwise(F.array(_signature(text)))
            )

        places = F.sequence(F.lit(0), F.size(words) - 1)
        common_places = F.filter(places, lambda place: is_common(F.get(words, place)))
        return _let(F.array_compact(F.transform(common_places, at_anchor)), completed)

    def of_words(words: Column) -> Column:
        content = F.filter(words, lambda word: ~is_common(word))
        return _let(content, lambda bound: signatures(words, bound))

    split = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.sort_array(F.array_distinct(_let(split, of_words)))


def fingerprint(signatures: Column) -> Column:
    """Signatures as one string: each in base 36, with spaces between them."""
    digits = F.transform(
        signatures, lambda signature: F.conv(signature.cast("string"), 10, 36)
    )
    return F.array_join(digits, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two arrays of signatures."""
    common = F.size(F.array_intersect(left, right))
    return _let(common, lambda both: both / (F.size(left) + F.size(right) - both))


def compare_texts(rows: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with other text columns of the same row.

    For each column named in ``others`` this adds ``<name>_fingerprint``, and the likeness from
    0 to 1 as ``near_<name>``. Equal texts have equal fingerprints and a likeness of 1, and null
    counts as empty. Rows are handled one by one, so they may repeat or hold nulls anywhere. An
    empty table stays empty, and columns with the new names are replaced.
    """
    signatures = F.transform(F.array("text", *others), spot_signatures)

    def report(sets: Column) -> Column:
        fields = [fingerprint(sets[0]).alias("fingerprint")]
        for place, name in enumerate(others, 1):
            fields.append(fingerprint(sets[place]).alias(f"{name}_fingerprint"))
            fields.append(
                jaccard_similarity(sets[0], sets[place]).alias(f"near_{name}")
            )
        return F.struct(*fields)

    names = [
        column for name in others for column in (f"{name}_fingerprint", f"near_{name}")
    ]
    return with_struct_fields(rows, _let(signatures, report), "fingerprint", *names)


def fingerprint_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per ``doc_id`` a ``class_id``: the lowest id reached over likenesses of ``percent`` or more.

    Sets are partitioned by length so that a match lies in the same or a neighbouring partition.
    Within those, an inverted index on each set's rarest signatures yields the candidates, bounds
    from length and position prune them, and only the rest are compared. No match is lost.

    Null and empty texts form one class. Rows with a null id are left out, and rows that share an
    id are one document, with the greatest of their texts. An empty table gives no rows, and other
    columns are ignored.
    """
    set_linking.check_percent(percent)
    signed = deduplicate_by_doc_id(docs).withColumn(
        "elements", spot_signatures(F.col("text"))
    )
    digest = F.struct(F.xxhash64("elements"), F.xxhash64(F.lit(1), "elements"))
    sets = signed.withColumns(
        {"size": F.size("elements").cast("long"), "digest": digest}
    )
    distinct, copies = set_linking.deduplicate_sets(
        checkpoint_and_cleanup(sets.drop("text"))
    )

    def overlaps(pairs: DataFrame) -> DataFrame:
        a, b = (
            distinct.selectExpr(f"node AS {name}", f"elements AS set_{name}")
            for name in "ab"
        )
        overlap = F.size(F.array_intersect("set_a", "set_b")).alias("overlap")
        return (
            pairs.join(b, "b").join(a, "a").select(*set_linking.PAIR_COLUMNS, overlap)
        )

    index = _build_partitioned_index(
        set_linking.find_shared_elements(distinct), percent
    )
    labels = set_linking.find_linked_components(
        checkpoint_and_cleanup(index), overlaps, star_components, percent
    )
    class_id = F.coalesce("component", "node").alias("class_id")
    return copies.join(labels, "node", "left").select("doc_id", class_id)


def _build_partitioned_index(shared: DataFrame, percent: int) -> DataFrame:
    """Each set's prefix, filed under its own length partition and that of its shortest match."""
    shortest_match = set_linking.min_required_overlap(F.col("size"), percent)
    # A partition spans more than the lengths that can match, so a set never needs more than two.
    span = math.log(200 / percent)
    partitions = [
        F.floor(F.log(length) / span) for length in (F.col("size"), shortest_match)
    ]
    prefix = F.slice("ordered.element", 1, F.col("shared") - shortest_match + 1)
    return (
        shared.repartition("node")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("band", "element"))).alias("ordered"))
        .withColumn("shared", F.size("ordered"))
        .filter(F.col("shared") >= shortest_match)
        .select(
            "node",
            "size",
            "shared",
            F.posexplode(prefix).alias("position", "signature"),
        )
        .withColumn("partition", F.explode(F.array_distinct(F.array(*partitions))))
        .select(
            F.xxhash64("partition", "signature").alias("bucket"),
            *("node", "size", "shared"),
            (F.col("shared") - F.col("position")).cast("long").alias("rest"),
        )
    )


def _signature(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - SIGNATURE_BITS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, and not again for each element of a lambda."""
    return F.transform(F.array(value), body)[0]
