"""Document fingerprints from spots: chains of content words after common words.

Boilerplate and lists hold few common words, so the spots of a text are mostly those
of its prose. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import checkpoint
from quarry.llm.components import connected_components

# Common words of English, French, German and Spanish.
ANCHORS = {
    "en": "the a an of to in and is was be that it for with on as by this are from at he they",
    "fr": "le la les de des du un une et est en que qui dans pour par sur avec pas au ce",
    "de": "der die das den dem und ist ein eine in zu von mit für auf nicht sich es im",
    "es": "el la los las de del un una y en que es por con para no se su al lo",
}
MAX_SKIPPED = 8


def signatures(text: Column, anchors: dict[str, str] = ANCHORS, chain: int = 2) -> Column:
    """Sorted distinct 64-bit hashes of a text's spots.

    Each anchor starts a spot: itself and the next ``chain`` words that are no
    anchors, with at most eight anchors skipped before each. Case, punctuation and
    white space don't count. A text without spots, such as a null or an empty one, has
    one signature made of all its words, so that only equal texts are alike.
    """
    listed = sorted({w for words in anchors.values() for w in words.split()})
    # Most words are longer than any anchor: one look at their length spares the list.
    common = f"(?=[^ ]{{1,{max(map(len, listed))}}}+ )(?:{'|'.join(listed)}) "
    spot = f"(?<= )(?=({common}" + " ".join([f"(?:{common}){{0,{MAX_SKIPPED}}}+(?!{common})[^ ]++"] * chain) + "))"
    words = F.concat(F.lit(" "), F.regexp_replace(
        F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spots = F.transform(F.array_distinct(F.regexp_extract_all(words, F.lit(spot), F.lit(1))),
                        lambda s: F.xxhash64(F.regexp_replace(s, f"(?<= ){common}", "")))
    whole = F.array(F.xxhash64(F.trim(F.regexp_replace(words, " +", " "))))
    return F.transform(F.array(spots), lambda s: F.when(F.size(s) > 0, F.array_sort(F.array_distinct(s)))
                       .otherwise(whole))[0]


def fingerprint(found: Column) -> Column:
    """32 hexadecimal digits that name a set of signatures."""
    return F.md5(F.array_join(found.cast("array<string>"), ",").cast("binary"))


def length_class(found: Column, least: float) -> Column:
    """Partition of a set by its length: sets at least ``least`` alike are at most one class apart."""
    return F.floor(F.log(F.size(found).cast("double")) / F.log(F.lit(1 / least)))


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1.

    Sets of such different length that they can't be ``least`` alike are not compared
    and get 0.
    """
    shared = F.size(F.array_intersect(a, b))
    near = F.abs(length_class(a, least) - length_class(b, least)) <= 1
    return F.when(near, shared / (F.size(a) + F.size(b) - shared)).otherwise(0.0)


def _rare_signatures(sets: DataFrame, least: float) -> DataFrame:
    """(name, length, signature): the rarest signatures of each set.

    Two sets that are ``least`` alike share one of these: each leaves out fewer
    signatures than they must have in common.
    """
    each = sets.select("name", F.size("found").alias("size"), length_class(F.col("found"), least).alias("length"),
                       F.explode("found").alias("signature"))
    counts = each.groupBy("signature").agg(F.count(F.lit(1)).alias("sets"))
    place = F.row_number().over(Window.partitionBy("name").orderBy("sets", "signature"))
    # The margin keeps a product such as 0.7 * 10 from being rounded up.
    return (each.join(counts, "signature").withColumn("place", place)
            .filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)
            .filter("sets > 1").select("name", "length", "signature"))


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of set names whose sets are at least ``least`` alike."""
    one, two = (sets.select(F.col("name").alias(c), F.col("found").alias(f"found_{c}")) for c in "ab")
    return (pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(one, "a").join(two, "b")
            .filter(likeness(F.col("found_a"), F.col("found_b"), least) >= least).select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """(id, class_id) for every document: near copies anywhere in ``docs`` share a class.

    Documents are linked if their signature sets have a Jaccard similarity of ``least``
    or more, and a class holds all that links connect. Equal sets are compared once.
    Sets meet by their rare signatures, within the same or neighbouring length classes.
    First each group of them is compared with one of its sets, which joins most of a
    large group of copies; then only sets of different classes are compared.
    """
    own = checkpoint(docs.select(id_col, signatures(F.col(text_col)).alias("found"))
                     .withColumn("name", fingerprint(F.col("found"))))
    sets = checkpoint(own.groupBy("name").agg(F.first("found").alias("found")))
    # A set stands in its own length class and, to meet shorter sets, in the one below.
    rare = checkpoint(_rare_signatures(sets, least).select(
        "name", "length", "signature", F.explode(F.array("length", F.col("length") - 1)).alias("part")))
    group = ["signature", "part"]
    first = rare.groupBy(*group).agg(F.min("name").alias("a"))
    links = checkpoint(_alike(rare.join(first, group).select("a", F.col("name").alias("b")), sets, least))
    joined = connected_components(links).toDF("name", "component")
    known = checkpoint(rare.join(joined, "name", "left").withColumn("component", F.coalesce("component", "name")))
    mixed = known.groupBy(*group).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    left = known.join(mixed.select(*group), group)
    one = left.filter("length = part").select(*group, F.col("name").alias("a"), F.col("component").alias("of_a"))
    two = left.select(*group, F.col("name").alias("b"), F.col("component").alias("of_b"))
    more = _alike(one.join(two, group).filter("of_a != of_b").select("a", "b"), sets, least)
    classes = connected_components(links.union(more)).toDF("name", "class_id")
    return own.join(classes, "name", "left").select(id_col, F.coalesce("class_id", "name").alias("class_id"))
