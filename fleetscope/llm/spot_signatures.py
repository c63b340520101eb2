"""Document fingerprints from spot signatures, with built-in functions only.

Common words occur all over running text but hardly in menus or listings. Each of them is
an anchor, and the chain of content words that follows it is one signature. A document's
set of signatures is its fingerprint: similar texts share most of them, wherever in the
text they stand. Sets are compared by Jaccard similarity, and only sets of similar
length can be alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import stored

#: Articles, prepositions, forms of "to be" and the like, one line for each language: English,
#: German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Polish, Turkish, Russian.
ANCHORS = """
a an and are be by for from in is it of on that the this to was with
auf das dem den der des die ein eine ist mit nicht und von zu
au dans de des du est et la le les pour que qui sur un une
con del el en es las los para por se una y
che della di gli il nel non per sono
ao da do dos em não os uma
aan dat een het niet op te van voor zijn
att av det ett för inte med och som till är
jest na nie od się w z że
bir bu da de için ile ve
в и из к на не о от по с у что это
"""
CHAIN = 3
#: Stands for a missing doc_id.
NO_ID = -(1 << 63)


def signatures(text: Column, anchors: str = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted distinct hashes of a text's signatures: array<long>, never null.

    A text without anchors has its single words and its whole sequence of words as
    signatures; one that is null or has no letter or digit has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(*sorted(set(anchors.split()))), "|").otherwise(w)), " ")
    # what stands before the first anchor follows none
    parts = F.slice(F.split(marked, r"\|"), 2, F.length(marked) + 1)
    found = F.filter(F.transform(parts, lambda p: F.substring_index(F.trim(p), " ", chain)), lambda p: p != "")
    plain = F.array_join(words, " ")
    whole = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.array_append(words, plain))
    return F.array_sort(F.array_distinct(F.transform(F.when(F.size(found) > 0, found).otherwise(whole), lambda p: F.xxhash64(p))))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    shared = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def fingerprint(found: Column) -> Column:
    """A digest of a signature set."""
    return F.sha2(F.array_join(F.transform(found, lambda x: F.hex(x)), " "), 256)


def _held(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read and do not compute again."""
    made = F.struct(*(c.alias(name) for name, c in columns.items()))
    return frame.select("*", F.explode(F.array(made)).alias("held")).select(*frame.columns, "held.*")


def following_ids(docs: DataFrame) -> DataFrame:
    """doc_id and next_id, the next larger doc_id; after the last comes the first.

    Ids are dealt out by range and kept; each range looks ahead by itself, and only the
    first id of each range is looked up from outside.
    """
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    ranges = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first"))
    around = Window.orderBy("part")  # one row for each range
    after = firsts.select("part", F.coalesce(F.lead("first").over(around), F.min("first").over(around)).alias("after"))
    ahead = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranges.withColumn("ahead", ahead).join(after, "part").select("doc_id", F.coalesce("ahead", "after").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of `docs` (doc_id, text) and of an edited text.

    In the edited text, the last half of the characters gives way to as many from the
    start of the next document by doc_id. Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, the likeness to the edited
    text's fingerprint and to the next document's. Null texts count as empty. Of rows that
    repeat a doc_id, the smallest text counts as the next one. Rows without doc_id have no
    next document, which counts as empty.
    """
    # Dealt out once, by a key that is never null, so that both sides read one shuffle; a
    # document's successor then travels to it by its id.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key")
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).repartition("key")
    first = texts.groupBy("key").agg(F.min("text").alias("next_text"))
    links = following_ids(docs).select(F.col("doc_id").alias("before"), F.coalesce("next_id", F.lit(NO_ID)).alias("key"))
    following = links.join(first, "key").select(F.coalesce("before", F.lit(NO_ID)).alias("key"), "next_text")
    rows = texts.join(following, "key", "left").withColumn("doc_id", F.nullif("key", F.lit(NO_ID)))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = _held(rows.withColumn("edited", edited), own=signatures(F.col("text")), changed=signatures(F.col("edited")), following=signatures(F.col("next_text")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def similar_fingerprints(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different signature sets that are alike, by fingerprint.

    Sets are partitioned by length so that alike ones are in the same or neighbouring
    partitions. In these, two sets meet only if they share one of their rarest
    signatures, of which alike sets have one in common. Copies are one set, and
    membership follows from each document's fingerprint. Texts without words take no part.
    """
    known = _held(docs.select("text"), found=signatures(F.col("text"))).where("size(found) > 0").select(fingerprint(F.col("found")).alias("id"), "found")
    sets = stored(known.groupBy("id").agg(F.first("found").alias("found")).withColumn("length", F.size("found")), "signature-sets")
    each = sets.select("id", "length", F.explode("found").alias("signature"))
    ranked = each.join(each.groupBy("signature").agg(F.count("*").alias("uses")), "signature")
    rarest = ranked.groupBy("id", "length").agg(F.sort_array(F.collect_list(F.struct("uses", "signature"))).alias("order"))
    some = F.slice("order", F.lit(1), (F.col("length") - F.ceil(similarity * F.col("length") - 1e-9) + 1).cast("int"))
    partition = F.floor(F.log(F.col("length")) / F.log(F.lit(1 / similarity)) + 1e-9)
    keys = rarest.select("id", "length", partition.alias("partition"), F.explode(some).alias("key")).select("id", "length", "partition", "key.signature")
    other = keys.select(F.col("id").alias("b"), F.col("length").alias("n"), F.explode(F.array(F.col("partition"), F.col("partition") - 1, F.col("partition") + 1)).alias("partition"), "signature")
    near = (F.col("a") < F.col("b")) & (F.least("length", "n") >= similarity * F.greatest("length", "n") - 1e-9)
    pairs = keys.withColumnRenamed("id", "a").join(other, ["partition", "signature"]).where(near).select("a", "b").distinct()
    sides = [sets.select(F.col("id").alias(x), F.col("found").alias(f"of_{x}")) for x in ("a", "b")]
    whole = reduce(lambda p, side: p.join(side, side.columns[0]), sides, pairs)
    return whole.select("a", "b", likeness(F.col("of_a"), F.col("of_b")).alias("likeness")).where(F.col("likeness") >= similarity)
