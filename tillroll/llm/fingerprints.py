"""Document fingerprints from the words that follow common words (SpotSigs).

Common words such as "the" or "und" are spread evenly over running text but
rare in menus and lists. The first content words after each of them form a
short chain, and the set of chains is the document's fingerprint. The start
of a text counts as a common word too, so every text with words has a chain.
Where common words are rare, as in lists, code and other languages, further
chains begin at words that are chosen by their hash, whatever the language.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

# Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from had has have he in is it of on or she that the this to was were which with "
    "au aux avec ce cette dans des du elle en est et il la le les par pas pour qui sont sur un une "
    "auf das dem den der des die ein eine einer es für ist im mit nicht sich sie und von war zu "
    "al como con del el los las lo más no para por que se su una y"
).split()
CHAIN = 2
# One in so many of the words that no common word is near begins a chain as well.
HASHED_SHARE = 3
# Sets whose sizes differ more than this aren't compared: their likeness is below it and counts as 0.
LEAST_LIKENESS = 0.02
# Ranges of ids that are sorted separately to find each document's successor.
RANGES = 200
_ANCHOR = r"(?<![\p{L}\p{N}])(?:" + "|".join(sorted(set(ANCHORS))) + r")(?![\p{L}\p{N}])"


def chains(text: Column) -> Column:
    """Sorted distinct hashes of a text's chains; empty for a null or wordless text."""
    stretches = F.split(F.lower(F.coalesce(text, F.lit(""))), _ANCHOR, -1)
    words = F.filter(F.transform(stretches, lambda s: F.regexp_extract_all(s, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))), lambda w: F.size(w) > 0)

    def of_stretch(w: Column) -> Column:
        def begins(k: Column) -> Column:
            return (k == 0) | ((k >= CHAIN) & (F.pmod(F.xxhash64(F.get(w, k)), F.lit(HASHED_SHARE)) == 0))

        places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), begins)
        return F.transform(places, lambda k: F.concat_ws(" ", *(F.get(w, k + n) for n in range(CHAIN))))

    plain = F.flatten(F.transform(words, of_stretch))
    return F.array_sort(F.array_distinct(F.transform(plain, lambda s: F.shiftrightunsigned(F.xxhash64(s), 24))))


def written_fingerprint(found: Column) -> Column:
    """A fingerprint as text: the hashes of its chains in ascending order, ten hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h)), 10, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of chains, 1 for two empty ones.

    It is at most the ratio of the sizes, so sets of very different sizes aren't intersected.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, F.lit(1.0))
        .when(small < large * LEAST_LIKENESS, F.lit(0.0))
        .otherwise(shared / (small + large - shared))
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of ``columns`` of the document with the next higher ``doc_id``.

    After the last document comes the first. Ids are cut into ranges of equal
    numbers of documents, each range is sorted by itself, and only the first
    document of each range is looked up from the range before.
    """
    shares = [k / RANGES for k in range(1, RANGES)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    ranged = docs.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    order = Window.partitionBy("range").orderBy("doc_id")
    rows = ranged.withColumn("next", F.lead(F.struct(*columns)).over(order))
    firsts = [tuple(r) for r in ranged.groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()]
    follows = {a: first for (a, _), (_, first) in zip(firsts, [*firsts[1:], *firsts[:1]], strict=True) if first is not None}
    if not follows:
        return rows.drop("range")
    spark = docs.sparkSession
    ids = spark.createDataFrame(list(follows.items()), "range int, first long")
    heads = docs.where(F.col("doc_id").isin(list(follows.values()))).select(F.col("doc_id").alias("first"), F.struct(*columns).alias("head"))
    heads = F.broadcast(ids.join(heads, "first").drop("first"))  # one document per range at most
    return rows.join(heads, "range", "left").withColumn("next", F.coalesce("next", "head")).drop("range", "head")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has its last quarter replaced by the beginning of the next
    document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness to the
    edited text) and ``near_next`` (likeness to the next document). A null
    text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("chains", chains(F.col("text"))), ["text", "chains"])
    n = F.length("text")
    moved = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - moved), F.substr(F.col("next.text"), F.lit(1), moved))
    rows = rows.select("doc_id", n.alias("n_chars"), edited.alias("edited"), "chains", F.col("next.chains").alias("next_chains"))
    rows = rows.withColumn("edited_chains", chains(F.col("edited")))
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written_fingerprint(F.col("chains")).alias("fingerprint"),
        written_fingerprint(F.col("edited_chains")).alias("edited_fingerprint"),
        likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        likeness(F.col("chains"), F.col("next_chains")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text of ``documents``, and how well they tell edits from other texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
