"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units
after a number turn into typed placeholders.  Windows of template words are hashed and
looked up among those of the benchmark.  Where a question has placeholders, its values
must map one to one onto those of the document, as they do when a question was
rewritten with other parameters.

Questions that are too short for this, or made up mostly of numbers and names, are looked
up word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise

WINDOW = 6
"""Template words in a window."""

LEAST_WORDS = 13
"""A leak repeats at least this many words in a row, or nearly all of a shorter question."""

MOST_BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms mph kmh pct percent "
    "usd eur gbp dollars euros pounds cents meters metres miles feet inches grams kilograms liters litres "
    "seconds minutes hours days weeks months years degrees"
).split()

_NUMBER, _NAME, _UNIT = "\u0001", "\u0002", "\u0003"


def marked_words(text: Column) -> Column:
    """The lower-case words of ``text``; a mark before a word says that it is a number,
    a name or a unit."""
    out = F.regexp_replace(text, r"(?<=[\p{Ll}\p{Nd},;:] )(?=\p{Lu})", _NAME)
    out = F.regexp_replace(out, r"(\p{Nd}+)", f" {_NUMBER}$1 ")
    out = F.lower(F.regexp_replace(out, rf"[^\p{{L}}\p{{M}}\p{{Nd}}{_NUMBER}{_NAME}]+", " "))
    out = F.regexp_replace(out, rf"({_NUMBER}\p{{Nd}}+) (?=(?:{'|'.join(UNITS)})(?: |$))", f"$1 {_UNIT}")
    return F.split(F.trim(out), " ")


def _template(words: Column) -> Column:
    """A hash for each word; all values of one kind of placeholder share theirs."""
    return F.transform(words, lambda w: F.xxhash64(F.when(w < "\u0004", F.substring(w, 1, 1)).otherwise(w)))


def _literal(words: Column) -> Column:
    """A hash for each word as it stands, whatever its mark."""
    bare = F.transform(words, lambda w: F.translate(w, _NUMBER + _NAME + _UNIT, ""))
    return F.transform(F.filter(bare, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(template: str, width: Column | int = WINDOW) -> Column:
    """A hash for each window of ``width`` words of the column ``template``, which must
    exist as such: an expression would be worked out again for every window."""
    return F.when(
        F.size(template) >= width,
        F.transform(F.sequence(F.lit(1), F.size(template) - width + 1), lambda i: F.xxhash64(F.slice(template, i, width))),
    )


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """(doc_id, item_id, n_windows, item_windows): the ``items`` (item_id, item_words,
    item_windows) whose words all stand in a row in ``texts``; None without such items.

    An item is found by its windows of literal words, all at their places.  One of fewer
    than ``WINDOW`` words is a single window."""
    index = items.select("item_id", "item_windows", _literal(F.col("item_words")).alias("words")).where(F.size("words") > 0)
    index = index.withColumn("width", F.least(F.size("words"), F.lit(WINDOW))).withColumn("whole", F.size("words") - F.col("width") + 1)
    index = index.select("item_id", "item_windows", "width", "whole", F.posexplode(_windows("words", F.col("width"))).alias("item_place", "window"))
    index = materialise(index, "whole-items")
    widths = {r["width"]: r["count"] for r in index.groupBy("width").count().collect()}
    if not widths:
        return None
    placed = [F.transform(_windows("words", width), lambda h, i: F.struct(i.alias("place"), h.alias("window"))) for width in sorted(widths)]
    return (
        texts.select("doc_id", _literal(marked_words(F.col("text"))).alias("words"))
        .select("doc_id", F.inline(F.flatten(F.array_compact(F.array(*placed)))))
        .join(F.broadcast(index) if sum(widths.values()) <= MOST_BROADCAST_WINDOWS else index, "window")
        .groupBy("doc_id", "item_id", "item_windows", "whole", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.size(F.collect_set("item_place")).alias("found"))
        .where("found = whole")
        .withColumn("item_windows", F.coalesce("item_windows", F.col("whole").cast("long")))
        .select("doc_id", "item_id", F.col("item_windows").cast("int").alias("n_windows"), "item_windows")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, n_windows, item_windows, item_words): the benchmark items found in
    ``docs``, how many of an item's windows the document holds, and the item's length.

    Windows made up mostly of placeholders are not looked up.  Items with so few others
    that none may be missing are also found by all their words in a row, which counts as
    all their windows; so even an item of one word is found wherever that word stands.
    NULL texts and items without a letter or digit match nothing.  Rows that share an id count as one
    document, repeated items as one item, and rows without an id are not reported.
    Other columns are not read.
    """
    items = benchmark.select(F.col(item).alias("item_id"), marked_words(F.col(item_text)).alias("item_words")).where("item_id IS NOT NULL")
    items = items.dropDuplicates(["item_id"])
    literal = lambda i: F.size(F.filter(F.slice("item_words", i + 1, WINDOW), lambda w: w >= "\u0004"))
    index = items.select("item_id", "item_words", _template(F.col("item_words")).alias("template"))
    index = index.select("item_id", "item_words", F.posexplode(_windows("template")).alias("item_place", "window"))
    index = materialise(
        index.where(literal(F.col("item_place")) * 2 > WINDOW).select("item_id", "item_place", "window"), "benchmark-windows"
    )
    sizes = index.groupBy("item_id").agg(F.count("*").alias("item_windows"))
    small = index.count() <= MOST_BROADCAST_WINDOWS

    texts = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    hits = (
        texts.select("doc_id", _template(marked_words(F.col("text"))).alias("template"))
        .select("doc_id", F.posexplode(_windows("template")).alias("place", "window"))
        .join(F.broadcast(index) if small else index, "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"))
    )
    needed = F.least(F.lit(LEAST_WORDS - WINDOW + 1), F.ceil(F.col("item_windows") * 0.8))
    enough = lambda found: (
        found.groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_windows"))
        .join(sizes, "item_id")
        .where(F.col("n_windows") >= needed)
    )
    hits = materialise(hits, "benchmark-hits")
    likely = hits.join(enough(hits).select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi")

    # Only questions with placeholders need the words of the documents again.
    items = items.withColumn("open", F.exists("item_words", lambda w: w < "\u0004"))
    checked = (
        likely.join(items.where("open"), "item_id")
        .join(texts, "doc_id")
        .withColumn("words", marked_words(F.col("text")))
        .withColumn("slots", _aligned_slots())
        .where(
            (F.size(F.array_distinct("slots")) == F.size(F.array_distinct("slots.mine")))
            & (F.size(F.array_distinct("slots")) == F.size(F.array_distinct("slots.theirs")))
        )
        .select("doc_id", "item_id", "places")
    )
    plain = likely.join(items.where("NOT open").select("item_id"), "item_id").select("doc_id", "item_id", "places")
    leaks = enough(plain.union(checked)).select("doc_id", "item_id", "n_windows", "item_windows")
    strict = items.join(sizes, "item_id", "left").where(F.col("item_windows").isNull() | (needed == F.col("item_windows")))
    whole = _whole_items(texts, strict)
    if whole is not None:
        most = [F.max(c).alias(c) for c in ("n_windows", "item_windows")]
        leaks = leaks.union(whole).groupBy("doc_id", "item_id").agg(*most)
    lengths = items.select("item_id", F.size(_literal(F.col("item_words"))).alias("item_words"))
    return leaks.join(lengths, "item_id").select("doc_id", "item_id", "n_windows", "item_windows", "item_words")


def _aligned_slots() -> Column:
    """The placeholder values of an item and of a document that lie at the same place of
    a matching window."""
    pairs = F.transform("item_words", lambda w, i: F.struct(w.alias("mine"), F.get("words", i + F.col("shift")).alias("theirs"), i.alias("at")))
    inside = lambda p: F.exists("places", lambda at: (p["at"] >= at) & (p["at"] < at + WINDOW))
    slots = F.filter(pairs, lambda p: (p["mine"] < "\u0004") & p["theirs"].isNotNull() & inside(p))
    return F.transform(slots, lambda p: F.struct(p["mine"].alias("mine"), p["theirs"].alias("theirs")))


def drop_leaks(docs: DataFrame, leaks: DataFrame, id: str = "doc_id", least_item_words: int = 5) -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` names for an item of at least
    ``least_item_words`` words.  Shorter items, such as a single common word, stand in any
    text, so holding one says nothing.  Rows without an id stay."""
    found = materialise(leaks.where(F.col("item_words") >= least_item_words).select(F.col("doc_id").alias("_leak_id")).distinct(), "leaks")
    return docs.join(found, F.col(id) == F.col("_leak_id"), "left_anti")
