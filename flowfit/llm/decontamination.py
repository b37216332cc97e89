"""Finding benchmark questions in documents, also with changed parameters.

Numbers, names and units are replaced by placeholders, so that a question
keeps its template when its parameters change.  Windows of the template are
hashed and joined with those of the benchmark; windows that match at one
offset, or at neighbouring ones where words were added or left out, form a
passage.  A passage counts if it covers enough of the question and its
parameters were replaced consistently: each value of the question by one
value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowfit.llm.common import let, saved

UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "kmh", "mph", "miles", "feet", "inches",
         "pounds", "metres", "meters", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "years",
         "euros", "dollars", "percent")
NAME = r"(?<=[\p{L},;]\s)(\p{Lu}\p{Ll}+)"
OPENING = r"(?<![\p{L}@])(\p{Lu}\p{Ll}+)"
# A group repeated by *+ is matched in a loop; by * alone, each repetition takes
# a part of the thread's stack, which long lists of names or numbers exhaust.
TOKEN = r"@\p{L}+(?:\s@\p{L}+)*+|<?\p{L}+|\d+(?:[.,]\d+)*+"
WORD = r"\p{L}+|\d+(?:[.,]\d+)*+"
STOP = r"[^\p{L}\d]*?[.!?\n]"
SHIFT = 3


def _marked(text: Column) -> Column:
    """Lower-case words and numbers of a text without punctuation.  Capitalised
    words inside a sentence are taken for a name, which is one word with ``@``
    before each part; those that open a sentence are marked ``<``."""
    names = F.regexp_replace(F.coalesce(text, F.lit("")), NAME, "@$1")
    return F.regexp_extract_all(F.lower(F.regexp_replace(names, OPENING, "<$1")), F.lit(TOKEN), F.lit(0))


def _opened(marked: Column, names: Column | None = None) -> Column:
    """Words without ``<``; those that are among ``names`` become names."""
    def word(w: Column) -> Column:
        bare = F.substring(w, 2, 2 ** 31 - 1)
        if names is None:
            return F.when(w.startswith("<"), bare).otherwise(w)
        name = F.concat(F.lit("@"), bare)
        return F.when(~w.startswith("<"), w).when(F.array_contains(names, name), name).otherwise(bare)

    return F.transform(marked, word)


def _names(marked: Column) -> Column:
    found = F.filter(marked, lambda w: w.startswith("@"))
    return F.array_distinct(F.split(F.array_join(found, " "), r"\s"))


def tokens(text: Column) -> Column:
    """Words and numbers of a text, names marked ``@``.  A capitalised word that
    opens a sentence is a name if the text also has it inside a sentence."""
    return let(_marked(text), lambda m: let(_names(m), lambda names: _opened(m, names)))


def template(words: Column) -> Column:
    """Placeholders ``0`` for numbers, ``@`` for names and ``%`` for units
    after a number; other words as they are.  Digits and ``@`` sort before
    all letters, so one comparison tells them apart."""
    after_number = lambda i: (i > 0) & (F.get(words, i - 1) < ":")
    return F.transform(words, lambda w, i: F.when(w < ":", "0").when(w < "A", "@")
                       .when(w.isin(*UNITS) & after_number(i), "%").otherwise(w))


def _hashes(words: Column, width: int) -> Column:
    """Hashes of the template's windows.  One of placeholders alone would fit
    any list of numbers or names, so its values are hashed instead."""
    def window(t: Column, i: Column) -> Column:
        whole = F.slice(t, i, width)
        listed = (F.get(t, i - 1) < "A") & (F.array_max(whole) < "A")
        return F.when(listed, F.xxhash64(F.slice(words, i, width))).otherwise(F.xxhash64(whole))

    return let(template(words), lambda t: F.when(
        F.size(t) >= width, F.transform(F.sequence(F.lit(1), F.size(t) - width + 1), lambda i: window(t, i))))


def windows(text: Column, width: int) -> Column:
    """Hashes of all windows of ``width`` template tokens, in order."""
    return let(tokens(text), lambda words: _hashes(words, width))


def _readings(text: Column, width: int) -> Column:
    """For each window its hashes: with the words that open sentences as they
    are and, if that differs, as names.  Whether such a word is a name can turn
    on text around the question, so both are looked up."""
    def both(plain: Column, named: Column) -> Column:
        return F.when(plain == named, F.transform(_hashes(plain, width), lambda h: F.array(h))).otherwise(F.transform(
            F.arrays_zip(_hashes(plain, width).alias("a"), _hashes(named, width).alias("b")),
            lambda w: F.array_distinct(F.array(w["a"], w["b"]))))

    return let(_marked(text), lambda m: let(_opened(m), lambda plain: let(
        let(_names(m), lambda names: _opened(m, names)), lambda named: both(plain, named))))


def _bare(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), "\n\t\r@", "   ")


def _consistent(question: Column, passage: Column, parts: Column, width: int) -> Column:
    """Whether every parameter of the question stands for one value of the
    passage.  ``parts`` holds the windows found at each offset; where several
    offsets fit a word, the one with most windows counts."""
    covered = lambda part: F.array_distinct(F.flatten(F.transform(
        part["items"], lambda i: F.sequence(i, i + width - 1))))
    none = F.array()
    aligned = F.aggregate(
        F.reverse(F.array_sort(F.transform(parts, lambda p: F.struct(
            F.size(p["items"]).alias("n"), p["position"].alias("position"), p["items"].alias("items"))))),
        F.struct(none.cast("array<int>").alias("seen"), none.cast("array<struct<q:int,p:int>>").alias("pairs")),
        lambda done, part: let(F.array_except(covered(part), done["seen"]), lambda new: F.struct(
            F.concat(done["seen"], new).alias("seen"),
            F.concat(done["pairs"], F.transform(new, lambda i: F.struct(
                i.alias("q"), (i + part["position"]).alias("p")))).alias("pairs"))))["pairs"]
    value = lambda words, i: F.translate(F.get(words, i), "@", "")
    slots = let(template(question), lambda t: F.transform(
        F.filter(aligned, lambda s: F.get(t, s["q"]).isin("0", "@", "%")),
        lambda s: F.struct(F.get(t, s["q"]).alias("t"), value(question, s["q"]).alias("q"), value(passage, s["p"]).alias("p"))))
    return let(slots, lambda s: F.size(F.array_distinct(s)) == F.size(F.array_distinct(
        F.transform(s, lambda x: F.struct(x["t"], x["q"])))))


def _standing_alone(text: Column, size: int) -> Column:
    """For every word of a text, the hash of ``size`` words from there on if
    they are whole sentences or lines, and null otherwise."""
    ends = lambda word: word.rlike(r"[.!?\n]$")
    run = lambda words, i: F.regexp_extract_all(F.array_join(F.slice(words, i, size), " "), F.lit(WORD), F.lit(0))
    text = F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"))
    return let(F.regexp_extract_all(text, F.lit(f"(?:{WORD})(?:{STOP})?"), F.lit(0)), lambda words: F.when(
        F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.when(
            ends(F.get(words, i + size - 2)) & ((i == 1) | ends(F.get(words, i - 2))), F.xxhash64(run(words, i))))))


def _short_items(docs: DataFrame, benchmark: DataFrame, width: int, broadcast_rows: int) -> DataFrame | None:
    """Where items of fewer than ``width`` words stand alone in ``docs``, word
    for word; None if there are no such items."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    items = saved(benchmark.select("item_id", words.alias("words")).where(F.size("words").between(1, width - 1))
                  .select("item_id", F.size("words").alias("size"), F.xxhash64("words").alias("window")).distinct())
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    found = None
    for size in sizes:
        runs = docs.select("doc_id", F.posexplode(_standing_alone(F.col("text"), size)).alias("position", "window"))
        found = runs if found is None else found.unionByName(runs)
    if found is None:
        return None
    return (found.where(F.col("window").isNotNull())
            .join(F.broadcast(items) if items.count() <= broadcast_rows else items, "window")
            .select("doc_id", "item_id", "position", F.lit(1.0).alias("coverage"), F.lit(True).alias("verbatim")).distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, coverage: float = 0.8,
                 broadcast_rows: int = 1_000_000) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that restate an item of
    ``benchmark`` (``item_id``, ``text``).

    Returns doc_id, item_id, position (of the passage's first word),
    coverage (share of the item's windows found, at least ``coverage``) and
    verbatim (no parameter differs).  A list of numbers or names is found only
    with the same values.  Items with fewer than ``width`` words say too little
    to recognise them inside a sentence: they are found word for word, as whole
    sentences or lines.  Null texts count as empty.  Rows that repeat a document
    or an item are reported once; rows that share an id, or have none, are
    searched one by one and reported with that id.

    The benchmark's windows are broadcast if there are at most
    ``broadcast_rows`` of them, and shuffled otherwise.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    known = saved(benchmark.select("item_id", "text").distinct()
                  .select("item_id", F.xxhash64("text").alias("version"), tokens(F.col("text")).alias("question"),
                          F.posexplode(windows(F.col("text"), width)).alias("item_at", "window")))
    sought = known.select("item_id", "version", "item_at", "window")
    if known.count() <= broadcast_rows:
        sought = F.broadcast(sought)
    found = (docs.select("doc_id", "row", F.posexplode(_readings(F.col("text"), width)).alias("at", "readings"))
             .select("doc_id", "row", "at", F.explode("readings").alias("window")).join(sought, "window")
             .groupBy("doc_id", "row", "item_id", "version", (F.col("at") - F.col("item_at")).alias("position"))
             .agg(F.sort_array(F.collect_set("item_at")).alias("items")))
    item = Window.partitionBy("doc_id", "row", "item_id", "version").orderBy("position").rangeBetween(-SHIFT, SHIFT)
    found = (found.withColumn("parts", F.collect_list(F.struct("position", "items")).over(item))
             .withColumn("n", F.size(F.array_distinct(F.flatten("parts.items"))))
             .withColumn("rank", F.struct("n", F.size("items").alias("own"), (-F.col("position")).alias("early")))
             .withColumn("best", F.max("rank").over(item)).where(F.col("rank") == F.col("best")))
    items = known.groupBy("item_id", "version", "question").agg(F.count(F.lit(1)).alias("windows"))
    passages = saved(found.join(items, ["item_id", "version"]).withColumn("coverage", F.col("n") / F.col("windows"))
                     .where(F.col("coverage") >= coverage))

    named = passages.select("row").distinct()
    named = F.broadcast(named) if named.count() <= broadcast_rows else named
    texts = docs.withColumnRenamed("doc_id", "text_id").join(named, "row")
    first = F.array_min(F.transform("parts", lambda p: F.struct(p["items"][0].alias("item"), p["position"].alias("position"))))
    start = F.greatest(F.col("position"), F.lit(0))
    found = (passages.join(texts, "row").where(F.col("doc_id").eqNullSafe(F.col("text_id")))
            .withColumn("words", tokens(F.col("text")))
            .where(_consistent(F.col("question"), F.col("words"), F.col("parts"), width))
            .withColumn("position", first["position"])
            .select("doc_id", "item_id", "position", "coverage",
                    (_bare(F.slice("question", start - F.col("position") + 1, F.size("question")))
                     == _bare(F.slice("words", start + 1, F.size("question")))).alias("verbatim")).distinct())
    short = _short_items(docs, benchmark, width, broadcast_rows)
    return found if short is None else found.unionByName(short).distinct()
