"""Find benchmark questions in documents, also with other numbers and names, or in capitals.

Texts are reduced to templates: numbers, the units after them, and names
(capitalised words inside a sentence) become typed placeholders, the rest is
lower-cased without punctuation.  In a second form names stay words, because
in capitals or titles every word looks like one.  Windows of five words of
both forms are hashed and joined.

A document holds an item if it has at least ``share`` of the item's windows and
one place there tells it consistently: equal slot values in the item are equal in the
document.  Each window aligns its own slots, so inserted words do no harm.  If nearly
all windows hold the item's own values, one that strays does not matter.  Windows of
placeholders alone count only with the item's own values.

Null and blank texts match nothing.  An item of fewer than five words is one
window of its own length; if it has only placeholders, its own words count instead.
Rows that share ``doc_id`` are judged by their own texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.llm.columns import let, windows, words

WIDTH = 5
#: Share of an item's windows that must hold its own values to pass without consistent slots.
VERBATIM = 0.9
NUMBER, UNIT, NAME = "#", "~", "@"
#: Marks after which a capital letter says nothing.
MARKS = ".:!?"
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|inch|inches|feet|foot|yards?|miles?|met(?:er|re)s?|kilomet(?:er|re)s?|mg|g|kg|t|lbs?|oz|grams?|kilograms?|pounds?"
    "|tons?|ml|l|lit(?:er|re)s?|gallons?|s|sec|min|h|seconds?|minutes?|hours?|days?|weeks?|months?|years?|km/h|mph|dollars?|euros?|cents?|percent|degrees?"
)
#: Benchmark windows up to this number (12 bytes each) are sent to every executor; more are joined by shuffling.
BROADCAST_WINDOWS = 2_000_000


def _plain(text: Column) -> Column:
    """Without punctuation except ``MARKS``, which tell names from first words."""
    return F.translate(text, ",;\"()[]{}*_`“”„«»", "")


def _measured(text: Column) -> Column:
    """With placeholders for numbers and units."""
    numbers = F.regexp_replace(_plain(text), rf"\d(?:[^\x20\x09-\x0D]*[^\x20\x09-\x0D{MARKS}])?", NUMBER)
    return F.regexp_replace(numbers, rf"{NUMBER} (?i:{UNITS})(?![^\x20\x09-\x0D{MARKS}])", f"{NUMBER} {UNIT}")


def _lowered(text: Column) -> Column:
    return words(F.translate(F.lower(text), MARKS, ""))


def _named(measured: Column) -> Column:
    return F.regexp_replace(measured, rf"\p{{Lu}}(?<=[\p{{L}}{NUMBER}{UNIT}] .)[\p{{L}}'’-]*", NAME)


def template_words(text: Column) -> Column:
    return _lowered(_named(_measured(text)))


def raw_words(text: Column) -> Column:
    """The lower-case words behind the template words, one for one."""
    return F.filter(F.transform(words(F.lower(_plain(text))), lambda w: F.rtrim(w, F.lit(MARKS))), lambda w: w != "")


def _hashed(found: Column) -> Column:
    return F.transform(found, lambda w: F.xxhash64(w))


def _both(text: Column, widths: list[int]) -> Column:
    """Arrays of window hashes, for each width with and without names as placeholders; null where these are equal."""
    def arrays(forms):
        others = lambda n: F.zip_with(windows(forms.words, n), windows(forms.template, n), lambda w, t: F.when(w != t, w))
        return F.array(*[a for n in widths for a in (windows(forms.template, n), others(n))])

    return let(_measured(text), lambda m: let(
        F.struct(_hashed(_lowered(_named(m))).alias("template"), _hashed(_lowered(m)).alias("words")), arrays))


def _item_windows(items: DataFrame) -> DataFrame:
    """(item, at, window), and ``width`` of the window."""
    template = template_words(F.col("item_text"))
    bare = (F.size(template) < WIDTH) & F.forall(template, lambda t: t.isin(NUMBER, UNIT, NAME))
    hashes = F.when(bare, F.array(windows(_hashed(raw_words(F.col("item_text"))), WIDTH))).otherwise(_both(F.col("item_text"), [WIDTH]))
    return items.select("item", F.least(F.size(template), F.lit(WIDTH)).alias("width"), F.explode(hashes).alias("hashes")).select(
        "item", "width", F.posexplode("hashes").alias("at", "window")).where("window is not null")


def _document_windows(documents: DataFrame, short: list[int]) -> DataFrame:
    """(doc, doc_at, window) for windows of WIDTH words and of the ``short`` widths."""
    text = F.col("text")
    hashes = _both(text, [WIDTH, *short])
    if short:
        hashes = F.concat(hashes, let(_hashed(raw_words(text)), lambda w: F.array(*[windows(w, n) for n in short])))
    return documents.select(_document(), F.explode(hashes).alias("hashes")).select(
        "doc", F.posexplode("hashes").alias("doc_at", "window")).where("window is not null")


def _document() -> Column:
    return F.xxhash64("doc_id", F.lit("|"), "text").alias("doc")


def _places(found: DataFrame, enough: DataFrame, share: float) -> DataFrame:
    """(doc, item, place, at, shift): the windows of each place where a document may tell an item.

    A place is a shift that more windows have than any other less than an item's length
    away.  Of each window the copy nearest to it counts.  The best place takes windows from the whole
    document, the others from their surroundings, of which they need enough.
    """
    key = ["doc", "item"]
    found = found.join(enough, key).select(*key, "n_windows", "at", "shift").distinct()
    shifts = found.groupBy(*key, "n_windows", "shift").agg(F.struct(F.count("*").alias("n"), (-F.col("shift")).alias("back")).alias("rank"))
    near = Window.partitionBy(*key).orderBy(F.col("shift") / F.col("n_windows")).rangeBetween(-1, 1)
    places = (
        shifts.select(*key, F.col("shift").alias("place"), "rank", F.max("rank").over(near).alias("top"), F.max("rank").over(Window.partitionBy(*key)).alias("best"))
        .where("rank = top").select(*key, "place", (F.col("rank") == F.col("best")).alias("best")))
    away = F.abs(F.col("shift") - F.col("place"))
    chosen = (
        found.join(places, key).where(F.col("best") | (away <= F.col("n_windows")))
        .groupBy(*key, "place", "best", "n_windows", "at").agg(F.min_by("shift", F.struct(away, "shift")).alias("shift")))
    held = F.count("*").over(Window.partitionBy(*key, "place"))
    return chosen.withColumn("held", held).where(F.col("best") | (F.col("held") >= share * F.col("n_windows"))).select(*key, "place", "at", "shift")


def leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item (item_id, text) found in it.

    Returns doc_id, text_hash (xxhash64 of the text), item_id, coverage (share
    of the item's windows), n_slots and same_slots (whether the slots also hold
    the item's own values, in any case).
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text")).distinct().withColumn("item", F.xxhash64("item_id", "item_text"))
    item_windows = workspace.materialize(_item_windows(items))
    sizes = item_windows.groupBy("item").agg((F.max("at") + 1).alias("n_windows"))
    short = sorted(r.width for r in item_windows.where(F.col("width") < WIDTH).select("width").distinct().collect())
    wanted = item_windows.drop("width")
    if item_windows.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    found = workspace.materialize(
        _document_windows(documents, short).join(wanted, "window")
        .select("doc", "item", "at", (F.col("doc_at") - F.col("at")).alias("shift")))
    key = ["doc", "item"]
    enough = workspace.materialize(
        found.groupBy(*key, "at").agg(F.lit(1).alias("one")).groupBy(*key).agg(F.count("*").alias("n"))
        .join(sizes, "item").where(F.col("n") >= share * F.col("n_windows"))
        .select(*key, "n_windows", (F.col("n") / F.col("n_windows")).alias("coverage")))
    places = _places(found, enough.drop("coverage"), share).groupBy(*key).agg(F.collect_list(F.struct("place", "at", "shift")).alias("windows"))
    texts = documents.select(_document(), "doc_id", "text").join(enough.select("doc").distinct(), "doc").dropDuplicates(["doc"])
    names = texts.select("doc", "doc_id", F.xxhash64("text").alias("text_hash"))

    def slots(s):
        """Each window with (at, item value, document value) of its slots."""
        slot = lambda w, k: F.struct(
            (w.at + k).alias("slot"), F.get(s.item, w.at + k).alias("item_value"), F.get(s.doc, w.at + k + w.shift).alias("doc_value"))
        kinds = lambda w, k: F.get(s.template, w.at + k).isin(NUMBER, UNIT, NAME)
        return F.transform(s.windows, lambda w: F.struct(w.place.alias("place"), F.transform(
            F.filter(F.array(*[F.lit(k) for k in range(WIDTH)]), lambda k: kinds(w, k)), lambda k: slot(w, k)).alias("slots")))

    both = F.struct(
        template_words(F.col("item_text")).alias("template"), raw_words(F.col("item_text")).alias("item"), raw_words(F.col("text")).alias("doc"), "windows")
    told = workspace.materialize(places.join(items, "item").join(texts, "doc").select(*key, F.inline(let(both, slots))))
    place = [*key, "place"]
    same = F.forall("slots", lambda x: x.item_value == x.doc_value)
    # A window of nothing but placeholders is in every table of numbers; it only tells the item if the values agree.
    own = told.groupBy(*place).agg(F.count_if(same).alias("n_own"), F.count_if(same | (F.size("slots") < WIDTH)).alias("n_telling"))
    # A slot that two windows align differently may hold either value.
    values = (
        told.select(*place, F.inline("slots")).groupBy(*place, "item_value", "slot").agg(F.collect_set("doc_value").alias("may"))
        .groupBy(*place, "item_value").agg(F.count("*").alias("n"), F.collect_list("may").alias("may"))
        .withColumn("may", F.aggregate("may", F.col("may")[0], F.array_intersect)))
    slots_of = values.groupBy(*place).agg(
        F.sum("n").alias("n_slots"), F.bool_and(F.size("may") > 0).alias("consistent"), F.bool_and(F.array_contains("may", F.col("item_value"))).alias("same_slots"))
    judged = own.join(slots_of, place, "left").join(enough, key).where(F.col("n_telling") >= share * F.col("n_windows")).where(
        F.coalesce("consistent", F.lit(True)) | (F.col("n_own") >= VERBATIM * F.col("n_windows")))
    best = judged.groupBy(*key, "coverage").agg(
        F.max(F.struct(F.coalesce("same_slots", F.lit(True)).alias("same_slots"), F.coalesce("n_slots", F.lit(0)).cast("int").alias("n_slots"))).alias("best"))
    return best.join(names, "doc").join(items, "item").select("doc_id", "text_hash", "item_id", "coverage", "best.n_slots", "best.same_slots")


def clean_documents(documents: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    bad = leaks(documents, benchmark, share).select("doc_id", "text_hash").distinct()
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(bad, same, "left_anti").select("row.*")
