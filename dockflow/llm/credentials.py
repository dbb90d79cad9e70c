"""Credentials in texts: known forms by pattern, others by how random their characters are.

A long unbroken string is taken for a secret when its characters, in the alphabet of its
encoding, pass three tests of randomness (chi-squared uniformity, runs about the middle of
the alphabet, correlation of neighbours) and are far more even than words of its length would
be.  The second test gives every string a p-value; within each class of lengths the
Benjamini-Hochberg rule over all different strings of the corpus decides which are small enough.

Everything is DataFrame expressions: texts are read once, and only strings long enough to be
tested are ever rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.graphs import measured

# Kinds in their order among spans with the same start; each with its pattern, the group to measure and its least length.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": (ASSIGNED, 2, 8), "access": (r"AKIA[A-Z0-9]{12,}", 0, 16), "hex": (r"[0-9a-f]{32,}", 0, 32)}
RANDOM = "random"
_LONG = r"[A-Za-z0-9+/_=-]{20,}"
# Fewest characters besides '=' that are tested: an encoded string of 20 ends in two of padding at most.
_LEAST_BODY = 18
# Encodings by the first pattern that fits: alphabet in order, and the sum of squared letter frequencies
# that words written in it have (for hexadecimal, words of the letters a to f).
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$", "0123456789abcdef", 0.26),
    "upper hex": (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.26),
    "base32": (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066),
}
# Share of false finds accepted among the strings taken for random, and the least p-value of a random one.
FALSE_SHARE, LEAST_RANDOM = 0.01, 0.001
# Long lists of finds are worked on in blocks of so many: growing or searching one list costs its length each time.
_BLOCK = 256


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` names it for each item of an array."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """An array in pieces of ``_BLOCK`` items; an empty one is one empty piece."""
    count = lambda a: F.greatest(F.ceil(F.size(a) / _BLOCK), F.lit(1)).cast("int")
    return _with(items, lambda a: F.transform(F.sequence(F.lit(1), count(a)),
                                              lambda b: F.slice(a, (b - 1) * _BLOCK + 1, F.lit(_BLOCK))))


def _spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Places of the matches whose ``group`` has ``least`` characters: array of (start, rank, end, kind, value)."""
    rx, rank = F.lit(pattern), [*KINDS, RANDOM].index(kind)
    whole = F.regexp_extract_all(text, rx, F.lit(0))
    measured = F.regexp_extract_all(text, rx, F.lit(group)) if group else whole
    # What lies between matches gives their places: nothing else here reports a position.
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"), whole.alias("all"),
                         measured.alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def add(state: Column, p: Column) -> Column:
        start = state.at + F.length(p["gap"])
        end = start + F.length(p["all"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        p["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(p["value"]) >= least, F.array_append(state.found, span))
                        .otherwise(state.found).alias("found"))

    def join(state: Column, b: Column) -> Column:
        moved = F.transform(b.found, lambda s: F.struct((s.start + state.at).alias("start"), s["rank"].alias("rank"),
                                                        (s.end + state.at).alias("end"), s.kind.alias("kind"), s.value.alias("value")))
        return F.struct((state.at + b["at"]).alias("at"), F.array_append(state.found, moved).alias("found"))
    # Places within each block of matches, then the blocks one after another.
    blocks = F.transform(_blocks(parts), lambda b: F.aggregate(b, F.struct(F.lit(0).alias("at"), empty.alias("found")), add))
    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.slice(F.array(empty), 1, 0).alias("found")), join,
                        lambda s: F.flatten(s.found))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, by a logistic curve (within 0.0002; rough far out)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _tested(strings: DataFrame) -> DataFrame:
    """Add to ``strings(value)`` the p-values ``p_random`` (if random) and ``p_words`` (if made of words).

    Strings of little but ``=``, such as underlines, are left out.
    """
    pick = lambda of: F.coalesce(*(F.when(F.col("value").rlike(rx) if rx else F.lit(True), F.lit(of(a, q)))
                                   for rx, a, q in ENCODINGS.values()))
    body = F.translate("value", "-_=", "+/")
    x = strings.withColumn("body", body).where(F.length("body") >= _LEAST_BODY).select(
        "*", pick(lambda a, q: a).alias("alphabet"), pick(lambda a, q: q).alias("words"))
    x = x.withColumn("codes", F.transform(F.split("body", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
    x = x.withColumn("n", F.size("codes").cast("double")).withColumn("k", F.length("alphabet").cast("double"))
    counts = F.transform(F.sequence(F.lit(1), F.col("k").cast("int")),
                         lambda c: F.size(F.filter("codes", lambda v: v == c)).cast("double"))
    add = lambda a, f=lambda v: v: F.aggregate(a, F.lit(0.0), lambda s, v: s + f(v))
    x = x.withColumn("chi", add(counts, lambda v: v * v) * F.col("k") / F.col("n") - F.col("n"))
    middle = (F.col("k") + 1) / 2
    pairs = F.zip_with(F.slice("codes", 2, F.size("codes")), F.slice("codes", 1, F.size("codes") - 1),
                       lambda b, a: F.struct(a.alias("a"), b.alias("b")))
    changes = add(pairs, lambda p: F.when((p.a > middle) != (p.b > middle), 1.0).otherwise(0.0))
    high = add(F.col("codes"), lambda v: F.when(v > middle, 1.0).otherwise(0.0))
    x = x.select("*", pairs.alias("pairs"), changes.alias("changes"), high.alias("high"))
    low = F.col("n") - F.col("high")
    expected = 2 * F.col("high") * low / F.col("n")
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (F.col("n") - 1), F.lit(1e-9)))
    variance = (F.col("k") * F.col("k") - 1) / 12
    serial = add(F.col("pairs"), lambda p: (p.a - middle) * (p.b - middle)) / variance / F.sqrt(F.col("n") - 1)
    free = F.col("k") - 1
    uneven = (F.cbrt(F.col("chi") / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    # Three tests, of which the last two have two sides.
    random = F.least(F.lit(1.0), 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(F.abs((F.col("changes") - expected) / spread)),
                                             2 * _upper_tail(F.abs(serial))))
    excess = F.col("n") * (F.col("k") * F.col("words") - 1)
    even = (free + excess - F.col("chi")) / F.sqrt(2 * (free + 2 * excess))
    return x.select(*strings.columns, random.alias("p_random"), _upper_tail(even).alias("p_words"))


def _random_strings(strings: DataFrame) -> DataFrame:
    """The distinct values among ``strings(value)`` that are random rather than words."""
    tested = _tested(strings.select("value").distinct()).withColumn("class", F.floor(F.log2(F.length("value"))))
    tested = tested.withColumn("step", F.floor(-4 * F.log10(F.greatest("p_words", F.lit(1e-75))))).checkpoint()
    # Benjamini-Hochberg on a scale of quarter decades: at most 300 steps for each class of lengths.
    steps = tested.groupBy("class", "step").agg(F.count("*").alias("n"))
    other = steps.select("class", F.col("step").alias("at"), F.col("n").alias("more"))
    cut = (steps.join(other, "class").groupBy("class", "step")
           .agg(F.sum("more").alias("all"), F.sum(F.when(F.col("at") >= F.col("step"), F.col("more"))).alias("found"))
           .where(F.pow(F.lit(10.0), -F.col("step") / 4) * F.col("all") <= FALSE_SHARE * F.col("found"))
           .groupBy("class").agg(F.min("step").alias("least")))
    return (tested.join(F.broadcast(cut), "class")
            .where((F.col("step") >= F.col("least")) & (F.col("p_random") >= LEAST_RANDOM)).select("value"))


def _places(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` the spans found by pattern, ``base``, and the long strings that touch none of them, ``free``."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*(_spans(text, rx, group, least, kind) for kind, (rx, group, least) in KINDS.items())))
    ranges = F.transform(_blocks(F.col("base")), lambda b: F.struct(
        F.array_min(F.transform(b, lambda s: s.start)).alias("start"), F.array_max(F.transform(b, lambda s: s.end)).alias("end"),
        b.alias("spans")))
    meets = lambda a, b: (a.start < b.end) & (b.start < a.end)
    free = _with(ranges, lambda near: F.filter("long", lambda s: ~F.exists(
        near, lambda r: F.coalesce(meets(r, s), F.lit(False)) & F.exists(r.spans, lambda b: meets(b, s)))))
    return (docs.withColumn("base", base).withColumn("long", _spans(text, _LONG, 0, 20, RANDOM))
            .withColumn("free", free).drop("long").withColumn("key", F.xxhash64("doc_id", "base", "free")))


def _random_places(places: DataFrame) -> DataFrame:
    """``(key, added)``: the random strings among the ``free`` ones, for the rows that have any."""
    strings = places.select("key", F.explode("free").alias("span")).withColumn("value", F.col("span.value"))
    return strings.join(_random_strings(strings), "value").groupBy("key").agg(F.collect_set("span").alias("added"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _all_spans() -> Column:
    return F.array_sort(F.concat("base", F.coalesce("added", F.slice("base", 1, 0))))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs(doc_id, text)``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the patterns' finds; ``base_sha256`` is the digest of
    those, written ``kind:start:end`` in code points and comma-joined; ``spans`` lists them and
    the random strings found beside them.  A null text has none.
    """
    places = _places(docs.select("doc_id", "text")).drop("text").checkpoint()
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return places.join(_random_places(places), "key", "left").select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"), _written(_all_spans()).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The rows of ``docs`` with ``mark`` in place of every secret; ``n_chars``, if there, follows the text.

    Other columns come back as they are, whatever their names.
    """
    places = _places(docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")))
    added = _random_places(places.select("key", "free").where("size(free) > 0").checkpoint()).checkpoint()

    def cover(state: Column, b: Column) -> Column:
        """Add the text up to the end of a block of spans, cut out first as finding a place in a text takes its length."""
        to = F.greatest(state["at"], F.array_max(F.transform(b, lambda s: s.end)))

        def one(piece: Column, done: Column, s: Column) -> Column:
            start = s.start - state["at"]
            before = F.substring(piece, done["at"] + 1, start - done["at"])
            text = F.when(start >= done["at"], F.concat(done.text, before, F.lit(mark))).otherwise(done.text)
            return F.struct(F.greatest(done["at"], s.end - state["at"]).alias("at"), text.alias("text"))
        covered = _with(F.substring(F.col("text"), state["at"] + 1, to - state["at"]), lambda piece: F.aggregate(
            b, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda done, s: one(piece, done, s), lambda done: done.text))
        return F.struct(to.alias("at"), F.array_append(state.parts, covered).alias("parts"))
    clean = _with(_all_spans(), lambda spans: F.aggregate(
        _blocks(spans), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), cover,
        lambda s: F.concat(F.array_join(s.parts, ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))))
    rows = places.join(measured(added), "key", "left").withColumn(
        "text", F.when(F.size(_all_spans()) > 0, clean).otherwise(F.col("text")))
    given = {c: F.col("row")[c] if c != "text" else F.col("text") for c in docs.columns}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        given["n_chars"] = F.when(F.size(_all_spans()) > 0, F.length("text").cast(kind)).otherwise(given["n_chars"])
    return rows.select(*(given[c].alias(c) for c in docs.columns))
