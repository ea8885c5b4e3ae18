"""Personal data in texts: patterns propose spans, boosted trees choose among them.

Generous patterns propose overlapping candidates. Strict ones are certain:
addresses, and numbers whose check digits or ranges hold. The others are
judged by form and surroundings. For training, a candidate counts as private
if it is certain or if a word before it says what it is ("token", "phone").
The trees see neither of these, only its form, and so carry over to
candidates that nothing announces.

All features have few values. The corpus is therefore counted into a table
with one row for each combination, over every candidate of every text; the
trees are fitted on that table and their verdict is a list of combinations.
Texts never leave their partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.tables import stored

KINDS = ("email", "ip", "card", "phone", "secret", "number")
#: How a match of each kind reads, and a sign without which a text has none. Looks
#: behind and possessive repeats keep long runs from being read again and again.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    "secret": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", ""),
    "number": (r"(?<![0-9+])\(?[0-9]{2,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])", ""),
}
#: Words before a candidate that say what it is.
CUES = {"secret": r"(?i)(?:token|secret|passwor[dt]|api.?key|bearer)\W{0,6}$",
        "number": r"(?i)(?:phone|tel|fax|call|mobile)\W{0,6}$"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Share of a chosen group of candidates that must be private, in documents not used for fitting.
PRECISION = 0.9
FEATURES = ("kind", "length", "digits", "letters", "quoted", "joined")

#: Pieces of a text whose places are worked out together.
RUN = 128
_SPAN = "array<struct<start:int,end:int,hit:string,before:string>>"


def _places(pieces: Column) -> Column:
    """Where each piece starts in the text that the pieces make up.

    An aggregate copies its state at every step, so it holds the places of a
    short run of pieces at most, or one for each run.
    """
    def run(r):
        return F.slice(pieces, r * RUN + 1, F.lit(RUN))

    def add(places, length):
        return F.concat(places, F.array(F.element_at(places, -1) + length))

    starts = F.aggregate(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN).cast("int")), F.array(F.lit(0)),
                         lambda places, r: add(places, F.aggregate(run(r), F.lit(0), lambda n, piece: n + F.length(piece))))
    return F.flatten(F.transform(starts, lambda start, r: F.slice(
        F.aggregate(run(r), F.array(start), lambda places, piece: add(places, F.length(piece))), 1, RUN)))


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern: start, end, the match and what stands before it.

    Matches are set between two marks and the text is cut there; every other
    piece is a match, and the lengths of the pieces give its place.
    """
    pattern, sign = PATTERNS[kind]
    none = F.array().cast(_SPAN)

    def located(pieces):
        def spans(places):
            def span(k):
                gap, hit, start = F.element_at(pieces, 2 * k - 1), F.element_at(pieces, 2 * k), F.element_at(places, 2 * k)
                return F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("hit"),
                                F.right(gap, F.lit(24)).alias("before"))
            return F.transform(F.sequence(F.lit(1), F.floor(F.size(pieces) / 2).cast("int")), span)

        return F.transform(F.array(_places(pieces)), spans)[0].cast(_SPAN)

    # The one-element array has the text cut once, not anew for every match.
    cut = F.array(F.split(F.regexp_replace(text, pattern, "\u0001$0\u0002"), "[\u0001\u0002]"))
    found = F.element_at(F.transform(cut, located), 1)
    return F.when(F.contains(text, F.lit(sign)) & text.rlike(pattern), found).otherwise(none)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def is_certain(kind: str, hit: Column) -> Column:
    """Whether a match passes its kind's own check."""
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(16, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(8, 15)
    return F.lit(kind == "email")


def _combination(kind: str, span: Column) -> Column:
    """The candidate's features, each a small number, as one integer in base 32."""
    hit = span["hit"]
    values = (F.lit(KINDS.index(kind)), F.least(F.length(hit), F.lit(124)) / 4, F.least(F.length(_digits(hit)), F.lit(31)),
              hit.rlike("[A-Za-z]").cast("int"), span["before"].rlike("[\"'=]$").cast("int"),
              span["before"].rlike(r"\w$").cast("int"))
    code = F.lit(0)
    for value in values:
        code = code * 32 + F.floor(value).cast("int")
    return code


def _proposed(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``carry`` and, for each kind, its candidates with their combination and certainty."""
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit("\u0001")) | F.contains(text, F.lit("\u0002"))
    clean = F.when(marked, F.translate(text, "\u0001\u0002", "\u0003\u0003")).otherwise(text)
    found = docs.select(*carry, clean.alias("text"))
    found = found.select(*carry, *(matches(F.col("text"), kind).alias(kind) for kind in KINDS))

    def judged(kind):
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), _combination(kind, s).alias("code"),
            is_certain(kind, s["hit"]).alias("certain"),
            (s["before"].rlike(CUES[kind]) if kind in CUES else F.lit(False)).alias("announced")))

    return found.select(*carry, *(judged(kind).alias(kind) for kind in KINDS))


def private_combinations(proposed: DataFrame) -> list[int]:
    """Combinations of features that the fitted trees and thresholds choose."""
    counted = (proposed.select(F.explode(F.concat(*KINDS)).alias("c"), (F.xxhash64("doc_id") % 2 == 0).alias("fitting"))
               .groupBy("c.code", F.coalesce("fitting", F.lit(True)).alias("fitting"),
                        (F.col("c.certain") | F.col("c.announced")).cast("int").alias("label"))
               .agg(F.count(F.lit(1)).cast("double").alias("times")))
    counted = stored(counted.select("*", *(
        F.shiftright("code", 5 * (len(FEATURES) - 1 - k)).bitwiseAND(31).alias(name) for k, name in enumerate(FEATURES))),
        "candidates")
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counted)
    fitting = table.where("fitting")
    if fitting.select("label").distinct().count() < 2:
        return []
    trees = GBTClassifier(labelCol="label", weightCol="times", maxIter=12, maxDepth=4, seed=1).fit(fitting)
    rated = trees.transform(table.where("not fitting")).groupBy("kind", "code").agg(
        F.first(vector_to_array("probability")[1]).alias("chance"),
        F.sum(F.col("label") * F.col("times")).alias("private"), F.sum("times").alias("times"))
    # Calibration: the lowest chance down to which enough of a kind's candidates are private.
    down = Window.partitionBy("kind").orderBy(F.desc("chance"))
    enough = F.sum("private").over(down) >= PRECISION * F.sum("times").over(down)
    limits = rated.withColumn("enough", enough).where("enough").groupBy("kind").agg(F.min("chance").alias("limit"))
    # At most one row for each combination of features.
    chosen = trees.transform(table).join(F.broadcast(limits), "kind").where(
        vector_to_array("probability")[1] >= F.col("limit")).select("code").distinct()
    return sorted(r["code"] for r in chosen.collect())


def _covered(spans: Column) -> Column:
    """A byte for each character up to the last span: 1 inside a span, 0 between them.

    Bytes are looked up by place, so a text with many spans isn't searched for each candidate.
    """
    def piece(span, k):
        gap = span["start"] - F.coalesce(F.get(spans, k - 1)["end"], F.lit(0))
        return F.concat(F.repeat(F.lit("0"), gap), F.repeat(F.lit("1"), span["end"] - span["start"]))

    return F.array_join(F.transform(spans, piece), "").cast("binary")


def private_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document, one row for each.

    Returns ``doc_id``, the numbers of certain spans ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``base_sha256`` (a digest of those spans) and
    ``spans``, which also has those that the trees chose, as
    ``kind:start:end`` joined by commas, by kind and start. Places count
    characters, ends are exclusive. Null texts count as empty; rows may repeat
    and ids may be null; other columns are ignored.
    """
    proposed = _proposed(docs, ["doc_id"])
    codes = private_combinations(proposed)
    known = F.array(*map(F.lit, codes)) if codes else F.array().cast("array<int>")
    certain = {kind: F.filter(kind, lambda s: s["certain"]) for kind in KINDS[:4]}
    based = proposed.select("*", *(spans.alias(f"sure_{kind}") for kind, spans in certain.items()))
    based = based.select("*", *(_covered(F.col(f"sure_{kind}")).alias(f"covered_{kind}") for kind in certain))

    def is_free(span):
        taken = (F.contains(F.substring(f"covered_{kind}", span["start"] + 1, span["end"] - span["start"]),
                            F.lit(b"1")) for kind in certain)
        return ~reduce(Column.__or__, taken)

    def written(kind, spans):
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    def all_of(kind):
        more = F.filter(kind, lambda s: ~s["certain"] & F.array_contains(known, s["code"]) & is_free(s))
        return F.array_sort(F.concat(f"sure_{kind}", more)) if kind in certain else more

    return based.select(
        "doc_id", *(F.size(f"sure_{kind}").cast("long").alias(f"n_{kind}") for kind in certain),
        F.sha2(F.concat_ws(",", *(written(kind, f"sure_{kind}") for kind in certain)), 256).alias("base_sha256"),
        F.concat_ws(",", *(written(kind, all_of(kind)) for kind in KINDS)).alias("spans"))
