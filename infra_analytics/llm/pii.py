"""Personal data: fixed patterns as seeds, and further identifiers found through their contexts.

Seeds are e-mail addresses, IPv4 addresses, payment card numbers and telephone numbers in their strict
forms. Every other token that looks like an identifier is a candidate. The word before an identifier
is a lexical pattern, and so are the word after it, and the word before it with its exact shape. The
first two lead to identifiers in forms that no seed has; a coarse look only rules out what can't be one.
Patterns and instances make a bipartite graph that is scored in
turns: a pattern is worth the mean score of its instances, an instance the mean of its other patterns,
so that no pattern proves itself. What a kind's own check refutes, such as a number that fails the card
checksum, scores zero for that kind.
Candidates behind patterns of high worth and enough distinct seeds are reported with the seeds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.session import checkpoint_root

#: Each kind's pattern. Possessive steps and look-behinds only stop re-reading of long runs; the
#: matches are the leftmost, longest ones of the plain patterns without them.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]++"
NEXT_WORD = r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]*+)"
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CHUNK = 128
SPAN = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK neighbours, so that what is done to each pair of them stays small."""
    return _bound(items, lambda x: F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / CHUNK).cast("int")), lambda i: F.slice(x, i * CHUNK + 1, CHUNK)))


def matches(text: Column, pattern: str) -> Column:
    """Every match with its place in code points and the words before and after it."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    pairs = F.zip_with(pairs, F.slice(gaps, 2, F.size(hits)), lambda x, rest: F.struct(x.gap.alias("gap"), x.hit.alias("hit"), F.regexp_extract(rest, NEXT_WORD, 1).alias("next")))

    def add(state: Column, x: Column) -> Column:
        start = state.at + F.length(x.gap)
        end = start + F.length(x.hit)
        word = F.lower(F.substring_index(F.rtrim(F.translate(x.gap, "\t\n\x0b\f\r", "     ")), " ", -1))
        span = F.struct(start.alias("start"), end.alias("end"), x.hit.alias("hit"), word.alias("before"), F.lower(x.next).alias("after"))
        return F.struct(end.alias("at"), F.concat(state.out, F.array(span)).alias("out"))

    def place(chunks: Column) -> Column:
        """Spans with places from the start of the text, from chunks with places from their own start."""
        ends = F.aggregate(chunks, F.array(F.lit(0)), lambda ends, c: F.concat(ends, F.array(F.element_at(ends, -1) + c.at)))
        return F.flatten(F.zip_with(chunks, F.slice(ends, 1, F.size(chunks)), lambda c, before: F.transform(
            c.out, lambda x: x.withField("start", x.start + before).withField("end", x.end + before))))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))
    return _bound(F.transform(_chunks(pairs), lambda chunk: F.aggregate(chunk, start, add)), place)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


#: What a match of each kind must also fulfil.
VALID = {
    "email": lambda x: x.hit.isNotNull(),
    "ip": lambda x: x.hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda x: F.length(_digits(x.hit)).between(13, 19) & F.call_function("luhn_check", _digits(x.hit)),
    "phone": lambda x: F.length(_digits(x.hit)).between(9, 15),
}

#: What a token must look like at least to be of a kind because of the words around it.
PLAUSIBLE = {
    "email": lambda hit: hit.rlike("[^@]@[^@]"),
    "ip": lambda hit: hit.rlike("^[^0-9A-Za-z:]*[0-9A-Fa-f]*:[0-9A-Fa-f]*:[0-9A-Fa-f:.]*[^0-9A-Za-z]*$"),
    "card": lambda hit: VALID["card"](F.struct(hit.alias("hit"))),
    "phone": lambda hit: ~hit.rlike("[A-Za-z@]") & F.length(_digits(hit)).between(7, 15),
}


def find_seeds(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, email, ip, card, phone, tokens): spans of each kind, and of all tokens with a digit or @."""
    body = F.coalesce(F.col(text_col), F.lit(""))
    step = docs.select(F.col(id_col).alias("doc_id"), body.alias("text"))
    none = F.array().cast(SPAN)
    worth = {"email": F.contains("text", F.lit("@")), "ip": F.col("digits"), "card": F.col("digits"), "phone": F.col("digits") & F.contains("text", F.lit("+"))}
    step = step.select("*", F.col("text").rlike("[0-9]").alias("digits"))
    found = [F.filter(F.when(worth[k], matches(F.col("text"), p)).otherwise(none), VALID[k]).alias(k) for k, p in KINDS.items()]
    tokens = F.when(F.col("digits") | worth["email"], matches(F.col("text"), CANDIDATE)).otherwise(none)
    return step.select("doc_id", *found, tokens.alias("tokens"))


def _shape(hit: Column) -> Column:
    """Digits, letters and what joins them, with the number of digits."""
    signs = F.regexp_replace(F.regexp_replace(hit, "[0-9]+", "9"), "[A-Za-z]+", "a")
    return F.concat_ws(":", signs, F.length(F.regexp_replace(hit, "[^0-9]", "")).cast("string"))


def _refuted(instance: Column, kind: Column, side: Column) -> Column:
    """Whether a token holds the kind's strict pattern but fails its check, or can't be of the kind.

    Beside a word alone, a card number is judged by all its digits, whatever stands between them.
    """
    def fails(k: str) -> Column:
        hit = F.regexp_extract(instance, KINDS[k], 0)
        strict = (hit != "") & ~VALID[k](F.struct(hit.alias("hit")))
        coarse = ~PLAUSIBLE[k](instance)
        return F.when(side == "shape", strict).otherwise(coarse if k == "card" else coarse | strict)

    return F.coalesce(*(F.when(kind == k, fails(k)) for k in KINDS))


def _worth(score: DataFrame, least_seeds: int) -> DataFrame:
    """Patterns with enough distinct seeds of a kind, and the mean score of their instances."""
    worth = score.groupBy("pattern", "kind").agg(F.avg("score").alias("worth"), F.count_if("seeded").alias("n_seeds"))
    return worth.filter(F.col("n_seeds") >= least_seeds)


def discover(seeds: DataFrame, rounds: int = 3, least_worth: float = 0.8, least_seeds: int = 5) -> DataFrame:
    """(doc_id, kind, start, end) of identifiers that no strict pattern matches.

    An instance is a token's text; seeds score 1 throughout, refuted instances 0, and others start at 0.
    A pattern counts only with ``least_seeds`` distinct seeds of its kind.
    """
    def named(kind: str) -> Column:
        return F.transform(kind, lambda x: F.named_struct(F.lit("kind"), F.lit(kind), F.lit("start"), x.start, F.lit("end"), x.end, F.lit("hit"), x.hit))

    def pattern(side: str, word: str, shape: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), F.col(word).alias("word"), shape.alias("shape"))

    known = F.array(*map(named, KINDS))
    # Neighbouring tokens first take the seeds around all of them along, and then each its own.
    parts = seeds.filter(F.size("tokens") > 0).select("doc_id", F.flatten(known).alias("known"), F.explode(_chunks(F.col("tokens"))).alias("part"))
    around_part = F.filter("known", lambda x: (x.start < F.element_at("part", -1).end) & (x.end > F.element_at("part", 1).start))
    spans = parts.select("doc_id", around_part.alias("known"), "part").select("doc_id", "known", F.explode("part").alias("t"))
    over = F.filter("known", lambda x: (x.start < F.col("t.end")) & (x.end > F.col("t.start")))
    patterns = F.array(pattern("shape", "t.before", _shape(F.col("t.hit"))), pattern("before", "t.before", F.lit("")), pattern("after", "t.after", F.lit("")))
    around = spans.select("doc_id", "t", F.get(over, F.lit(0)).alias("seed"), F.explode(F.filter(patterns, lambda p: (p.side == "shape") | (p.word != ""))).alias("pattern"))
    # A seed of several tokens is one instance for the words around it.
    instance = F.when(F.col("pattern.side") == "shape", F.col("t.hit")).otherwise(F.coalesce("seed.hit", "t.hit"))
    tokens = around.select("doc_id", "t.start", "t.end", instance.alias("instance"), "pattern", F.col("seed.kind").alias("seed")).checkpoint()
    kinds = F.explode(F.array(*(F.lit(k) for k in KINDS))).alias("kind")
    graph = tokens.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")).select("*", kinds)
    seeded = F.coalesce(F.col("seed") == F.col("kind"), F.lit(False)).alias("seeded")
    graph = graph.select("pattern", "instance", "kind", seeded, _refuted(F.col("instance"), F.col("kind"), F.col("pattern.side")).alias("refuted"))
    score = graph.withColumn("score", F.col("seeded").cast("double")).checkpoint()
    for _ in range(rounds):
        rated = score.drop("score").join(_worth(score, least_seeds), ["pattern", "kind"], "left")
        total = rated.groupBy("instance", "kind").agg(F.sum("worth").alias("total"), F.count("worth").alias("n"))
        others = F.try_divide(F.col("total") - F.coalesce("worth", F.lit(0.0)), F.col("n") - F.col("worth").isNotNull().cast("int"))
        value = F.when(F.col("seeded"), 1.0).when(F.col("refuted"), 0.0).otherwise(F.coalesce(others, F.lit(0.0)))
        score = rated.join(total, ["instance", "kind"]).select("pattern", "instance", "kind", "seeded", "refuted", value.alias("score")).checkpoint()
    strong = (_worth(score, least_seeds).filter(F.col("worth") >= least_worth)
              .groupBy("pattern").agg(F.max(F.struct("worth", "kind")).alias("best")).select("pattern", "best.*"))
    found = tokens.filter(F.col("seed").isNull()).join(strong, "pattern").filter(~_refuted(F.col("instance"), F.col("kind"), F.col("pattern.side")))
    return found.groupBy("doc_id", "start", "end").agg(F.max_by("kind", F.struct("worth", "kind")).alias("kind")).select("doc_id", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, found): seed spans of each kind and the discovered ones.

    Places count code points from 0, ends exclusive. A null or empty text has no spans; a very long one is
    read whole, in time that grows little faster than its number of identifiers. Repeated
    doc_ids keep a row each and share what was discovered; rows without a doc_id get seeds only.
    """
    checkpoint_root(docs.sparkSession)
    seeds = find_seeds(docs).checkpoint()
    more = discover(seeds).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
    return seeds.drop("tokens").join(more, "doc_id", "left")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of seeds by kind, a digest of their places, and the places of all findings."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def places(kind: str, more: bool) -> Column:
        own = F.transform(kind, lambda x: F.struct(x.start.alias("start"), x.end.alias("end")))
        extra = F.transform(F.filter("found", lambda x: x.kind == kind), lambda x: F.struct(x.start.alias("start"), x.end.alias("end")))
        spans = F.array_sort(F.concat(own, F.coalesce(extra, F.array().cast("array<struct<start:int,end:int>>")))) if more else own
        return F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind), x.start.cast("string"), x.end.cast("string")))

    joined = lambda more: F.array_join(reduce(F.concat, [places(k, more) for k in KINDS]), ",")
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS), F.sha2(joined(False), 256).alias("base_sha256"), joined(True).alias("spans"))
