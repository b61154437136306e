"""Secrets in text: known forms, and strings that look drawn at random.

Passwords, access keys and long hexadecimal numbers are found by their form.
Other strings are put to a battery of randomness tests, each against the
alphabet of the encoding that the string seems to use: are all characters
equally frequent, do high and low ones alternate as often as chance has it,
and does one say nothing about the next?  A string that fails is an ordinary
name or path.  Short strings fail less easily, so the share of false failures
is controlled among strings of similar length, not over all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.llm.tables import documents, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns in the order in which spans that start together are listed.
KINDS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    # Letters and digits of one of the encodings below, at least 20 characters.
    "random": "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])",
}
#: Encodings by the characters a string may use; the first that fits is taken.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower alphanumeric": "0123456789abcdefghijklmnopqrstuvwxyz",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "url base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: False failures allowed among the strings that fail the tests.
FALSE_FAILURES = 0.05


def _matches(text: Column, pattern: str) -> Column:
    """Every match with the length of the text since the match before; the pattern runs only where it occurs."""
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    return F.when(text.rlike(pattern), F.filter(parts, lambda p: p["match"].isNotNull()))


def _tail(z: Column) -> Column:
    """Chance that a normal variable is above z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(strings: DataFrame, column: str) -> DataFrame:
    """Add ``encoding`` and ``chance``: how likely random characters are to fit the three tests this badly."""
    encoding, alphabet = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, letters in reversed(ALPHABETS.items()):
        fits = F.translate(column, letters, "") == ""
        encoding, alphabet = F.when(fits, F.lit(name)).otherwise(encoding), F.when(fits, F.lit(letters)).otherwise(alphabet)
    rows = strings.withColumn("encoding", encoding).withColumn("_letters", alphabet)
    rows = rows.withColumn("_codes", F.transform(F.split(column, ""), lambda c: F.instr(F.col("_letters"), c) - 1.0))
    n, size = F.size("_codes").cast("double"), F.length("_letters").cast("double")

    # Frequencies: the squared counts of equal characters, with the cube-root normal form of chi-squared.
    squares = F.aggregate(
        F.array_distinct("_codes"), F.lit(0.0), lambda total, code: total + F.pow(F.size(F.filter("_codes", lambda c: c == code)).cast("double"), F.lit(2.0))
    )
    spread = 2 / (9 * (size - 1))
    even = (F.cbrt((squares * size / n - n) / (size - 1)) - (1 - spread)) / F.sqrt(spread)

    # Runs of characters in the upper or lower half of the alphabet.
    next_codes = F.arrays_zip(F.slice("_codes", 1, F.size("_codes") - 1).alias("a"), F.slice("_codes", 2, F.size("_codes") - 1).alias("b"))
    high = F.size(F.filter("_codes", lambda c: c >= size / 2)).cast("double")
    expected = 1 + 2 * high * (n - high) / n
    runs = 1 + F.size(F.filter(next_codes, lambda p: (p["a"] >= size / 2) != (p["b"] >= size / 2))).cast("double")
    alternation = F.coalesce(F.try_divide(F.abs(runs - expected), F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.0)))), F.lit(9.0))

    # Correlation of each character with the next.
    mean, variance = (size - 1) / 2, (size * size - 1) / 12
    product = F.aggregate(next_codes, F.lit(0.0), lambda total, p: total + (p["a"] - mean) * (p["b"] - mean))
    serial = F.abs(product / variance) / F.sqrt(n - 1)

    # Fisher's sum of logarithms; for three tests its distribution has a closed form.
    chances = [_tail(even), 2 * _tail(alternation), 2 * _tail(serial)]
    half = sum((-F.log(F.greatest(c, F.lit(1e-300))) for c in chances), F.lit(0.0))
    chance = F.exp(-half) * (1 + half + half * half / 2)
    return rows.withColumn("chance", F.when(F.col("encoding").isNotNull(), F.least(chance, F.lit(1.0)))).drop("_letters", "_codes")


def random_strings(strings: DataFrame, column: str) -> DataFrame:
    """Keep the strings that pass as random.

    Within each encoding and band of lengths, the step-up rule finds the largest
    chance up to which failures are false in at most ``FALSE_FAILURES`` of cases.
    It is read off a histogram of fixed size, however many strings there are.
    """
    tested = randomness(strings, column).where("encoding is not null")
    tested = tested.withColumn("band", F.floor(2 * F.log2(F.length(column)))).withColumn("bin", F.greatest(F.ceil(20 * F.log10(F.greatest("chance", F.lit(1e-30)))), F.lit(-400)))
    bins = tested.groupBy("encoding", "band", "bin").agg(F.count("*").alias("count"))
    group = Window.partitionBy("encoding", "band")
    share = F.sum("count").over(group.orderBy("bin")) / F.sum("count").over(group)
    failing = bins.withColumn("fails", F.pow(F.lit(10.0), F.col("bin") / 20) <= FALSE_FAILURES * share).groupBy("encoding", "band").agg(F.max(F.when(F.col("fails"), F.col("bin"))).alias("worst"))
    return tested.join(failing, ["encoding", "band"]).where("worst is null or bin > worst").select(*strings.columns)


def secret_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns one row per document: its id and ``spans``, an array of (start, end,
    rank, kind) in order of start, in characters with the end exclusive; ``rank``
    is the kind's place in ``KINDS``.  Spans of the kinds found by form never
    overlap within a kind.  A random string is added only where no other span
    touches it.  A null or empty text has no spans; rows that share an id are
    documents each.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *[_matches(text, p).alias(k) for k, p in KINDS.items()])
    found = stored(found, "matches")
    matches = None
    for rank, kind in enumerate(KINDS):
        some = found.where(F.col(kind).isNotNull()).select("row", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.posexplode(kind).alias("place", "part"))
        matches = some if matches is None else matches.union(some)
    here = Window.partitionBy("row", "kind").orderBy("place")
    match = F.col("part.match")
    end = F.sum(F.col("part.gap") + F.length(match)).over(here)
    matches = matches.select("row", "rank", "kind", match.alias("match"), (end - F.length(match)).alias("start"), end.alias("end"))
    matches = stored(matches, "spans")
    formed = matches.where("kind != 'random'").where((F.col("kind") != "assign") | (F.length(F.regexp_extract("match", ASSIGN, 2)) >= 6))
    drawn = random_strings(matches.where("kind = 'random'"), "match")
    spans = formed.union(drawn).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "rank", "kind"))).alias("all"))
    free = F.filter("all", lambda s: (s["kind"] != "random") | ~F.exists("all", lambda o: (o["kind"] != "random") & (o["start"] < s["end"]) & (s["start"] < o["end"])))
    spans = spans.select("row", free.alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,rank:int,kind:string>>")
    return found.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", empty).alias("spans"))


def redact_secrets(docs: DataFrame, *, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs``, all columns, with every secret in the text replaced by ``mark``.

    Spans that overlap are replaced together.  Equal texts are treated alike, so
    rows need no id; a null text stays null.
    """
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    found = secret_spans(docs.select(digest.alias("digest"), F.col(text_col).alias("text")), id_col="digest")
    found = stored(found.where(F.size("spans") > 0).dropDuplicates(["digest"]), "secret-texts")
    # The document stays one column until the end, so that its own columns may have any name.
    rows = docs.select(F.struct("*").alias("doc"), digest.alias("digest"))
    text = F.col("doc")[text_col]

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.when(apart, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")), cut, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    clean = F.when(F.col("spans").isNull(), text).otherwise(rest)
    return rows.join(found, "digest", "left").select(*[(clean if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts per form, a digest of those spans, and all spans."""
    found = secret_spans(documents(spark, sf_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    formed = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(formed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
