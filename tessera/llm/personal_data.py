"""Personal data in texts: fixed forms, and identifiers learnt from the words around them.

Mail addresses, IP addresses, card and phone numbers have fixed forms. They seed a search for
identifiers of other forms: the two words before a known identifier, the one word before it and
the one after it are patterns, and other tokens with digits or an @ that stand in the same patterns
are likely identifiers too. Patterns and tokens form a graph, over which scores are passed back and forth a few times. Tokens that score
high are reported as kind ``other``.

Everything is column expressions. A text is split by each form once; lengths of what lies between
the matches give their positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.plans.tables import table
from tessera.session import work_path

# Each form's matches are leftmost and do not overlap. Look-behinds and possessive repeats only keep
# the time linear: no match can start within a run of characters whose start did not match.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
OTHER = "other"
# Tokens of 6 to 64 characters with at least four digits or an @ may be identifiers.
_TOKEN = (r"(?<![\w@/-])(?=[\w/-]*+@|(?:[A-Za-z_/-]*+[0-9]){4})(?=[\w@/-]{6,64}+(?![\w@/-]))[\w@/-]++")
_NEEDED = {"email": "@", "phone": "+"}
_HITS = "array<struct<kind:string,place:int,gap:int,hit:string,patterns:array<string>>>"
_SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"
ROUNDS = 3
SUPPORT = 2.0  # counts added to a pattern's tokens, so that few examples prove little
LEAST_SCORE = 0.6
NEAR = 64  # characters on either side in which the words of a pattern are looked for


def _valid(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0
    parts = F.forall(F.split(hit, r"\."), lambda p: p.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"))
    return (F.when(kind == "ip", parts).when(kind == "card", luhn)
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _patterns(pairs: Column, i: Column) -> Column:
    """Patterns of the match in ``pairs[i]``: the two words before it, the last of them
    and the word after it, those that there are, each behind the name of its form.
    The text around it is put together from the neighbouring matches and what lies between."""
    part = lambda k, name, cut: F.coalesce(cut(F.get(pairs, i + k)[name], F.lit(NEAR)), F.lit(""))
    before = F.concat(*(part(k, name, F.right) for k, name in ((-2, "gap"), (-2, "hit"), (-1, "gap"), (-1, "hit"), (0, "gap"))))
    after = F.concat(*(part(k, name, F.left) for k, name in ((1, "gap"), (1, "hit"), (2, "gap"))))
    plain = lambda words: F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}]+", " "))
    last = lambda form: plain(F.regexp_extract(F.right(before, F.lit(NEAR)), form, 1))
    found = {"two": last(r"(?:^|\s)(\S+\s+\S+)\s*$"), "one": last(r"(?:^|\s)(\S+)\s*$"),
             "next": plain(F.regexp_extract(F.left(after, F.lit(NEAR)), r"^\S*\s+(\S+)", 1))}
    return F.array_compact(F.array(*(F.concat(F.lit(f"{form} "), F.when(words != "", words)) for form, words in found.items())))


def _hits(text: Column, kind: str, form: str) -> Column:
    """Matches of a form, each with its patterns and the length of what precedes it since the last one."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("hit"), F.split(text, form).alias("gap"))
    hits = F.get(F.transform(F.array(pairs), lambda all_: F.transform(all_, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(p["gap"]).alias("gap"), p["hit"].alias("hit"),
        F.when(p["hit"].isNotNull(), _patterns(all_, i)).alias("patterns")))), F.lit(0))
    hits = F.filter(hits, lambda h: h["hit"].isNotNull())
    some = text.contains(_NEEDED[kind]) if kind in _NEEDED else text.rlike("[0-9@]")
    return F.when(some, hits).otherwise(F.array().cast(_HITS))


def _learn(edges: DataFrame) -> DataFrame:
    """The score of every token that is not of a known form: ``hit``, ``score``.

    ``edges`` has one row per ``pattern`` and token ``hit``, with the token's ``kind``. A pattern
    scores the share of its tokens that are of its commonest kind, so words that precede
    all sorts of identifiers, or anything at all, score low. A token scores the mean of its
    patterns of one form (two words before, one before, one after), of the form where that is
    highest, and takes on the kind of the best of them. So a form whose words always change
    does not hide what another tells.
    """
    unknown = F.col("kind") == OTHER
    form = F.substring_index("pattern", " ", 1)
    tokens = edges.withColumn("score", (~unknown).cast("double"))
    for _ in range(ROUNDS):
        sums = tokens.groupBy("pattern", "kind").agg(F.sum("score").alias("worth"), F.count("*").alias("n"))
        patterns = (sums.groupBy("pattern").agg(F.max(F.struct("worth", "kind")).alias("top"), F.sum("n").alias("n"))
                    .select("pattern", (F.col("top.worth") / (F.col("n") + SUPPORT)).alias("worth"), F.col("top.kind").alias("learnt")))
        scores = (edges.where(unknown).join(patterns, "pattern").groupBy("hit", form.alias("form"))
                  .agg(F.avg("worth").alias("found"), F.max(F.struct("worth", "learnt")).alias("best"))
                  .groupBy("hit").agg(F.max("found").alias("found"), F.max("best")["learnt"].alias("learnt")))
        tokens = edges.join(scores, "hit", "left").select(
            "pattern", "hit", F.when(unknown, F.col("learnt")).otherwise(F.col("kind")).alias("kind"),
            F.when(unknown, F.col("found")).otherwise(1.0).alias("score"))
    return scores.select("hit", F.col("found").alias("score"))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Every row of ``docs`` with the columns ``keep`` (by default all) and ``spans``, an array of ``(start, order, kind, end)`` in characters,
    end exclusive, sorted by start; ``order`` is the kind's place in ``KINDS`` and then ``other``.

    A null or empty text has no spans. A column that is named ``spans`` is replaced. Patterns are learnt from the whole table.
    """
    spark, root = docs.sparkSession, work_path(docs.sparkSession, "personal_data")
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*(_hits(text, kind, form) for kind, form in {**FORMS, OTHER: _TOKEN}.items()))
    keep = [c for c in keep or docs.columns if c != "spans"]
    docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), found.alias("hits"), F.monotonically_increasing_id().alias("row")
                ).write.parquet(f"{root}/hits")
    stored = spark.read.parquet(f"{root}/hits")

    so_far = Window.partitionBy("row", "kind").orderBy("place")
    hits = (stored.select("row", F.inline("hits"))
            .withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(so_far).cast("int"))
            .withColumn("start", F.col("end") - F.length("hit"))
            .where(_valid(F.col("kind"), F.col("hit"))))
    # A token is no candidate where it overlaps a known identifier.
    by_start = Window.partitionBy("row").orderBy("start", F.desc("end"))
    known = F.col("kind") != OTHER
    reached = F.max(F.when(known, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    upcoming = F.min(F.when(known, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(upcoming, F.col("end")) >= F.col("end"))
    hits.withColumn("free", free).where(known | F.col("free")).drop("free", "place", "gap").write.parquet(f"{root}/spans")
    spans = spark.read.parquet(f"{root}/spans")

    edges = (spans.select("kind", "hit", F.explode("patterns").alias("pattern")).groupBy("pattern", "hit").agg(F.min_by("kind", ~known).alias("kind")))
    likely = _learn(edges).where(F.col("score") >= least_score).select("hit")
    span = F.struct("start", F.array_position(F.lit([*KINDS, OTHER]), F.col("kind")).cast("int").alias("order"), "kind", "end")
    chosen = spans.where(known).unionByName(spans.where(~known).join(likely, "hit", "left_semi"))
    each = chosen.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return (stored.select("row", "doc").join(each, "row", "left")
            .select("doc.*", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, like ``[email]``. Spans that
    overlap become one. Other columns and rows stay as they are; a null text stays null."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("whole"), "text"))
    text, spans = F.col("text"), F.col("spans")
    reached = lambda n: F.coalesce(F.array_max(F.slice(spans["end"], F.lit(1), n)), F.lit(0))
    pieces = F.transform(spans, lambda s, i: F.when(s["start"] >= reached(i), F.concat(
        F.substring(text, reached(i) + 1, s["start"] - reached(i)), F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
    rest = F.substring(text, reached(F.size(spans)) + 1, F.length(text))
    changed = F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
    columns = (F.col("text" if c == "text" else f"whole.`{c}`").alias(c) for c in docs.columns)
    return found.withColumn("text", changed).select("whole", "text").select(*columns)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts of the fixed forms, their digest, and all spans."""
    found = find_personal_data(table(spark, tables_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != OTHER)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
