"""Personal data and secrets in documents: known forms by pattern, other forms by the company they keep.

E-mail and IP addresses, card and phone numbers in their usual forms are found by regular expressions and checked.
Together with things that nothing but a password or key is called, they are seeds. The word before a thing, the word
behind it and its shape are lexical patterns. A pattern is trusted if nearly all different things that show it are known
as one kind, and what else shows a trusted context is taken for that kind, which makes more patterns trusted. This goes
on until nothing new is found. All of it runs as Spark SQL expressions, windows, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.llm.ordered import KEY, with_own
from tapeflow.session import materialize

#: The seeds' forms. Possessive groups don't recurse, and a match that fails at the start of a run of its
#: characters isn't tried again inside the run, so that long runs take linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: All kinds, in the order of their numbers.
KINDS = [*FORMS, "secret"]

#: What may be personal data in another form: a word with a digit or `@` in it and groups of digits behind it, of some length together.
MIN_LENGTH = 6
CANDIDATE = (
    r"(?<![0-9A-Za-z._%+()@-])(?=[A-Za-z._%+()-]*+[0-9@])"
    r"[+(]*+[0-9A-Za-z]++(?:[._%+()@-]++[0-9A-Za-z]++)*+(?:[\x20-][0-9]{2,}+)*+"
)

#: The last word before a candidate and the first behind it, with what stands between.
WORD_BEFORE, WORD_BEHIND = r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++[^\p{L}\p{N}]*+\z", r"\A[^\p{L}\p{N}]*+[\p{L}\p{N}]++"

#: Seeds of secrets: words in front of them, and the form of a cloud provider's access keys.
SECRET_WORD, ACCESS_KEY = r"^(?:password|passwd|pwd|secret|token|apikey|key)\s*[=:]", r"^(?:AKIA|ASIA)[0-9A-Z]{16}$"

#: Different things that must show a pattern, and the shares of them that must be of one kind: for words, and for shapes.
SUPPORT, WORD_PRECISION, SHAPE_PRECISION = 20, 0.9, 0.99

#: A part of an IP address: 0 to 255, with leading zeros or without.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts twice, digit by digit."""

    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, number: int, pattern: str, keep=None) -> Column:
    """For each match the characters before it (`gap`, from the last one) and in it (`size`), and whether it counts.

    The text between the matches has one piece more than there are matches, so both together give the positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def match(piece: Column, i: Column) -> Column:
        context = {
            "found": piece["found"],
            "before": F.lower(F.regexp_extract(piece["between"], WORD_BEFORE, 0)),
            "behind": F.lower(F.regexp_extract(piece["next"], WORD_BEHIND, 0)),
        }
        return F.struct(
            F.lit(number).alias("kind"), i.alias("at"), F.length(piece["between"]).alias("gap"), F.length(piece["found"]).alias("size"),
            (keep(piece["found"]) if keep else F.length(piece["found"]) >= MIN_LENGTH).alias("counts"),
            *((F.lit(None).cast("string") if keep else column).alias(name) for name, column in context.items()),
        )

    following = F.slice(between, F.lit(2), F.size(found))
    return F.transform(F.arrays_zip(between.alias("between"), found.alias("found"), following.alias("next")), match)


def find_places(docs: DataFrame) -> DataFrame:
    """All checked forms and candidates: `_key`, `kind` (null for candidates), `start`, `end`, `found`, `before`, `behind`."""
    text = F.col("text")
    kinds = [
        F.when(text.contains("@") if kind == "email" else text.rlike("[0-9]"), _matches(text, n, form, lambda found, kind=kind: _is_valid(kind, found)))
        for n, (kind, form) in enumerate(FORMS.items())
    ]
    kinds.append(F.when(text.rlike("[0-9@]"), _matches(text, len(KINDS), CANDIDATE)))
    none = F.array().cast("array<struct<kind: int, at: int, gap: int, size: int, counts: boolean, found: string, before: string, behind: string>>")
    matches = docs.select(KEY, F.explode(F.concat(*(F.coalesce(kind, none) for kind in kinds))).alias("match")).select(KEY, "match.*")
    so_far = Window.partitionBy(KEY, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        matches.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far).cast("int"))
        .filter("size is not null and counts")
        .select(KEY, F.when(F.col("kind") < len(KINDS), F.col("kind")).alias("kind"), (F.col("end") - F.col("size")).alias("start"), "end", "found", "before", "behind")
    )


def with_seeds(places: DataFrame) -> DataFrame:
    """The candidates, with the kind of a checked form that they overlap, or of secrets if they are sure to be one, as `seed`."""
    checked = F.col("kind").isNotNull()
    from_start = Window.partitionBy(KEY).orderBy("start", ~checked).rowsBetween(Window.unboundedPreceding, -1)
    from_end = Window.partitionBy(KEY).orderBy(F.desc("start"), checked).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max(F.when(checked, F.struct("end", "kind"))).over(from_start)
    later = F.min(F.when(checked, F.struct("start", "kind"))).over(from_end)
    secret = F.when(F.col("before").rlike(SECRET_WORD) | F.col("found").rlike(ACCESS_KEY), KINDS.index("secret"))
    return (
        places.withColumns({"earlier": earlier, "later": later}).filter("kind is null")
        .withColumn("overlapped", F.when(F.col("earlier.end") > F.col("start"), F.col("earlier.kind")).when(F.col("later.start") < F.col("end"), F.col("later.kind")))
        .select(KEY, "start", "end", "found", "before", "behind", "overlapped", F.coalesce("overlapped", secret).alias("seed"))
    )


def discover(places: DataFrame) -> DataFrame:
    """Personal data and secrets beyond the checked forms, which they never overlap: `_key`, `kind`, `start`, `end`."""
    things = materialize(with_seeds(places))
    marks = F.regexp_replace("found", "[0-9A-Za-z]+", "")
    letters = [F.when(F.col("found").rlike(f"[{some}]"), some).otherwise("") for some in ("0-9", "a-z", "A-Z")]
    shape = F.concat(F.lit("="), *letters, marks, F.length("found").cast("string"))
    words = [F.when(F.col(name) != "", F.concat(F.lit(sign), F.col(name))) for name, sign in (("before", "<"), ("behind", ">"))]
    # The graph's edges: which things show which patterns, however often.
    edges = materialize(
        things.select("found", F.explode(F.array(*words, shape)).alias("pattern")).filter("pattern is not null").distinct()
    )
    known = materialize(things.filter("seed is not null").groupBy("found").agg(F.min("seed").alias("kind")))
    n, before = known.count(), -1
    while n > before:
        kinds = [F.count_if(F.col("kind") == k) for k in range(len(KINDS))]
        best = F.array_max(F.array(*(F.struct(count.alias("n"), F.lit(k).alias("kind")) for k, count in enumerate(kinds))))
        needed = F.when(F.col("pattern").startswith("="), SHAPE_PRECISION).otherwise(WORD_PRECISION)
        trusted = (
            edges.join(known, "found", "left").groupBy("pattern").agg(F.count("*").alias("total"), best.alias("best"))
            .filter((F.col("total") >= SUPPORT) & (F.col("best.n") >= needed * F.col("total"))).select("pattern", F.col("best.kind").alias("kind"))
        )
        found = edges.join(trusted, "pattern").groupBy("found").agg(F.min("kind").alias("kind"))
        known = materialize(known.unionByName(found.join(known, "found", "left_anti")))
        n, before = known.count(), n
    return things.filter("overlapped is null").join(known, "found").select(KEY, "kind", "start", "end")


def find_in_keyed(docs: DataFrame) -> DataFrame:
    """Spans of rows that have their `_key` already: `_key`, `kind` (number), `start`, `end`, and whether a checked form gave it (`checked`)."""
    places = materialize(find_places(docs))
    checked = places.filter("kind is not null").select(KEY, "kind", "start", "end", F.lit(True).alias("checked"))
    return checked.unionByName(discover(places).withColumn("checked", F.lit(False)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`_key` and `doc_id` of every row, plus `base` and `spans`: arrays of (kind number, start, end) in order.

    Kinds are numbered as in `KINDS`. `base` holds the checked forms alone; `spans` also what their contexts
    led to, which never overlaps them. Positions count code points, `end` exclusive. Every row is kept; null and
    empty texts have no spans. Rows with the same id, or none, are searched on their own; other columns are ignored.
    """
    docs = with_own(docs)
    span = F.struct("kind", "start", "end")
    found = find_in_keyed(docs).groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("checked"), span))).alias("base"), F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return docs.select(KEY, "doc_id").join(found, KEY, "left").select(KEY, "doc_id", *(F.coalesce(name, none).alias(name) for name in ("base", "spans")))


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data and secrets in `text` replaced by their kind, such as `<email>`; a null text stays null.

    Where spans overlap, every character of them goes. All other columns stay as they are.
    """
    names = docs.columns
    docs = with_own(docs)
    before = Window.partitionBy(KEY).orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        find_in_keyed(docs).withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0))).filter("end > done")
        .groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("done", F.greatest("start", "done").alias("start"), "end", "kind"))).alias("cuts"))
    )
    kinds = F.array(*(F.hex(F.encode(F.lit(f"<{kind}>"), "UTF-32")) for kind in KINDS))
    mark = F.lit("0000FEFF")  # decoding takes one byte-order mark off

    def redacted(wide: Column) -> Column:
        """The text without its cuts. `wide` has four bytes for each character: a piece is taken out without reading the text before it."""
        piece = lambda start, n: F.hex(F.substring(wide, start * 4 + 1, n * 4))
        kept = F.transform("cuts", lambda cut: F.concat(piece(cut["done"], cut["start"] - cut["done"]), F.get(kinds, cut["kind"])))
        last = F.element_at("cuts", -1)["end"]
        return F.decode(F.unhex(F.concat(mark, F.array_join(kept, ""), piece(last, F.length("own.text") - last))), "UTF-32")

    # As the variable of a lambda the wide text is made once a row; as a column it would be copied for every cut.
    wide = F.array(F.encode(F.col("own.text"), "UTF-32"))
    text = F.when(F.col("cuts").isNotNull(), F.get(F.transform(wide, redacted), 0)).otherwise(F.col("own.text"))
    rows = docs.select(KEY, "own").join(cuts, KEY, "left")
    return rows.select(*(text.alias("text") if name == "text" else F.col(f"own.`{name}`") for name in names))
