"""Personal data in texts: strict patterns, and patterns of context learned from what those find.

Emails, IP addresses, payment cards and phone numbers that match a strict
format are the seeds. The words before them are lexical patterns. Patterns and
the identifier-like tokens that follow them form a graph: a pattern is trusted
by the share of trusted tokens after it, and a token by the patterns it
follows. After a few rounds, trusted patterns give away identifiers that the
strict formats miss. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources import storage

KINDS = ("email", "ip", "card", "phone")

#: Format of each kind. A match can only begin where a run of its characters begins, or
#: where the last match ended, which keeps long runs without a match linear.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text has no match of the kind.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Tokens with a digit or an at sign, and what such a token must look like to be of a kind.
TOKEN = r"(?<![A-Za-z0-9._%@+-])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9._%@+-]*[A-Za-z0-9]"
LOOKS = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[0-9]+(\.[0-9]+){2,}$",
    "card": r"^[0-9-]{12,23}$",
    "phone": r"^\+?[0-9][0-9.-]{5,15}[0-9]$",
}
CONTEXT_CHARACTERS = 60
_FOUND = "array<struct<start:int,end:int,value:string,context:string>>"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _running(numbers: str, step: str) -> str:
    """SQL for what ``step`` (of the result so far and ``x``, from 0) makes of all numbers before each place of an array.

    Appending to an array copies it, so this goes in blocks of 256 places: first
    within each block, then from block to block. Long texts stay cheap.
    """

    def scan(array: str) -> str:
        return f"""slice(aggregate({array}, cast(array(0) as array<int>),
            (so_far, x) -> concat(so_far, array({step.format("element_at(so_far, -1)")}))), 1, size({array}))"""

    total = f"aggregate(b, 0, (t, x) -> {step.format('t')})"
    shifted = f"transform({scan('b')}, x -> {step.format('t')})"
    blocks = "transform(sequence(0, size(numbers) div 256), i -> slice(numbers, cast(i * 256 + 1 as int), 256))"
    joined = f"flatten(zip_with(blocks, carried, (b, t) -> {shifted}))"
    carried = _let("totals", f"transform(blocks, b -> {total})", scan("totals"))
    return _let("numbers", numbers, _let("blocks", blocks, _let("carried", carried, joined)))


def _matches(text: str, pattern: str) -> str:
    """SQL for every match in column ``text``: code points, value and the two words before it."""
    quoted = "r'" + pattern.replace("'", "\\'") + "'"
    parts = f"""filter(zip_with(regexp_extract_all({text}, {quoted}, 0), split({text}, {quoted}, -1),
        (found, gap) -> struct(found, gap)), p -> p.found is not null)"""
    before = _running("transform(parts, p -> length(p.gap) + length(p.found))", "{} + x")
    spans = f"""zip_with(parts, {before}, (p, at) -> struct(
        at + length(p.gap) as start,
        at + length(p.gap) + length(p.found) as end,
        p.found as value,
        lower(substring_index(rtrim(translate(right(p.gap, {CONTEXT_CHARACTERS}), '\\n\\r\\t', '   ')), ' ', -2)) as context))"""
    return _let("parts", parts, spans)


def _apart(tokens: str, spans: str) -> str:
    """SQL for those of ``tokens`` that overlap none of ``spans``: no earlier one reaches them, no later one starts in them."""
    far = 2_000_000_000
    every = f"""array_sort(concat(
        transform({spans}, s -> struct(s.start, false as free, s.end, s.value, s.context)),
        transform({tokens}, s -> struct(s.start, true as free, s.end, s.value, s.context))))"""
    behind = _running("transform(every, s -> if(s.free, 0, s.end))", "greatest({}, x)")
    ahead = _running(f"transform(reverse(every), s -> if(s.free, 0, {far} - s.start))", "greatest({}, x)")
    near = f"zip_with({behind}, reverse({ahead}), (reach, next) -> struct(reach, {far} - next as next))"
    free = f"""filter(zip_with(every, {near}, (s, near) -> struct(s, near)),
        e -> e.s.free and e.near.reach <= e.s.start and e.near.next >= e.s.end)"""
    return _let("every", every, f"transform({free}, e -> struct(e.s.start, e.s.end, e.s.value, e.s.context))")


def _valid(kind: str) -> str:
    """SQL condition on a match ``m`` for the checks that its format cannot state."""
    digits = "regexp_replace(m.value, '[^0-9]', '')"
    if kind == "ip":
        return "forall(split(m.value, '[.]'), part -> length(ltrim('0', part)) <= 3 and cast(right(part, 3) as int) <= 255)"
    if kind == "phone":
        return f"length({digits}) between 10 and 15"
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less nine if that has two digits.
        return f"""length({digits}) between 14 and 19 and aggregate(
            transform(filter(split(reverse({digits}), ''), d -> d <> ''), (d, i) -> (1 + i % 2) * int(d)),
            0, (total, d) -> total + if(d > 9, d - 9, d)) % 10 = 0"""
    return "true"


def strict_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with ``found``, the format matches by kind, and ``tokens``, other identifier-like tokens.

    Null text counts as empty.
    """
    digit = "text rlike '[0-9]'"
    signs = {k: (f"contains(text, '{s}')" if s else "true") + ("" if k == "email" else f" and {digit}") for k, s in SIGNS.items()}
    found = documents.withColumn("text", F.coalesce("text", F.lit("")))
    for kind in KINDS:
        spans = f"filter({_matches('text', FORMATS[kind])}, m -> {_valid(kind)})"
        found = found.withColumn(kind, F.expr(f"case when {signs[kind]} then {spans} else cast(array() as {_FOUND}) end"))
    labelled = ", ".join(
        f"transform({k}, m -> struct(m.start, {i} as kind, m.end, m.value, m.context))" for i, k in enumerate(KINDS)
    )
    found = found.withColumn("found", F.expr(f"array_sort(concat({labelled}))")).drop(*KINDS)
    tokens = f"""case when {digit} or contains(text, '@') then {_apart(_matches('text', TOKEN), 'found')}
        else cast(array() as {_FOUND}) end"""
    return found.withColumn("tokens", F.expr(tokens))


def learned_spans(found: DataFrame, rounds: int, min_seeds: int, min_trust: float) -> DataFrame:
    """Tokens that trusted patterns give away, as ``doc_id``, ``text_hash`` and a list of ``learned`` spans.

    ``found`` has ``doc_id``, ``text_hash``, ``found`` and ``tokens``. A pattern
    is a kind and two words before it. Its trust is the mean trust of what
    follows it, and it needs ``min_seeds`` different seeds after it. A token's
    trust is that of its best pattern. Counts are summed before they are joined.
    """
    kinds = F.array(*map(F.lit, KINDS))
    seeds = found.select(F.explode("found").alias("m")).select("m.context", F.col("m.kind").alias("kind"), "m.value")
    seeds = seeds.where("context <> ''").groupBy("context", "kind", "value").agg(F.count("*").alias("n"))
    places = found.select("doc_id", "text_hash", F.explode("tokens").alias("t"))
    places = places.select("doc_id", "text_hash", "t.*").where("context <> ''")
    tokens = places.groupBy("context", "value").agg(F.count("*").alias("n"))
    # Tokens are followed only where some seed follows the same words.
    patterns = seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds"), F.sum("n").alias("seed_n"))
    patterns = storage.cut_lineage(found.sparkSession, patterns.where(F.col("seeds") >= min_seeds))
    every_seed = seeds.groupBy("context").agg(F.sum("n").alias("all_seed_n"))
    looks = F.expr("case " + " ".join(f"when kind = {i} then value rlike '{LOOKS[k]}'" for i, k in enumerate(KINDS)) + " end")
    edges = patterns.join(tokens, "context").withColumn("fits", looks).join(every_seed, "context")
    edges = storage.cut_lineage(found.sparkSession, edges)
    trust = edges.where("fits").select("kind", "value").distinct().withColumn("trust", F.lit(0.0))
    for _ in range(rounds):
        scored = (
            edges.join(trust, ["kind", "value"], "left")
            .groupBy("context", "kind")
            .agg(
                F.sum(F.col("n") * F.when(F.col("fits"), F.greatest("trust", F.lit(0.5))).otherwise(0.0)).alias("trusted"),
                F.sum("n").alias("others"),
                F.first("seed_n").alias("seed_n"),
                F.first("all_seed_n").alias("all_seed_n"),
            )
            .withColumn("pattern_trust", (F.col("seed_n") + F.col("trusted")) / (F.col("all_seed_n") + F.col("others")))
        )
        trust = (
            edges.where("fits")
            .join(scored.select("context", "kind", "pattern_trust"), ["context", "kind"])
            .groupBy("kind", "value")
            .agg(F.max("pattern_trust").alias("trust"))
        )
        trust = storage.cut_lineage(found.sparkSession, trust)
    good = edges.where("fits").join(trust.where(F.col("trust") >= min_trust), ["kind", "value"]).select("context", "value", "kind", "trust")
    best = good.groupBy("context", "value").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
    return (
        places.join(best, ["context", "value"])
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("learned"))
    )


def find_spans(
    documents: DataFrame, rounds: int = 3, min_seeds: int = 5, min_trust: float = 0.7
) -> tuple[DataFrame, DataFrame]:
    """Format matches of every row, and learned spans of the texts that have any.

    The first table has ``doc_id``, ``text_hash`` and ``found``, one row for each
    row of ``documents``; the second has ``doc_id``, ``text_hash`` and
    ``learned``. Spans are structs of ``start``, ``kind`` (its place in
    ``KINDS``) and ``end`` in code points.
    """
    rows = strict_spans(documents.select("doc_id", "text")).withColumn("text_hash", F.xxhash64("text")).drop("text")
    rows = storage.cut_lineage(documents.sparkSession, rows)
    strict = rows.withColumn("found", F.expr("transform(found, m -> struct(m.start, m.kind, m.end))")).drop("tokens")
    return strict, learned_spans(rows, rounds, min_seeds, min_trust)


def with_learned(rows: DataFrame, learned: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``text_hash``, ``found``) with all spans in ``spans``."""
    same = rows.doc_id.eqNullSafe(learned.doc_id) & (rows.text_hash == learned.text_hash)
    joined = rows.join(learned.select(F.col("doc_id"), "text_hash", "learned"), same, "left").select(rows["*"], "learned")
    return joined.withColumn(
        "spans", F.when(F.col("learned").isNull(), F.col("found")).otherwise(F.array_sort(F.concat("found", "learned")))
    ).drop("learned")


def span_text(spans: str) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    names = f"array({', '.join(repr(k) for k in KINDS)})"
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',')")


def _masked(text: str, spans: str, names: str) -> str:
    """SQL for column ``text`` with every span replaced by its kind's name.

    Counting characters from the start of a long text for each span would be
    slow, so pieces are taken from blocks of 1,024 characters.
    """

    def piece(first: str, last: str) -> str:
        some = f"slice(blocks, cast({first} div 1024 + 1 as int), cast(({last} - 1) div 1024 - {first} div 1024 + 1 as int))"
        return f"if({last} <= {first}, '', substring(array_join({some}, ''), {first} % 1024 + 1, {last} - {first}))"

    reach = _running(f"transform({spans}, s -> s.end)", "greatest({}, x)")
    marks = f"""transform(filter(zip_with({spans}, {reach}, (s, at) -> struct(s, at)), e -> e.s.start >= e.at),
        e -> concat({piece("e.at", "e.s.start")}, '<', {names}[e.s.kind], '>'))"""
    rest = _let("last", f"array_max(transform({spans}, s -> s.end))", piece("last", f"length({text})"))
    return _let("blocks", f"regexp_extract_all({text}, r'(?s).{{1,1024}}', 0)", f"concat(array_join({marks}, ''), {rest})")


def redact(documents: DataFrame, **learning) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as ``<email>``.

    Overlapping spans become one mark, that of the first. Null texts stay null
    and all columns keep their values otherwise.
    """
    found = strict_spans(documents.select("doc_id", "text"))
    rows = storage.cut_lineage(
        documents.sparkSession,
        found.where("size(found) + size(tokens) > 0").withColumn("text_hash", F.xxhash64("text")).drop("text"),
    )
    learned = learned_spans(rows, **({"rounds": 3, "min_seeds": 5, "min_trust": 0.7} | learning))
    spans = rows.withColumn("found", F.expr("transform(found, m -> struct(m.start, m.kind, m.end))")).drop("tokens")
    spans = with_learned(spans.dropDuplicates(["doc_id", "text_hash"]), learned).where("size(spans) > 0")
    spans = spans.select(F.col("doc_id").alias("_pii_doc"), F.col("text_hash").alias("_pii_text"), F.col("spans").alias("_pii_spans"))
    names = f"array({', '.join(repr(k) for k in KINDS)})"
    masked = F.expr(_masked("text", "_pii_spans", names))
    same = F.col("doc_id").eqNullSafe(F.col("_pii_doc")) & (F.xxhash64("text") == F.col("_pii_text"))
    return (
        documents.join(spans, same, "left")
        .withColumn("text", F.when(F.col("_pii_spans").isNotNull(), masked).otherwise(F.col("text")))
        .select(*documents.columns)
    )
