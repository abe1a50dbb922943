"""Secrets in texts, with their parts linked inside scopes; DataFrame functions only.

Plain finds stand on their own: a value assigned to a password-like name, an
access key id, a long run of hexadecimal digits.  Weaker candidates mean
something only together: a login name, an unlabelled random-looking string and
an endpoint are reported only where the parts that complete them lie in the
same scope, a stretch of text around them.

A span is a struct (start, end, kind) in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.names import others, unused

#: Plain kinds: pattern, group whose length counts, least length.
PLAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Weak kinds: pattern, group whose length counts, least length.
WEAK = {
    "login": (r"""((?i:username|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 2, 3),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])", 0, 32),
    "endpoint": (r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", 0, 8),
}
KINDS = [*PLAIN, *WEAK]
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "opaque")
#: Two parts whose starts are this many code points apart or less share a scope.
SCOPE = 200
SPANS = "array<struct<start:int,end:int,kind:int>>"


def spans(text: Column, kind: str) -> Column:
    """All finds of one kind from the left, without overlaps; what is too short still uses up its text."""
    pattern, group, least = (PLAIN | WEAK)[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text is its pieces between the finds and the finds in turn, so their lengths add up to positions.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    empty = F.array().cast(SPANS)

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(x["counted"]) >= least, F.concat(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    found = F.aggregate(F.filter(parts, lambda x: x["whole"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _scopes(found: Column, kinds: tuple[str, ...]) -> Column:
    """The scopes that hold a part of one of the kinds; scope k covers two steps of ``SCOPE`` from step k."""
    held = F.filter(found, lambda s: s["kind"].isin([KINDS.index(k) for k in kinds]))
    return F.array_distinct(F.flatten(F.transform(held, lambda s: _of(s))))


def _of(span: Column) -> Column:
    step = F.floor(span["start"] / SCOPE)
    return F.array(step - 1, step)


def find_secrets(docs: DataFrame, text: str = "text", plain: str = "plain_secrets", into: str = "secrets") -> DataFrame:
    """Adds two arrays of spans, each in order of start, then kind: the plain finds, and all finds.

    All finds are the plain ones and those weak candidates that are complete in
    a scope: a login name with a secret, an unlabelled string with an
    identifier or an endpoint, an endpoint with both an identifier and a
    secret.  A candidate that overlaps a plain find is part of it.  Parts join
    through the scopes they lie in, never as pairs.  A null or empty text has
    no spans.  Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base, weak, every, ids, keys, ends = unused(docs, "base", "weak", "every", "ids", "keys", "ends")
    out = docs.withColumn(base, F.concat(*[spans(whole, k) for k in PLAIN])) \
        .withColumn(weak, F.concat(*[spans(whole, k) for k in WEAK])) \
        .withColumn(weak, F.filter(weak, lambda w: ~F.exists(base, lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))) \
        .withColumn(every, F.concat(base, weak)) \
        .withColumn(ids, _scopes(F.col(every), IDENTIFIERS)).withColumn(keys, _scopes(F.col(every), SECRETS)) \
        .withColumn(ends, _scopes(F.col(every), ("endpoint",)))

    def complete(w: Column) -> Column:
        with_id, with_key, with_end = (F.arrays_overlap(_of(w), F.col(c)) for c in (ids, keys, ends))
        return F.when(w["kind"] == KINDS.index("login"), with_key).when(w["kind"] == KINDS.index("opaque"), with_id | with_end) \
            .otherwise(F.arrays_overlap(_of(w), F.array_intersect(ids, keys)))

    def ordered(found: Column) -> Column:
        by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
        return F.transform(by_start, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    return out.select(*others(docs, plain, into), ordered(F.col(base)).alias(plain), ordered(F.concat(base, F.filter(weak, complete))).alias(into))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``mask``; overlapping spans become one mask.

    ``n_chars``, if there is such a column, becomes the new length.  Texts
    without finds, null ones included, stay as they are.
    """
    plain, spans_ = unused(docs, "plain", "found")
    found = find_secrets(docs, text, plain, spans_)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"])
        more = F.when(s["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(gap, F.lit(mask))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), more.alias("parts"))

    def rest(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(F.col(text), acc["at"] + 1, F.length(F.col(text))))

    some = F.size(spans_) > 0
    out = found.withColumn(text, F.when(some, F.aggregate(spans_, start, step, rest)).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(some, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*others(docs))
