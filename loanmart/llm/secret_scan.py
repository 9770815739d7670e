"""Search for credentials in texts, with Spark's own functions only.

Plain secrets are found by their form. A token that merely looks random is weak
evidence on its own; it is reported only where an access identifier that it could
belong to stands nearby, or an endpoint with such an identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.tables import stored

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"

#: An account, client or access key name given for a login.
IDENTIFIER = r"""(?i:access_?key_?id|client_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
ENDPOINT = r"""(?:[a-z][a-z0-9+.-]{1,9}://|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9._~:/?#@%&=+-]{4,}"""
#: A token long enough for a key; it must also mix capitals, small letters and digits.
RANDOM_TOKEN = r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=.-])"

#: Order of the kinds at the same start.
KINDS = ("assign", "access", "hex", "linked")


#: Matches whose places are summed up together; keeps the time in proportion to the matches.
GROUP = 64


def _matches(text: str, pattern: str, hint: Column, keep=None, group: int = 0) -> Column:
    """Spans of a pattern as array<struct<start, end>> in code points, end exclusive.

    Spark returns matches without their places, so these are summed up from the
    matches and the text between them, first by groups of matches, then inside
    each group. ``hint`` cheaply rules out most texts.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(F.split(text, pattern, -1), hits, lambda before, hit: F.struct(
        F.length(before).alias("before"), F.length(hit).alias("hit")))
    found = F.filter(F.arrays_zip(sizes.alias("size"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part")),
                     lambda x: x["size"]["hit"].isNotNull())
    # In a one-element array, the matches are found once, not once per group.
    groups = F.flatten(F.transform(F.array(found), lambda all_found: F.when(F.size(all_found) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_found) - 1) / GROUP).cast("int")),
        lambda k: F.slice(all_found, k * GROUP + 1, GROUP)))))
    length = lambda x: x["size"]["before"] + x["size"]["hit"]
    empty = lambda fields: F.expr(f"cast(array() as array<struct<{fields}>>)")

    def place(done: Column, some: Column) -> Column:
        return F.struct(
            F.aggregate(some, done["at"], lambda at, x: at + length(x)).alias("at"),
            F.array_append(done["groups"], F.struct(done["at"].alias("at"), some.alias("some"))).alias("groups"))

    def inside(done: Column, x: Column) -> Column:
        start = done["at"] + x["size"]["before"]
        end = start + x["size"]["hit"]
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
            start.alias("start"), end.alias("end"), x["part"].alias("part"))).alias("spans"))

    placed = F.aggregate(groups, F.struct(F.lit(0).alias("at"), empty(
        "at:int,some:array<struct<size:struct<before:int,hit:int>,part:string>>").alias("groups")), place, lambda done: done["groups"])
    spans = F.flatten(F.transform(placed, lambda g: F.aggregate(
        g["some"], F.struct(g["at"].alias("at"), empty("start:int,end:int,part:string").alias("spans")), inside,
        lambda done: done["spans"])))
    if keep is not None:
        spans = F.filter(spans, keep)
    spans = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return F.when(hint, F.coalesce(spans, empty("start:int,end:int"))).otherwise(empty("start:int,end:int"))


def _written(spans: Column) -> Column:
    """Spans of all kinds as text: kind:start:end by start, then kind, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def _of_kind(column: str, kind: int) -> Column:
    return F.transform(column, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _beside(some: DataFrame, others: DataFrame, reach: int, how: str = "left_semi") -> DataFrame:
    """The spans of ``some`` with one of ``others`` at most ``reach`` characters away; 0 is an overlap.

    The interval join runs on equal keys: the text is cut into scopes, and each
    span looks into its own and both next ones.
    """
    width = max(reach, 200)
    some = some.withColumn("scopes", F.expr(f"sequence(start div {width} - 1, end div {width} + 1)"))
    others = others.select("key", F.col("start").alias("from"), F.col("end").alias("to"), F.explode(F.expr(
        f"sequence(start div {width}, end div {width})")).alias("scope"))
    near = F.expr(f"from < end + {reach} and start < to + {reach}") if reach == 0 else F.expr(
        f"from <= end + {reach} and start <= to + {reach}")
    hit = some.withColumn("scope", F.explode("scopes")).join(others, ["key", "scope"]).where(near).select("key", "start", "end")
    return some.drop("scopes").join(hit.distinct(), ["key", "start", "end"], how)


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """Weak tokens whose counterparts stand nearby, per document.

    A counterpart is an access identifier, or an endpoint that has one nearby
    itself. An endpoint alone is any web link, so it links nothing.
    """
    parts = parts.where(F.size("token") > 0)
    spans = lambda *kinds: parts.select("key", F.inline(F.concat(*kinds)))
    identifiers = spans("access", "identifier")
    counterparts = identifiers.union(_beside(spans("endpoint"), identifiers, reach))
    near = _beside(spans("token"), counterparts, reach)
    free = _beside(near, spans("assign", "access", "hex", "identifier", "endpoint"), 0, "left_anti")
    return free.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("linked"))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """Secrets of every text: ``key``, counts by kind, and their places as text.

    ``n_assign``, ``n_access`` and ``n_hex`` count values given to a password,
    token or key, access key ids, and long hexadecimal runs; ``base`` lists
    these, ``spans`` also the tokens linked to counterparts within ``reach``
    characters. Null and empty texts hold nothing. Keys must be unique.
    """
    low = F.lower("text")
    mixed = lambda x: (x["part"].rlike("[0-9]") & x["part"].rlike("[a-z]") & x["part"].rlike("[A-Z]"))
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = stored(
        source.select(
            "key",
            _matches("text", ASSIGNED, low.contains("passw") | low.contains("secret") | low.contains("token")
                     | low.contains("api"), lambda x: F.length(x["part"]) >= 8, 2).alias("assign"),
            _matches("text", ACCESS_KEY, F.col("text").contains("AKIA")).alias("access"),
            _matches("text", HEX_RUN, F.col("text").rlike(HEX_RUN)).alias("hex"),
            _matches("text", IDENTIFIER, low.contains("id") | low.contains("user") | low.contains("login")).alias("identifier"),
            _matches("text", ENDPOINT, low.contains("://") | low.contains("host") | low.contains("endpoint")
                     | low.contains("server")).alias("endpoint"),
            _matches("text", RANDOM_TOKEN, F.col("text").rlike(RANDOM_TOKEN), mixed).alias("token")), "credentials")
    base = F.concat(_of_kind("assign", 0), _of_kind("access", 1), _of_kind("hex", 2))
    more = F.coalesce(_of_kind("linked", 3), F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))
    return parts.join(_linked(parts, reach), "key", "left").select(
        F.col("key").alias(key),
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        _written(base).alias("base"), _written(F.concat(base, more)).alias("spans"))
