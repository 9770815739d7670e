"""Personal data in texts: known forms first, then what stands in the same contexts.

Addresses, card and phone numbers of the known forms are seeds. The words around
them become patterns; patterns and the values found in them form a graph that
Spark scores in turns: a pattern is as good as its values, a value as good as
its patterns. Good patterns then reveal identifiers of unknown form.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

ADDRESS_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may be an identifier of unknown form: numbers in groups, and words with a digit and an @ or written-out "at".
NUMBER_LIKE = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![\w])")
MAIL_LIKE = re.compile(r"(?<![\w.%+-])[\w.%+-]{2,64}[\x20]?[\[(](?:at|AT)[\])][\x20]?[\w-]{1,64}(?:(?:\.|[\x20]?[\[(](?:dot|DOT)[\])][\x20]?)[\w-]{1,64})+")
WORD = re.compile(r"[^\W\d_]+")

#: Turns of scoring; what a pattern needs to reveal new values.
TURNS, LEAST_SEEDS, LEAST_CONFIDENCE = 3, 3, 0.8
CONTEXT = 48


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(ADDRESS_SIGNS))
        host = MAIL_HOST.match(text, at)
        if start < at and host:
            yield start, host.end()
            done = host.end()
        else:
            done = at + 1
        at = text.find("@", done)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of values of the known forms, by kind, then place."""
    out = [(0, *span) for span in _emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255
                                                             for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The contexts of a value: two words before it, and one on each side."""
    before = WORD.findall(text[max(0, start - CONTEXT):start].lower())
    after = WORD.findall(text[end:end + CONTEXT].lower())
    found = [" ".join(before[-2:]) + " _"] if len(before) > 1 else []
    return [*found, f"{before[-1]} _ {after[0]}"] if before and after else found


def _mentions(text: str) -> tuple[list[tuple[int, int, int]], list[dict]]:
    if not re.search(r"[0-9@]|[\[(](?:at|AT)[\])]", text):
        return [], []
    base = known_forms(text)
    rows = [{"kind": k, "start": s, "end": e, "value": text[s:e], "patterns": _patterns(text, s, e)} for k, s, e in base]
    taken = sorted((s, e) for _, s, e in base)
    for pattern in (NUMBER_LIKE, MAIL_LIKE):
        i = 0
        for m in pattern.finditer(text):
            while i < len(taken) and taken[i][1] <= m.start():
                i += 1
            if all(e <= m.start() or m.end() <= s for s, e in taken[i:i + 4]):
                rows.append({"kind": None, "start": m.start(), "end": m.end(), "value": m[0],
                             "patterns": _patterns(text, *m.span())})
    return base, rows


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    mention = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
    for whole in batches:
        for first in range(0, whole.num_rows, 1000):
            batch = whole.slice(first, 1000)
            found = [_mentions(t.as_py() or "") for t in batch.column("text")]
            written = [",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in base) for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([[dict(zip(("kind", "start", "end"), x)) for x in b] for b, _ in found], span),
                 pa.array([hashlib.sha256(w.encode()).hexdigest() for w in written]),
                 pa.array([m for _, m in found], mention)], ["doc", "base", "base_sha256", "mentions"])


def score_patterns(edges: DataFrame) -> DataFrame:
    """``pattern``, ``kind``, ``confidence`` of patterns good enough to reveal new values.

    ``edges`` has one row for each ``pattern`` and ``value`` found in it, with the
    value's ``kind`` if it is a seed. A pattern's confidence in a kind is the
    mean score of its values, counting one unknown value more; a value's score is
    1 for seeds, else the chance that at least one of its patterns is right.
    """
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    good = seeds.where(F.col("seeds") >= LEAST_SEEDS).join(sizes, "pattern").withColumn(
        "confidence", F.col("seeds") / (F.col("size") + 1))
    new = edges.where("kind is null").select("pattern", "value")
    for _ in range(TURNS):
        doubt = F.sum(F.log(1 - F.least("confidence", F.lit(0.999))))
        values = new.join(good, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score"))
        gained = new.join(values, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        good = good.drop("confidence", "gained").join(gained, ["pattern", "kind"], "left").withColumn(
            "confidence", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("size") + 1)).checkpoint()
    return good.where(F.col("confidence") >= LEAST_CONFIDENCE).select("pattern", "kind", "confidence")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base``, ``base_sha256`` and ``spans`` for every document.

    ``base`` has the values of known forms, ``spans`` also those that good
    patterns reveal, both as array<struct<kind, start, end>> by kind, then start;
    kinds count from 0 in the order of KINDS, places are code points, ends
    exclusive. ``base_sha256`` is the digest of kind:start:end, joined by commas.
    Null texts count as empty. Keys must be unique integers.
    """
    found = stored(
        docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
            _extract, "doc long, base array<struct<kind:int,start:int,end:int>>, base_sha256 string,"
                      " mentions array<struct<kind:int,start:int,end:int,value:string,patterns:array<string>>>"),
        "mentions")
    mentions = found.select("doc", F.inline("mentions")).withColumn("pattern", F.explode("patterns"))
    edges = stored(mentions.select("pattern", "value", "kind").distinct(), "pattern-values")
    good = score_patterns(edges)
    revealed = (
        mentions.where("kind is null").drop("kind").join(good, "pattern")
        .groupBy("doc", "start", "end").agg(F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("kind"))
        .groupBy("doc").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    return found.join(revealed, "doc", "left").select(
        F.col("doc").alias(key), "base", "base_sha256",
        F.array_sort(F.concat("base", F.coalesce("more", F.expr("cast(array() as array<struct<kind:int,start:int,end:int>>)"))))
        .alias("spans"))
