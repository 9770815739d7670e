"""Resharding that moves the fewest bytes.

The stored files of a table are its old shards. A minimum-cost flow from their
sizes to the new shards' capacities says how many bytes stay and how many move;
the flow is then laid along the rows, so every transfer is a block of
consecutive rows. Only shards whose rows change are written.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanmart.llm.tables import stored
from loanmart.session import new_run_folder

#: Rows whose sizes are summed before places are looked up.
BLOCK_ROWS = 4096


def min_cost_flow(sizes: list[int], capacities: list[int]) -> tuple[list[int | None], list[int], list[int]]:
    """The new shard that each file stays in, the bytes of it that stay, and the bytes each new shard takes in.

    A file stays in at most one new shard and is the base of it; staying costs
    nothing, moving costs 1 a byte, whatever the target. The cheapest flow thus
    keeps the most bytes. Of two files and two shards, the larger file keeps at
    least as much in the larger shard as any other way round, so files and
    capacities matched in order of size solve it; where the moved bytes go makes
    no difference to the cost. Capacities must add up to the sizes.
    """
    home: list[int | None] = [None] * len(sizes)
    stay, enter = [0] * len(sizes), list(capacities)
    largest = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for i, j in zip(largest, sorted(range(len(capacities)), key=lambda j: -capacities[j])):
        home[i], stay[i] = j, min(sizes[i], capacities[j])
        enter[j] -= stay[i]
    return home, stay, enter


def row_size(text: str) -> Column:
    """Bytes a document takes: its text in UTF-8 and 16 for the rest of the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def _rows_at(rows: DataFrame, blocks: DataFrame, cuts: list[tuple[str, int]]) -> dict[tuple[str, int], tuple[int, int]]:
    """For byte offsets within files: the nearest row boundary, and the bytes before it."""
    if not cuts:
        return {}
    wanted = rows.sparkSession.createDataFrame(sorted(set(cuts)), "file string, cut long")
    hit = blocks.join(F.broadcast(wanted), "file").where("cut >= before and cut < before + size")
    inside = rows.join(F.broadcast(hit.select("file", "block", "cut", "before")), ["file", "block"])
    running = Window.partitionBy("file", "cut").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0))
    found = (
        inside.select("file", "cut", "block", "before", "size", (ahead + F.col("size") / 2 <= F.col("cut")).alias("left"))
        .groupBy("file", "cut", "block", "before")
        .agg(F.count_if("left").alias("n"), F.sum(F.when(F.col("left"), F.col("size")).otherwise(0)).alias("bytes")))
    return {(r.file, r.cut): (r.block * BLOCK_ROWS + r.n, r.before + r.bytes) for r in found.collect()}


def plan_transfers(rows: DataFrame, shards: int) -> list[tuple[str, int, int, int, int]]:
    """Blocks of rows and where they go: file, first row, end row, shard, slot of the first row.

    ``rows`` has ``file``, ``row`` (its number in the file, from 0), ``block`` and
    ``size``. Only totals per file and the few cut places reach the driver: at
    most two blocks per file and one per new shard.
    """
    blocks = rows.groupBy("file", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))), "blocks")
    files = sorted(blocks.groupBy("file").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect())
    total = sum(f.size for f in files)
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    home, stay, enter = min_cost_flow([f.size for f in files], capacities)

    cut = _rows_at(rows, blocks, [(f.file, stay[i]) for i, f in enumerate(files) if 0 < stay[i] < f.size])
    kept = [cut[f.file, stay[i]] if 0 < stay[i] < f.size else (f.n, f.size) if stay[i] else (0, 0)
            for i, f in enumerate(files)]
    # The moved rows of all files form one line, which the entered shards share in order.
    line, moved = [], 0
    for f, (row, size) in zip(files, kept):
        line.append((moved, f, row, size))
        moved += f.size - size
    needs = [(j, need) for j, need in enumerate(enter) if need]
    ends, reached = [], 0
    for j, need in needs:
        reached += need
        ends.append(moved * reached // max(1, sum(enter)))
    places, starts = [], [x[0] for x in line]
    for end in ends[:-1]:
        at, f, _, size = line[bisect_right(starts, end) - 1]
        places.append((f.file, size + end - at))
    found = _rows_at(rows, blocks, places)
    cuts = defaultdict(list)
    for (j, _), place in zip(needs, places):
        cuts[place[0]].append((found.get(place, (None, 0))[0], j))

    blocks_out, turn = [], 0
    for i, f in enumerate(files):
        if kept[i][0]:
            blocks_out.append((f.file, 0, kept[i][0], home[i]))
        row = kept[i][0]
        for end, j in cuts[f.file]:
            end = f.n if end is None else max(row, end)
            if end > row:
                blocks_out.append((f.file, row, end, j))
            row, turn = end, turn + 1
        if row < f.n:
            blocks_out.append((f.file, row, f.n, needs[min(turn, len(needs) - 1)][0]))
    filled: dict[int, int] = defaultdict(int)
    out = []
    for file, first, end, shard in blocks_out:
        out.append((file, first, end, shard, filled[shard]))
        filled[shard] += end - first
    return out


def reshard(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, stored again as shards of nearly equal bytes.

    ``docs`` must come straight from Parquet files. Sizes differ from the mean
    by about one document at most. Slots count a shard's rows from 0 without
    gaps. A new shard that is an old file as it stands is read from that file;
    all others are written. Null texts, repeated rows and an empty table are fine.
    Earlier columns named ``shard`` or ``slot`` are replaced.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    rows = stored(docs.select(
        place[0].alias("file"), place[1].alias("row"), F.expr(f"_metadata.row_index div {BLOCK_ROWS}").alias("block"),
        row_size(text).alias("size")), "row-sizes")
    transfers = plan_transfers(rows, shards)
    blocks_in = defaultdict(int)
    for transfer in transfers:
        blocks_in[transfer[3]] += 1
    whole_files = {t[0] for t in transfers} - {t[0] for t in transfers if blocks_in[t[3]] > 1 or t[1]}
    plan = docs.sparkSession.createDataFrame(
        [(*t, t[0] in whole_files) for t in transfers],
        "_file string, _first long, _end long, shard int, _slot long, _as_is boolean")
    own = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    placed = (
        docs.select(*own, *place).join(F.broadcast(plan), "_file")
        .where("_row >= _first and _row < _end")
        .withColumn("slot", F.col("_slot") + F.col("_row") - F.col("_first")))
    columns = [*own, "slot", "shard"]
    folder = new_run_folder(docs.sparkSession, "shards")
    placed.where("not _as_is").select(columns).write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(placed.select(columns).schema).parquet(folder)
    return written.unionByName(placed.where("_as_is").select(columns)) if whole_files else written
