"""A Merkle tree over a table, with a proof for every row.

Rows are leaves, in order within their group (a source, say).  Every three
consecutive nodes become their hash until one is left, the group's root; the
groups' roots become the root of the table in the same way.  A proof holds
the siblings on the way up, so anyone with the root can check one row.

Each block of 729 leaves is hashed in one task.  The roots of the blocks then
take seats in a butterfly: in round r, the three seats whose numbers differ
only in the r-th base-3 digit swap what they hold, and each of them hashes the
common ancestor.  After the last round every seat holds the root and the whole
upper part of its proof, and no hash has to travel down again.  Seats beyond
the last block take part as well, so every seat gets three rows in each round,
whatever the size of its group.

A NULL group comes first.  Rows with a NULL in an order column come first
within their group, and rows that are equal there are ordered by their leaf;
rows that repeat are leaves of their own.  A table without rows has no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.storage import stored

FANOUT = 3
LEVELS_IN_BLOCK = 6
BLOCK_LEAVES = FANOUT**LEVELS_IN_BLOCK

#: Siblings before and after a node, each joined to one string; the lowest level comes first.
PROOF = "array<struct<before: string, after: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows share an encoding."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof; any change to the leaf changes it."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    """The leaves and `height` levels of parents above them."""
    levels = [leaves]
    for _ in range(height):
        levels.append(_parents(levels[-1]))
    return levels


def _height(n: int) -> int:
    """Levels above `n` nodes until one is left."""
    height = 0
    while FANOUT**height < n:
        height += 1
    return height


def _proof(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        first = at - at % FANOUT
        steps.append({"before": "".join(nodes[first:at]), "after": "".join(nodes[at + 1 : first + FANOUT])})
        at //= FANOUT
    return steps


def _block_height(table: pa.Table) -> int:
    """A block has the same height as its neighbours, and only as many levels as needed if it is alone."""
    return min(LEVELS_IN_BLOCK, _height(table["_total"][0].as_py()))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """`rows` with their place `_at` (from 0) and the number `_total` of rows within their `_group`.

    Rows are dealt out by range, so a group that holds most of them is spread
    over many tasks; only the row counts of the tasks are added up per group.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["_group", *order]]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    dealt = stored(dealt, "manifest-rows").withColumn("_part", F.shiftright("_row", 33))
    parts = dealt.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    parts = parts.selectExpr(
        "_group as _g", "_part as _p", "_first",
        "sum(_n) over (partition by _group order by _part) - _n as _before",
        "sum(_n) over (partition by _group) as _total",
    )
    placed = dealt.join(parts, (F.col("_group") == F.col("_g")) & (F.col("_part") == F.col("_p")))
    return placed.withColumn("_at", F.col("_before") + F.col("_row") - F.col("_first")).drop("_row", "_part", "_g", "_p", "_first", "_before")


def _swapped(seats: DataFrame) -> DataFrame:
    """Rows of `_group, _seat, _node, _proof` for the nodes of each `_group`, every one with its group's root.

    `seats` has `_group, _seat, _node, _total`; seats are numbered from 0 to
    `_total` - 1 within a group.
    """
    most = seats.agg(F.max("_total")).first()[0] or 0
    widths = F.array(*[F.lit(FANOUT**r).cast("long") for r in range(_height(most) + 1)])
    state = seats.withColumn("_rounds", F.size(F.filter(widths, lambda width: width < F.col("_total")))).withColumn("_width", F.get(widths, F.col("_rounds")))
    # There are fewer than three times as many seats as nodes: each node also fills up to two empty ones.
    own = F.filter(F.array(*[F.col("_seat") + i * F.col("_total") for i in range(FANOUT)]), lambda s: s < F.col("_width"))
    state = state.select("_group", "_total", "_rounds", "_node", F.explode(own).alias("_seat"))
    state = state.select("_group", "_total", "_rounds", "_seat", F.when(F.col("_seat") < F.col("_total"), F.col("_node")).alias("_node"), F.from_json(F.lit("[]"), PROOF).alias("_proof"))
    for r in range(_height(most)):
        step = FANOUT**r
        digit = F.pmod(F.floor(F.col("_seat") / step), F.lit(FANOUT))
        partners = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda d: F.col("_seat") + (d - digit) * step)
        to = F.when(F.col("_rounds") > r, partners).otherwise(F.array("_seat"))
        sent = state.select("*", digit.alias("_digit"), F.explode(to).alias("_to"))
        # Its own row brings a seat the proof it has so far.
        mine = F.when(F.col("_to") == F.col("_seat"), F.struct("_proof", "_digit"))
        got = sent.groupBy("_group", "_total", "_rounds", F.col("_to").alias("_seat")).agg(
            F.array_sort(F.collect_list(F.struct("_digit", "_node"))).alias("_nodes"), F.first(mine, ignorenulls=True).alias("_mine")
        )

        def joined(chosen, nodes=F.col("_nodes")):
            return F.array_join(F.transform(F.filter(nodes, chosen), lambda n: n["_node"]), "")

        place = F.col("_mine._digit")
        level = F.struct(joined(lambda n: n["_digit"] < place).alias("before"), joined(lambda n: n["_digit"] > place).alias("after"))
        playing = F.col("_rounds") > r
        parent = joined(lambda n: n["_node"].isNotNull())
        state = got.select(
            "_group", "_total", "_rounds", "_seat",
            F.when(~playing, F.col("_nodes")[0]["_node"]).when(parent != "", F.sha2(parent, 256)).alias("_node"),
            F.when(playing, F.concat("_mine._proof", F.array(level))).otherwise(F.col("_mine._proof")).alias("_proof"),
        )
    return state.where(F.col("_seat") < F.col("_total")).select("_group", "_seat", "_node", "_proof")


def _block_root(key: tuple, table: pa.Table) -> pa.Table:
    leaves = table.sort_by("_at")["_leaf"].to_pylist()
    root = _levels(leaves, _block_height(table))[-1][0]
    blocks = -(-table["_total"][0].as_py() // BLOCK_LEAVES)
    return pa.table({"_group": [key[0].as_py()], "_seat": [key[1].as_py()], "_node": [root], "_total": [blocks]})


def with_proofs(rows: DataFrame, leaf: Column, group: Column, order: Sequence[Column]) -> DataFrame:
    """`row` (a struct of all columns of `rows`), `leaf`, `subroot`, `root` and `proof` for every row.

    `leaf` is a hash as hexadecimal text, `subroot` the root of the row's
    `group`; `proof` leads from the leaf to `root` (see `folded_root`).
    """
    # Groups as text that sorts like them, with NULL first.
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    places = [column.alias(f"_order{i}") for i, column in enumerate(order)]
    leaves = stored(rows.select(F.struct("*").alias("_given"), name.alias("_group"), leaf.alias("_leaf"), *places), "manifest-leaves")
    placed = _numbered(leaves, [f"_order{i}" for i in range(len(places))] + ["_leaf"])
    placed = placed.select("_given", "_group", "_leaf", "_at", "_total", F.floor(F.col("_at") / BLOCK_LEAVES).alias("_seat"))

    nodes = placed.select("_group", "_seat", "_leaf", "_at", "_total").groupBy("_group", "_seat")
    blocks = stored(nodes.applyInArrow(_block_root, "_group string, _seat long, _node string, _total long"), "manifest-blocks")
    inner = stored(_swapped(blocks), "manifest-groups")
    # The roots of the groups meet in the same way, one seat for each group.
    tops = inner.where("_seat = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_node")
    tops = _numbered(tops, ["_name"]).withColumn("_seat", F.col("_at"))
    outer = _swapped(tops.select("_group", "_seat", "_node", "_total")).select("_seat", F.col("_node").alias("_root"), F.col("_proof").alias("_outer"))
    outer = tops.select(F.col("_name").alias("_group"), "_seat").join(outer, "_seat").drop("_seat")
    upper = inner.join(outer, "_group").select("_group", "_seat", F.col("_node").alias("_subroot"), "_root", F.concat("_proof", "_outer").alias("_upper"))

    given = placed.schema["_given"].dataType.simpleString()

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        levels = _levels(block["_leaf"].to_pylist(), _block_height(block))
        top = above.slice(0, 1).to_pylist()[0]
        proofs = [_proof(levels, at) + top["_upper"] for at in range(len(block))]
        same = {name: pa.repeat(pa.scalar(top[f"_{name}"], pa.string()), len(block)) for name in ("subroot", "root")}
        return pa.table({"row": block["_given"], "leaf": block["_leaf"], **same, "proof": pa.array(proofs, _PROOF_ARROW)})

    pairs = placed.groupBy("_group", "_seat").cogroup(upper.groupBy("_group", "_seat"))
    return pairs.applyInArrow(prove, f"row {given}, leaf string, subroot string, root string, proof {PROOF}")
