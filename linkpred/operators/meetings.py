"""Pairs of nodes that share a neighbor, brought together so that no pair is shuffled.

The paths ``u - via - v`` of a graph far outnumber its edges, and a node of
degree ``d`` is the middle of ``d * (d - 1) / 2`` of them.  So the tasks share
out the nodes, each pair belongs to the task of one of its ends, and neighbors
are sent there: an entry ``(via, y)`` goes once to each task that needs it, not
to every other neighbor of ``via``.  A task joins what it gets and sums up its
own pairs at once.  The number of tasks follows the number of paths, which
keeps the memory of each the same on larger graphs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Paths and edge ends that a task gets on average, at most.
TASK_ROWS = 2_000_000


class Meetings:
    """The tasks that the pairs of one graph are dealt to."""

    def __init__(self, adjacency: DataFrame, degrees: DataFrame, block: int, task_rows: int = TASK_ROWS):
        """``degrees`` has the ``degree`` of every ``node``; those above ``block`` are sent to all tasks unasked."""
        if block < 1:
            raise ValueError("block must be positive")
        d = F.col("degree").cast("double")
        load, most = degrees.agg(F.sum(d * (d + 1) / 2), F.max("degree")).first()
        cores = adjacency.sparkSession.sparkContext.defaultParallelism
        # An odd number, so that of two tasks one always comes first in a circle.
        self.tasks = max(2 * cores - 1, math.ceil((load or 0) / task_rows) | 1)
        self.adjacency = adjacency
        self.heavy = None
        if most is not None and most > block:
            self.heavy = F.broadcast(degrees.where(F.col("degree") > block).select(F.col("node").alias("src")))

    def _home(self, node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(self.tasks)).cast("int")

    def _follows(self, later: Column, task: Column) -> Column:
        """Whether ``later`` is less than half a circle of tasks after ``task``, or the same."""
        return F.pmod(later - task, F.lit(self.tasks)) * 2 < self.tasks

    def with_task(self, pairs: DataFrame) -> DataFrame:
        """The rows ``(u, v, ...)`` in the tasks of their pairs, named by ``task``."""
        u, v = self._home("u"), self._home("v")
        return pairs.withColumn("task", F.when(self._follows(v, u), u).otherwise(v)).repartitionById(self.tasks, "task")

    def paths(self, via: list[str], ends: list[str]) -> DataFrame:
        """``(task, u, v)`` for every path ``u - via - v`` with ``u < v``, in the task of the pair.

        Columns of the adjacency named in ``via`` are kept as they are; each
        ``c`` in ``ends`` comes as ``u_c`` and ``v_c``.
        """
        adj = self.adjacency
        own = adj.select(
            self._home("dst").alias("task"), F.col("src").alias("via"), F.col("dst").alias("x"), *via,
            *[F.col(c).alias(f"x_{c}") for c in ends],
        )
        light = adj if self.heavy is None else adj.join(self.heavy, "src", "left_anti")

        def sent(entries: DataFrame) -> DataFrame:
            return entries.select(
                "task", F.col("src").alias("via"), F.col("dst").alias("y"), (F.col("task") != self._home("dst")).alias("apart"),
                *[F.col(c).alias(f"y_{c}") for c in ends],
            )

        asking = light.select("src", self._home("dst").alias("task")).repartition(self.tasks, "src").distinct()
        others = sent(
            light.repartition(self.tasks, "src").join(asking, "src").where(self._follows(self._home("dst"), F.col("task")))
        )
        if self.heavy is not None:
            # Most tasks need the neighbors of these nodes, too many for one task to hand out.
            steps = F.explode(F.sequence(F.lit(0), F.lit(self.tasks // 2))).alias("step")
            entries = adj.join(self.heavy, "src").repartition(self.tasks, "dst").select("*", steps)
            task = F.pmod(self._home("dst") - F.col("step"), F.lit(self.tasks))
            others = others.unionByName(sent(entries.withColumn("task", task)))

        met = own.repartitionById(self.tasks, "task").hint("shuffle_hash").join(
            others.repartitionById(self.tasks, "task"), ["task", "via"]
        )
        x_first = F.col("x") < F.col("y")
        sides = [
            column
            for c in ends
            for column in (
                F.when(x_first, F.col(f"x_{c}")).otherwise(F.col(f"y_{c}")).alias(f"u_{c}"),
                F.when(x_first, F.col(f"y_{c}")).otherwise(F.col(f"x_{c}")).alias(f"v_{c}"),
            )
        ]
        # Two nodes of one task meet there twice.
        return met.where(F.col("apart") | x_first).select(
            "task", F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"), *via, *sides
        )
