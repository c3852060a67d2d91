"""Funds whose prices move together.

Comparing every fund with every other grows with the square of their number. Instead,
each fund's returns are cut into periods of ``PERIOD`` calendar days and each period is
projected on random directions. The signs of ``BITS`` projections form a bucket, and funds
that move alike fall on the same side of most directions, so they share a bucket in some
period. Only pairs that share one are compared, and those exactly. Periods also find funds
that were priced together for a part of the time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.operators.pairs import co_occurrence_counts
from batchmart.session import ensure_checkpoint_dir

#: Any sixty trading days in a row cover at least one whole period.
PERIOD = 42
#: Two funds with a correlation of 0.95 share one of the BUCKETS of a period in nine of ten
#: cases, two with a correlation of 0.5 in one of fifty.
BITS, BUCKETS = 16, 12
#: A period with fewer returns says too little about a fund.
FEWEST_DAYS = 15
SEED = 5
#: Funds in a block, and pairs compared in one step.
BLOCK, AT_ONCE = 512, 256


def fund_returns(prices: DataFrame) -> DataFrame:
    """fund_id, price_date and day_return, the change since the latest earlier price.

    Repeated rows count once, NaN and infinite prices are unknown. A day without a price,
    or without an earlier one other than 0, has no row.
    """
    price = F.when(F.abs("unit_price") < float("inf"), F.col("unit_price"))
    known = prices.dropDuplicates(["fund_id", "price_date"]).withColumn("price", price).where("price IS NOT NULL")
    earlier = F.lag("price").over(Window.partitionBy("fund_id").orderBy("price_date"))
    return known.withColumn("earlier", earlier).where("earlier <> 0").select("fund_id", "price_date", (F.col("price") / F.col("earlier") - 1).alias("day_return"))


def movement_buckets(returns: np.ndarray) -> np.ndarray:
    """The buckets of one fund from its returns by calendar day (NaN: none)."""
    periods = np.concatenate((returns, np.full(-len(returns) % PERIOD, np.nan))).reshape(-1, PERIOD)
    known = ~np.isnan(periods)
    days = known.sum(axis=1, keepdims=True)
    moves = np.where(known, periods - np.nansum(periods, axis=1, keepdims=True) / np.maximum(days, 1), 0.0)
    telling = np.flatnonzero((days[:, 0] >= FEWEST_DAYS) & (np.abs(moves).max(axis=1) > 0))
    directions = np.random.default_rng(SEED).standard_normal((PERIOD, BUCKETS * BITS))
    signs = (moves[telling] @ directions > 0).reshape(len(telling), BUCKETS, BITS)
    codes = signs @ (1 << np.arange(BITS))
    return ((telling[:, None] * BUCKETS + np.arange(BUCKETS)) << BITS | codes).ravel()


def profiles(returns: DataFrame) -> DataFrame:
    """Per fund: its returns by calendar day, NULL where it has none, and its buckets."""
    span = returns.agg(F.min("price_date").alias("first"), F.datediff(F.max("price_date"), F.min("price_date")).alias("days")).first()
    length = (span.days or 0) + 1

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            laid, buckets = [], []
            for days, values in zip(batch.column("days"), batch.column("day_returns")):
                row = np.full(length, np.nan)
                row[days.values.to_numpy()] = values.values.to_numpy()
                laid.append(pa.array(row, from_pandas=True))
                buckets.append(movement_buckets(row))
            yield pa.RecordBatch.from_arrays(
                [batch.column("fund_id"), pa.array(laid, pa.list_(pa.float64())), pa.array(buckets, pa.list_(pa.int64()))], ["fund_id", "returns", "buckets"])

    day = F.datediff("price_date", F.lit(span.first)).alias("day")
    funds = returns.groupBy("fund_id").agg(F.collect_list(F.struct(day, "day_return")).alias("found"))
    return funds.select("fund_id", F.col("found.day").alias("days"), F.col("found.day_return").alias("day_returns")).mapInArrow(
        profile, "fund_id long, returns array<double>, buckets array<long>")


def in_cells(pairs: DataFrame) -> DataFrame:
    """The pairs with a cell each, so that a fund with many pairs is in few cells.

    A fund belongs to the smallest fund it is paired with. Those of one such fund form a
    block, or several if they are more than ``BLOCK``, and two blocks form a cell.
    """
    near = pairs.groupBy("fund_b").agg(F.min("fund_a").alias("first"))
    alone = pairs.select(F.col("fund_a").alias("fund_b"), F.col("fund_a").alias("first"))
    placed = near.unionByName(alone).groupBy(F.col("fund_b").alias("fund")).agg(F.min("first").alias("first")).checkpoint()
    parts = placed.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = placed.join(parts, "first").select("fund", F.struct("first", F.pmod(F.xxhash64("fund"), "parts").alias("part")).alias("block"))
    side = lambda name: blocks.select(F.col("fund").alias(f"fund_{name}"), F.col("block").alias(name))
    both = pairs.join(side("a"), "fund_a").join(side("b"), "fund_b")
    return both.select("fund_a", "fund_b", F.xxhash64(F.least("a", "b"), F.greatest("a", "b")).alias("cell"))


def compare_cell(pairs: pa.Table, funds: pa.Table) -> pa.Table:
    """n_days, corr and moving (do both change their pace?) of a cell's pairs."""
    returns = np.stack([row.values.to_numpy(zero_copy_only=False) for row in funds.column("returns")])
    ids = funds.column("fund_id").to_numpy()
    order = np.argsort(ids)
    place = lambda name: order[np.searchsorted(ids, pairs.column(name).to_numpy(), sorter=order)]
    first, second = place("fund_a"), place("fund_b")
    found = []
    for start in range(0, len(first), AT_ONCE):
        a, b = returns[first[start:start + AT_ONCE]], returns[second[start:start + AT_ONCE]]
        known = ~(np.isnan(a) | np.isnan(b))
        days = known.sum(axis=1)
        with np.errstate(all="ignore"):
            moving = np.logical_and(*[np.where(known, x, np.inf).min(axis=1) < np.where(known, x, -np.inf).max(axis=1) for x in (a, b)])
            a, b = (np.where(known, x - (np.where(known, x, 0).sum(axis=1) / days)[:, None], 0) for x in (a, b))
            corr = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))
        found.append((days, corr, moving))
    days, corr, moving = (np.concatenate(column) for column in zip(*found))
    return pa.table({"fund_a": pairs.column("fund_a"), "fund_b": pairs.column("fund_b"), "n_days": days.astype("int64"), "corr": corr, "moving": moving})


def compared(pairs: DataFrame, funds: DataFrame) -> DataFrame:
    """Each pair (fund_a, fund_b) with n_days, corr and moving over the days both have a return.

    Returns are sent once to each cell of their fund, not along with every pair.
    """
    pairs = in_cells(pairs)
    members = pairs.select(F.col("cell").alias("held_in"), F.explode(F.array("fund_a", "fund_b")).alias("fund_id")).distinct()
    laid = members.join(funds.select("fund_id", "returns"), "fund_id")
    return pairs.groupBy("cell").cogroup(laid.groupBy("held_in")).applyInArrow(
        compare_cell, "fund_a long, fund_b long, n_days long, corr double, moving boolean")


def lookalike_funds(prices: DataFrame, alike: float = 0.95, fewest_days: int = 60) -> DataFrame:
    """Pairs of funds (fund_a < fund_b) with n_days, the days on which both have a return,
    and corr, the correlation of their returns on these days.

    Pairs need ``fewest_days`` and a correlation of ``alike``. Both figures are exact; a few
    pairs close to the limit may be missing. A fund that never changes its pace on the
    shared days resembles none.
    """
    ensure_checkpoint_dir(prices.sparkSession)
    funds = profiles(fund_returns(prices)).checkpoint()
    met = co_occurrence_counts(funds.select("fund_id", F.explode("buckets").alias("bucket")), "bucket", "fund_id")
    judged = compared(met.select(F.col("item_a").alias("fund_a"), F.col("item_b").alias("fund_b")).checkpoint(), funds)
    return judged.where(F.col("moving") & (F.col("n_days") >= fewest_days) & (F.col("corr") >= alike)).drop("moving")


# The same pairs by comparing every fund with every other (DuckDB).
LOOKALIKE_FUNDS_SQL = """
WITH p AS (SELECT DISTINCT fund_id, price_date, CASE WHEN isfinite(unit_price) THEN unit_price END AS price FROM fund_prices),
     e AS (SELECT *, lag(price) OVER (PARTITION BY fund_id ORDER BY price_date) AS earlier FROM p WHERE price IS NOT NULL),
     r AS (SELECT fund_id, price_date, price / earlier - 1 AS r FROM e WHERE earlier <> 0)
SELECT a.fund_id AS fund_a, b.fund_id AS fund_b, count(*) AS n_days, corr(a.r, b.r) AS corr
FROM r a JOIN r b ON a.price_date = b.price_date AND a.fund_id < b.fund_id
GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.95
"""
